-- uses: file_records
-- Each field of each record, with its value in the column of its JSON type. A record without fields keeps one row.
WITH fields AS (
    SELECT *, unnest(coalesce(nullif(json_keys(record), []), [NULL])) AS name FROM file_records
), kinds AS (
    SELECT * EXCLUDE (record), json_type(record, '/' || name) AS kind, record ->> ('/' || name) AS content FROM fields
)
SELECT *,
    CASE WHEN kind = 'VARCHAR' THEN content END AS as_text,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN try_cast(content AS BIGINT) END AS as_integer,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN content::DOUBLE END AS as_number,
    CASE WHEN kind = 'BOOLEAN' THEN content::BOOLEAN END AS as_boolean
FROM kinds
