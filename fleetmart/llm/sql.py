"""DuckDB reference queries for the reports that SQL can express, used by the tests to verify results."""

DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT row_id, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), repeated AS (
    SELECT line_key, max(doc_id) AS last_id, true AS is_repeated
    FROM keyed
    WHERE length(line_key) >= 20
    GROUP BY line_key
    HAVING count(DISTINCT [doc_id]) >= 3
), judged AS (
    SELECT *, coalesce(is_repeated AND doc_id IS DISTINCT FROM last_id, false) AS is_dropped
    FROM keyed LEFT JOIN repeated USING (line_key)
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged
GROUP BY row_id, doc_id
"""

URL_VERDICTS_SQL = r"""
WITH sites (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), addresses AS (
    SELECT
        row_number() OVER () AS row_id,
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), ruled AS (
    SELECT page.*, site.host || site.path AS rule, site.verdict AS site_verdict
    FROM addresses AS page LEFT JOIN sites AS site
        ON ends_with('.' || page.host, '.' || site.host) AND starts_with(page.path, site.path)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(site.host || site.path) DESC) = 1
), screened AS (
    SELECT *, CASE
        WHEN rule IS NOT NULL THEN NULL
        WHEN regexp_matches(host, 'casino|poker|-bets\.') THEN 'gambling'
        WHEN regexp_matches(host, '(^|\.)adult-|porn|\.xxx$') THEN 'adult'
        WHEN regexp_matches(host, '(^|\.)spam-|-pills\.') THEN 'spam'
        WHEN regexp_matches(host, '(^|\.)ads[.-]') THEN 'advertising'
        WHEN regexp_matches(path, '/login$|/(login|checkout|wp-admin)/') THEN 'account'
        WHEN regexp_matches(path, '\.(exe|zip|jpg|png|mp[^/])$') THEN 'binary'
    END AS content_rule
    FROM ruled
)
SELECT page_id, host, path, rule, coalesce(site_verdict, if(content_rule IS NULL, 'allow', 'block')) AS verdict,
    content_rule
FROM screened
"""
