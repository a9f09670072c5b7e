"""Detect credentials in documents, using a trigram index as a prefilter to skip most regex evaluations.

The index is partitioned by document: a task indexes a few megabytes at a time, intersects the posting lists
for each rule, and runs the rule's pattern only on the candidates. No text or posting list is shuffled, and
posting lists do not grow with the corpus.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.batches import split_into_segments
from fleetmart.llm.corpus import TEXT
from fleetmart.llm.trigrams import TrigramIndex, trigram_query, trigrams_of

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class Rule:
    """A kind of secret and the Python regex that detects it, evaluated in ASCII mode.

    A match whose `group` has fewer than `min_length` characters is discarded, but still consumes its input.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the spans of the leftmost non-overlapping matches."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus credentials with publicly documented formats.
RULES = (
    *BASE_RULES,
    Rule("private-key", r"-----BEGIN (?:[A-Z]{2,12} )?PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bbearer [\w.~+/-]{24,}=*"),
    Rule("url-password", r"://[^\s/:@]+:[^\s/@]+@"),
)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id` and `spans`: the `kind`, `start` and `end` of every full match in the entire text.

    Offsets are in code points, and the end is exclusive. Spans are sorted by start, then by rule order; spans
    from different rules may overlap. A rule without a required trigram scans every text.

    Each row is scanned independently, even if its id is null or duplicated. A null or empty text has no spans,
    other columns are ignored, and empty input yields no rows.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    query_trigrams = set().union(*map(trigrams_of, queries))

    def scan_segment(texts: list[bytes]) -> list[list[tuple]]:
        index = TrigramIndex(texts, query_trigrams)
        spans_by_text = [[] for _ in texts]
        for rule, query in zip(rules, queries):
            for text_idx in index.candidates(query):
                spans_by_text[text_idx] += [
                    (rule.kind, *span)
                    for span in rule.spans(texts[text_idx].decode(errors="replace"))
                ]
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                spans
                for segment in split_into_segments(texts)
                for spans in scan_segment(segment)
            ],
            _SPANS_TYPE,
        )

    return docs.select("doc_id", scan(F.expr(TEXT)).alias("spans"))
