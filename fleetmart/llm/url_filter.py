"""URL-based allow/block filtering of pages. All rules are evaluated in a single pass without a shuffle."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.expressions import aliased_columns
from fleetmart.llm.batches import split_into_segments
from fleetmart.llm.corpus import WHOLE_ROW
from fleetmart.llm.wildcards import WildcardAutomaton, escape

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs whose concatenated host and path match any of the wildcard patterns."""

    name: str
    verdict: str
    patterns: tuple[str, ...]


def site_rules(sites: Iterable[tuple[str, str, str]]) -> list[Rule]:
    """Build rules from (verdict, host, path prefix) tuples, longest first. Each rule also matches subdomains."""
    rules = [
        Rule(
            host + path,
            verdict,
            (f"{escape(host + path)}**", f"*.{escape(host + path)}**"),
        )
        for verdict, host, path in sites
    ]
    return sorted(rules, key=lambda rule: -len(rule.name))


SITE_RULES = site_rules(
    [
        (ALLOW, "org", "/"),
        (BLOCK, "example.org", "/es/"),
        (BLOCK, "example.org", "/en/1"),
        (ALLOW, "com", "/fr/"),
        (BLOCK, "com", "/de/"),
    ]
)

# Hosts and paths that rarely contain useful training text.
CONTENT_RULES = [
    Rule("gambling", BLOCK, ("*casino**", "*poker**", "*-bets.**")),
    Rule("adult", BLOCK, ("adult-**", "*.adult-**", "*porn**", "*.xxx", "*.xxx/**")),
    Rule("spam", BLOCK, ("spam-**", "*.spam-**", "*-pills.**")),
    Rule("advertising", BLOCK, ("ads.**", "ads-**", "*.ads.**", "*.ads-**")),
    Rule(
        "account",
        BLOCK,
        ("**/login", "**/login/**", "**/checkout/**", "**/wp-admin/**"),
    ),
    Rule("binary", BLOCK, ("*/**.exe", "*/**.zip", "*/**.jpg", "*/**.png", "*/**.mp?")),
]

RULES = (*SITE_RULES, *CONTENT_RULES)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = RULES, default: str = ALLOW
) -> DataFrame:
    """Add or replace `host`, `path`, `rule` (the name of the first rule matching `url`, or null) and `verdict`.

    The host is the text between the first `://` and the next `/`, `?` or `#`, with A-Z lowercased. The path
    follows, up to a `?` or `#`. Both are empty if the URL is null or lacks `://`. Each row is classified
    independently, regardless of length, and gets the `default` verdict if no rule matches. Duplicate rows
    and other columns are preserved, and empty input produces empty output.
    """
    classified = _apply_url_rules(
        pages.drop("host", "path", "rule", "verdict"), rules, default
    )
    return classified.select("page.*", "host", "path", "outcome.*")


def filter_allowed_pages(
    pages: DataFrame, rules: Sequence[Rule] = RULES, default: str = ALLOW
) -> DataFrame:
    """Return the pages that `classify_urls` allows."""
    return (
        _apply_url_rules(pages, rules, default)
        .filter(f"outcome.verdict = '{ALLOW}'")
        .select("page.*")
    )


def _apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], default: str
) -> DataFrame:
    automaton = WildcardAutomaton(
        [pattern for rule in rules for pattern in rule.patterns]
    )
    outcomes = [
        *((rule.name, rule.verdict) for rule in rules for _ in rule.patterns),
        (None, default),
    ]

    @F.arrow_udf("rule string, verdict string")
    def classify_batch(urls: pa.Array) -> pa.Array:
        decoded = (
            [url.decode(errors="replace") for url in segment]
            for segment in split_into_segments(urls)
        )
        matches = np.concatenate(
            [automaton.first_matches(segment) for segment in decoded]
        )
        results = [outcomes[match] for match in matches.tolist()]
        return pa.array(
            results, pa.struct([("rule", pa.string()), ("verdict", pa.string())])
        )

    host, path = (
        f"regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {group})"
        for group in (1, 2)
    )
    parsed = pages.select(
        *aliased_columns(
            page=WHOLE_ROW,
            host=f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')",
            path=path,
        )
    )
    return parsed.withColumn("outcome", classify_batch(F.concat("host", "path")))
