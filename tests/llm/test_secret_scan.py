import random
import re
from hashlib import sha256

import pytest

from fleetmart.llm.queries import secret_findings
from fleetmart.llm.secret_scan import RULES, find_secrets
from fleetmart.llm.trigrams import ANY_TEXT, TrigramIndex, trigram_query, trigrams_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    write_data_folder,
    documents,
    table,
)

# All credentials here are fake test values.
SAMPLES = {
    "assign": 'Api_Key" : "abcd/efgh',
    "access": "AKIA" + "X7" * 6,
    "hex": "0f" * 16,
    "private-key": "-----BEGIN RSA PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "1-" * 5,
    "stripe": "sk_live_" + "x" * 20,
    "google": "AIza" + "x" * 35,
    "jwt": ".".join(["eyJ" + "x" * 8] * 3),
    "bearer": "BEARER " + "x" * 24,
    "url-password": "://me:hunter@",
}
NEAR_MISSES = ["token=short", "token=secret:12345678", "AKIA" + "X" * 11, "f" * 31]
NEAR_MISSES += ["ſecret=12345678", "toKen=12345678"]


def index_candidates(pattern, texts):
    query = trigram_query(pattern)
    return list(
        TrigramIndex([text.encode() for text in texts], trigrams_of(query)).candidates(
            query
        )
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    fragments = [
        *SAMPLES.values(),
        *NEAR_MISSES,
        "password=",
        "😀",
        "é",
        " ",
        " ",
        "\n",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(300)
    ]
    return [
        *enumerate([*fragments, *random_texts]),
        *EDGE_CASE_TEXTS,
        (-9, f"{EDGE_CASE_TEXTS[-1][1]} {SAMPLES['access']}"),
    ]


def test_indexed_scan_matches_brute_force(spark, rows):
    def brute_force_spans(text):
        return sorted(
            ((rule.kind, *span) for rule in RULES for span in rule.spans(text)),
            key=lambda span: span[1],
        )

    assert {kind: brute_force_spans(text) for kind, text in SAMPLES.items()} == {
        rule.kind: [(rule.kind, 0, len(SAMPLES[rule.kind]))] for rule in RULES
    }
    assert row_multiset(find_secrets(documents(spark, rows))) == row_multiset(
        (doc_id, brute_force_spans(text or "")) for doc_id, text in rows
    )


def test_report_counts_and_hashes_findings_for_base_rules(spark, tmp_path, rows):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    base_rules = {
        "assign": (assignment_pattern, 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }

    def brute_force_summary(text):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                base_rules.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        return *counts, sha256(",".join(span[2] for span in spans).encode()).hexdigest()

    report_df = secret_findings(
        spark, write_data_folder(tmp_path, documents=table(rows))
    )
    assert row_multiset(report_df.drop("spans")) == row_multiset(
        (doc_id, *brute_force_summary(text or "")) for doc_id, text in rows
    )
    assert report_df.filter("doc_id = 3").first().spans == "private-key:0:31"


@pytest.mark.parametrize(
    ("pattern", "candidates"),
    [
        ("secret", [0, 1]),
        ("(?i)sec(ret|tor)", [0, 1, 2]),
        ("sec.*key", [1]),
        ("api_?key", [3, 4]),
        ("clé+", [5]),
        ("(secret)?x", [0, 1, 2, 3, 4, 5]),
    ],
)
def test_trigram_index_prunes_candidates(pattern, candidates):
    assert (
        index_candidates(
            pattern, ["secret", "SECRET key", "sector", "apikey", "api_key", "clé"]
        )
        == candidates
    )


def test_only_hex_rule_requires_full_scan():
    assert [rule.kind for rule in RULES if trigram_query(rule.pattern) == ANY_TEXT] == [
        "hex"
    ]


def test_trigram_query_has_no_false_negatives():
    rng, num_selective_queries = random.Random(0), 0
    texts = ["".join(rng.choices("abcAé", k=rng.randint(0, 12))) for _ in range(300)]

    def generate_pattern(depth):
        if not depth:
            return rng.choice(
                r"a ab abc cé bca [ab] [^a] [a-c] . \w \b (?=a) A".split()
            )
        template = rng.choice(
            [
                "{}{}",
                "{}{}",
                "({}|{})",
                "({})?{}",
                "({})+{}",
                "({}){{2}}{}",
                "(?i:{}){}",
                "({})*{}",
            ]
        )
        return template.format(
            generate_pattern(depth - 1), generate_pattern(rng.randrange(depth))
        )

    for pattern in (generate_pattern(2) for _ in range(500)):
        candidates = set(index_candidates(pattern, texts))
        assert {
            i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
        } <= candidates, pattern
        num_selective_queries += len(candidates) < len(texts)
    assert num_selective_queries > 100


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
