import random
import re
from itertools import product

import pytest

from fleetmart.llm.queries import url_verdicts
from fleetmart.llm.sql import URL_VERDICTS_SQL
from fleetmart.llm.url_filter import BLOCK, filter_allowed_pages, classify_urls
from fleetmart.llm.wildcards import WildcardAutomaton, escape
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    row_multiset,
    write_data_folder,
    documents,
    keyed_texts,
    run_sql,
)

# These URLs are synthetic test data.
URL_CASES = [
    (
        "https://WWW.Example.ORG/es/x?y#z",
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/15", "example.org", "/en/15", "example.org/en/1", "block"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://casino.example.org/", "casino.example.org", "/", "org/", "allow"),
    ("http://casino.example.org", "casino.example.org", "", "gambling", "block"),
    (
        "http://example.net/casino/a.com/de/",
        "example.net",
        "/casino/a.com/de/",
        None,
        "allow",
    ),
    ("http://Éxample.net?to=http://example.com/de/", "Éxample.net", "", None, "allow"),
    ("example.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_messy_pages():
    hosts = [
        "org",
        ".org",
        "a.example.org",
        "EXAMPLE.com",
        "example.com:80",
        "ads.example.net",
        "😀.xxx",
        "",
        "*",
    ]
    paths = [
        "",
        "/",
        "/es/",
        "/es",
        "/en/1",
        "/fr/x.zip",
        "/de/\n",
        "/login",
        "/a.mp3",
        "?/de/",
        "#/de/",
    ]
    urls = [f"http://{host}{path}" for host, path in product(hosts, paths)] + [
        row[0] for row in URL_CASES
    ]
    return [
        *enumerate(urls),
        (None, urls[0]),
        (0, urls[0]),
        (-1, f"http://example.net/{'x' * 50_000}.exe"),
    ]


def test_longest_site_rule_takes_precedence_and_content_rules_apply_last(spark):
    pages = documents(spark, enumerate(row[0] for row in URL_CASES)).withColumnRenamed(
        "text", "url"
    )
    assert row_multiset(
        classify_urls(pages).select("url", "host", "path", "rule", "verdict")
    ) == row_multiset(URL_CASES)
    assert row_multiset(filter_allowed_pages(pages).select("url")) == row_multiset(
        row[:1] for row in URL_CASES if row[-1] == "allow"
    )
    assert_preserves_extra_columns(filter_allowed_pages(pages), pages)
    assert filter_allowed_pages(pages, rules=[], default=BLOCK).isEmpty()


@pytest.mark.parametrize("data", ["sample", "rough", "empty"])
def test_url_verdicts_match_reference_sql(spark, sample_dir, tmp_path, data):
    pages = keyed_texts(make_messy_pages() if data == "rough" else [], "page_id", "url")
    data_dir = (
        sample_dir if data == "sample" else write_data_folder(tmp_path, pages=pages)
    )
    assert_same_table(
        url_verdicts(spark, data_dir), run_sql(URL_VERDICTS_SQL, data_dir, "pages")
    )


@pytest.mark.parametrize("seed", range(5))
def test_automaton_matches_regex_when_states_span_machine_words(seed):
    rng = random.Random(seed)
    token_to_regex = {
        "a": "a",
        "é": "é",
        "/": "/",
        "?": "[^/]",
        "a*": "a[^/]*",
        "**/": ".*/",
    }
    patterns = [
        rng.choices(list(token_to_regex), k=rng.randint(3, 7)) for _ in range(150)
    ]
    patterns = [tokens for tokens in patterns if "***" not in "".join(tokens)]
    regexes = [
        re.compile("".join(map(token_to_regex.get, tokens))) for tokens in patterns
    ]
    texts = ["".join(rng.choices("aé/z", k=rng.randint(0, 8))) for _ in range(1_000)]
    expected = [
        next((i for i, regex in enumerate(regexes) if regex.fullmatch(text)), -1)
        for text in texts
    ]
    assert len(set(expected)) > 20
    assert (
        WildcardAutomaton(["".join(tokens) for tokens in patterns])
        .first_matches(texts)
        .tolist()
        == expected
    )


def test_patterns_can_be_empty_escaped_or_longer_than_a_machine_word():
    automaton = WildcardAutomaton(["", escape("a*?\\"), "x" * 200])
    assert automaton.first_matches(
        ["", "a*?\\", "abc\\", "x" * 200, "x" * 199]
    ).tolist() == [0, 1, -1, 2, -1]
