import random
import re

import pytest

from fleetmart.llm.licenses import TEMPLATES, Template, scan_licenses
from fleetmart.llm.queries import license_findings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    write_data_folder,
    documents,
    executed_plan,
    generate_text,
    table,
)


def brute_force_matches(text, stride=32):
    lowercased = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = []
    for template in TEMPLATES:
        template_words = template.words
        if template.verbatim:
            scores = {
                start: 1.0
                for start in range(len(words))
                if words[start : start + len(template_words)] == template_words
            }
        else:
            starts = range(0, len(words), stride)
            scores = {
                start: len(set(template_words) & set(words[start : start + 2 * stride]))
                / len(set(template_words))
                for start in starts
            }
        matches += [
            (start, template.label, template.wording, score)
            for start, score in scores.items()
            if score >= template.threshold
        ]
    return len(words), sorted(matches)


def test_scan_licenses_matches_brute_force(awkward_spark):
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_TEXTS,
        (-9, f"{EDGE_CASE_TEXTS[-1][1]} MIT License"),
        *[(None, "cc by cc by")] * 2,
    ]
    for i in range(200):
        words = generate_text(i, rng.randint(0, 70)).split()
        for template in rng.sample(TEMPLATES, 2):
            drop_rate = rng.choice([0, 0.1, 0.25])
            words += [
                word for word in template.wording.split() if rng.random() >= drop_rate
            ]
        rows.append(
            (
                i,
                "".join(
                    word + rng.choices(" \n_\0é\xa0", [40, 4, 2, 1, 1, 1])[0]
                    for word in words
                ),
            )
        )
    expected = [(doc_id, *brute_force_matches(text)) for doc_id, text in rows]
    assert {match[2] for *_, matches in expected for match in matches} == {
        template.wording for template in TEMPLATES
    }
    report_df = scan_licenses(documents(awkward_spark, rows))
    assert row_multiset(report_df) == row_multiset(expected)
    assert "Python" not in executed_plan(
        report_df
    ) and "NestedLoop" not in executed_plan(report_df)


def test_report_lists_base_labels_separately(spark, tmp_path):
    texts = [
        "Under CC BY-NC 4.0, the MIT\nLicense and the mit_license.",
        "license, MIT; cc byé",
        "This is free and unencumbered software put into the public domain.",
        None,
    ]
    assert row_multiset(
        license_findings(
            spark, write_data_folder(tmp_path, documents=table(enumerate(texts)))
        )
    ) == row_multiset(
        [
            (0, 13, 3, 1, 11, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
            (1, 4, 0, None, None, "", "", 0.0),
            (2, 11, 0, None, None, "", "unlicense", 10 / 11),
            (3, 0, 0, None, None, "", "", 0.0),
        ]
    )


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "templates",
    [[], [Template("blank", "...")], [Template("long", generate_text(0, 33))]],
)
def test_rejects_empty_or_oversized_templates(spark, templates):
    with pytest.raises(ValueError, match="1 to 32 words"):
        scan_licenses(documents(spark, []), templates)
