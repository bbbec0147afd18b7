"""Tests for URL filtering, license scanning and the toxicity classifier."""

from __future__ import annotations

import random

import pytest

from tests.helpers import make_df, values
from tests.llm import brute_force
from tests.llm.corpora import documents, make_random_text, with_conflicting_columns
from wattlake.llm import jobs, licenses, toxicity
from wattlake.llm.license_notices import ALL_RIGHTS_RESERVED, generate_standard_notices
from wattlake.llm.licenses import scan_licenses
from wattlake.llm.url_filter import classify_urls, create_rule_table


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string", list(rows))
    )


def files(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "doc_id long, path string, text string", rows)
    )


def test_longest_matching_url_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.COM/en/a?b#c": ("www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("example.com/en/", "block"),
        "http://example.com/EN/": ("com/", "allow"),
        "http://myexample.com/en/": ("com/", "allow"),
        "http://example.com": (None, "allow"),
        "http://a.net:80/es/": (None, "allow"),
        "http://a.net?/es/": (None, "allow"),
        "://net/fr/?to=http://a.com/": ("net/fr/", "block"),
        "x://" + "a." * 50_000 + "net/es" + "/b" * 50_000: ("net/es/", "block"),
        "a.net/es/": (None, "allow"),
        None: (None, "allow"),
    }
    result = classify_urls(
        pages(spark, enumerate(expected)), create_rule_table(spark, jobs.URL_RULES)
    )
    assert [row[1:] for row in values(result, "page_id", "rule", "verdict")] == [
        *expected.values()
    ]


def test_url_verdicts_match_brute_force_with_hash_collisions_and_tied_rules(spark):
    rng = random.Random(0)

    def make_host():
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randrange(1, 4)))

    def make_path():
        return rng.choice(["", "/" + "".join(rng.choices("/xy", k=rng.randrange(5)))])

    rules = [
        (rng.choice(["allow", "block"]), make_host(), make_path() or "/y")
        for _ in range(300)
    ]
    rules.append(("block", "b.b", ""))
    rows = [
        (rng.choice([None, 1, 2]), f"http://{make_host()}{make_path()}")
        for _ in range(500)
    ]
    rules_with_nulls = [
        *rules,
        (None, "a", "/"),
        ("block", None, "/"),
        ("block", "b.b", None),
    ]
    result = classify_urls(
        pages(spark, rows), create_rule_table(spark, rules_with_nulls), prefix_bytes=1
    )
    expected = [
        (page_id, *brute_force.evaluate_url_rules(url, rules)) for page_id, url in rows
    ]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


def test_classify_urls_handles_empty_rules_or_pages(spark):
    pages_df = pages(spark, [(1, "http://a.com/")])
    empty_rules = create_rule_table(spark, [])
    assert values(classify_urls(pages_df, empty_rules, "block"), "rule", "verdict") == [
        (None, "block")
    ]
    assert (
        classify_urls(
            pages_df.limit(0), create_rule_table(spark, jobs.URL_RULES)
        ).collect()
        == []
    )


def test_detects_every_standard_notice_in_source_headers(spark):
    def make_source_file(notice):
        lines = [f"# {line.strip()}" for line in notice.strip().splitlines()]
        return "\n".join(["# Copyright 2020 Example Ltd.", "#", *lines, "", "print(1)"])

    notices = list(generate_standard_notices())
    rows = [
        (n, f"{n}.py", make_source_file(text)) for n, (_, text) in enumerate(notices)
    ]
    actual = values(scan_licenses(files(spark, rows)), "doc_id", "license")
    assert actual == [(n, license_id) for n, (license_id, _) in enumerate(notices)]


def test_files_inherit_from_nearest_license_file(spark):
    mit = "All rights reserved.\nReleased under the MIT licence."
    gpl = "Licensed under the GPL v3"
    cases = [
        ("a/LICENSE.md", mit, "MIT", "license_file", "a/LICENSE.md"),
        (
            "a/x/y/deep.c",
            "We took licence with the facts.",
            "MIT",
            "inherited",
            "a/LICENSE.md",
        ),
        (
            "a/own.c",
            f"{make_random_text(0, 100_000)}\n{gpl}",
            "GPL-3.0",
            "header",
            "a/own.c",
        ),
        ("a/lib/COPYING", gpl, "GPL-3.0", "license_file", "a/lib/COPYING"),
        ("a/lib/LICENSE", gpl, "GPL-3.0", "license_file", "a/lib/LICENSE"),
        *[("a/lib/f.c", None, "GPL-3.0", "inherited", "a/lib/COPYING")] * 2,
        ("a/library/license.py", "", "MIT", "inherited", "a/LICENSE.md"),
        ("a/odd/LICENSE", "Ask us first.", None, "license_file", "a/odd/LICENSE"),
        ("a/odd/f.c", "", None, "inherited", "a/odd/LICENSE"),
        ("b/f.c", "", None, None, None),
        (None, "All rights reserved.", ALL_RIGHTS_RESERVED, "header", None),
        (None, None, None, None, None),
    ]
    result = scan_licenses(
        files(spark, [(None, path, text) for path, text, *_ in cases])
    )
    actual = values(result, "path", "license", "origin", "declared_in")
    assert sorted(actual, key=str) == sorted(
        ((row[0], *row[2:]) for row in cases), key=str
    )


def test_similarity_is_tf_idf_cosine_against_custom_templates(spark):
    notices = [("X", "a b"), ("Y", "a"), (None, None)]
    templates = make_df(spark, "license string, text string", notices)
    result = scan_licenses(
        files(spark, [(1, "LICENSE", "a b c"), (2, "d/f", "")]), templates
    )
    # With two licenses, IDF is 1 for a term in both, 1 + ln(3/2) in one and 1 + ln(3) in neither.
    dot_product = 1 + 2 * 1.405465108**2
    cosine = (dot_product / (dot_product + 2 * 2.098612289**2)) ** 0.5
    assert cosine < 0.6 and values(result, "license") == [None, None]
    low_threshold_df = scan_licenses(
        files(spark, [(1, "LICENSE", "a b c"), (2, "d/f", "")]), templates, 0.5
    )
    assert (
        values(low_threshold_df, "license", "similarity")
        == [("X", pytest.approx(cosine))] * 2
    )


def test_detects_notices_without_license_keyword(spark):
    rows = [
        (1, "LICENSE", "Released under the MIT License."),
        (2, "a.c", "Distributed under the GPL v3.\nint a;"),
        (3, "b.c", "CC0 1.0 Universal\n\nint b;"),
    ]
    actual = values(scan_licenses(files(spark, rows)), "doc_id", "license")
    assert actual == [(1, "MIT"), (2, "GPL-3.0"), (3, "CC0-1.0")]


def test_standalone_license_acronym_in_header_must_be_uppercase(spark):
    rows = [
        (1, "a.txt", "Mit oder ohne Milch?\nMit."),
        (2, "b.c", "// MIT"),
        (3, "c.c", "released under the mit license"),
        (4, "d/LICENSE", "mit"),
    ]
    actual = values(scan_licenses(files(spark, rows)), "doc_id", "license")
    assert actual == [(1, None), (2, "MIT"), (3, "MIT"), (4, "MIT")]


def test_passage_selection_tokenizes_each_passage_once(spark, monkeypatch):
    plans = []
    original_materialize = licenses.materialize

    def materialize_spy(df):
        if "passages" in df.columns:
            plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_materialize(df)

    monkeypatch.setattr(licenses, "materialize", materialize_spy)
    text = f"{make_random_text(0, 200)}\nReleased under the MIT License."
    assert values(scan_licenses(files(spark, [(1, "a.c", text)])), "license") == ["MIT"]
    assert [plan.count("regexp_extract_all(") for plan in plans] == [1]


@pytest.mark.parametrize("min_similarity", [0.3, 0.6])
def test_prefiltered_headers_score_the_same_as_unfiltered_license_files(
    spark, min_similarity
):
    rng = random.Random(0)
    words = "a by do use free share anyone licence".split()

    def make_text():
        return " ".join(rng.choices(words, k=rng.randrange(1, 6)))

    notices = [
        ("X", "free use by anyone"),
        ("Y", "do share a licence"),
        ("Y", "do a do a share"),
    ]
    templates = make_df(spark, "license string, text string", notices)
    texts = enumerate(make_text() for _ in range(500))
    rows = [(n, path, text) for n, text in texts for path in (f"{n}/LICENSE", f"{n}.c")]
    result = scan_licenses(files(spark, rows), templates, min_similarity)
    matches = values(
        result.filter("license IS NOT NULL"),
        "origin",
        "doc_id",
        "license",
        "similarity",
    )
    headers = [row[1:] for row in matches if row[0] == "header"]
    assert headers and headers == [
        row[1:] for row in matches if row[0] == "license_file"
    ]


def test_scan_licenses_handles_empty_input(spark):
    assert scan_licenses(files(spark, [])).collect() == []


def test_classifier_trains_on_text_only_and_scores_without_truncation(spark):
    # Both toxic terms are made up for this test.
    texts = [
        f"{make_random_text(n, 20)} {['grobnak', 'flurzig'][n % 2] * (n % 5 == 0)}"
        for n in range(400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    labels = with_conflicting_columns(
        make_df(spark, "doc_id long, toxic int", label_rows)
    )
    model = toxicity.train_classifier(
        documents(spark, [*enumerate(texts), (2, None)]), labels
    )

    long_text = make_random_text(1000, 100_000)
    rows = [
        (1, f"{long_text} GROBNAK"),
        (1, long_text),
        (2, "so flurzig"),
        *[(3, "")] * 2,
        (None, None),
    ]
    docs = documents(spark, rows)
    assert values(toxicity.score_documents(docs, model), "doc_id", "predicted") == [
        *[(None, 0), (1, 0), (1, 1)],
        *[(2, 1), (3, 0), (3, 0)],
    ]
    clean_df = toxicity.drop_toxic(docs, model)
    assert clean_df.columns == docs.columns and values(clean_df, "doc_id") == [
        None,
        1,
        3,
        3,
    ]


def test_classifier_uses_term_frequency_in_training_and_scoring(spark):
    def make_text(seed, n_toxic_terms):
        # The toxic term is made up for this test.
        return " ".join(
            f"{make_random_text(20 * seed + n, 2)} {'grobnak' * (n < n_toxic_terms)}"
            for n in range(20)
        )

    toxic_term_counts = [[0, 0, 0, 4, 12][n % 5] for n in range(200)]
    label_rows = [(n, int(count == 12)) for n, count in enumerate(toxic_term_counts)]
    docs = documents(
        spark, [(n, make_text(n, count)) for n, count in enumerate(toxic_term_counts)]
    )
    model = toxicity.train_classifier(
        docs, make_df(spark, "doc_id long, toxic int", label_rows)
    )
    held_out_docs = documents(
        spark, [(count, make_text(999, count)) for count in (0, 4, 12)]
    )
    scores = toxicity.score_documents(held_out_docs, model)
    assert values(scores, "doc_id", "predicted") == [(0, 0), (4, 0), (12, 1)]


def test_classifier_predicts_non_toxic_without_training_data(spark):
    empty_labels = make_df(spark, "doc_id long, toxic int", [])
    model = toxicity.train_classifier(documents(spark, []), empty_labels)
    scores = toxicity.score_documents(documents(spark, [(1, "any text")]), model)
    assert values(scores, "score", "predicted") == [(pytest.approx(0.1), 0)]
    assert toxicity.score_documents(documents(spark, []), model).collect() == []
