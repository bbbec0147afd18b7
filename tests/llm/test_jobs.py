"""Tests that compare the corpus jobs with brute-force references on the sample tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpora import documents
from wattlake.llm import jobs, toxicity
from wattlake.sources.inputs import read_input_with_inferred_schema


def table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).to_pylist()


def collect_by_id(df) -> dict[int, tuple]:
    rows = df.collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return dict(
        sorted((row["doc_id"], row["text"]) for row in table(sample_dir, "documents"))
    )


def test_simhash_groups(spark, sample_dir, texts):
    fingerprints = [brute_force.fingerprint(text) for text in texts.values()]
    components = brute_force.find_fingerprint_components(list(texts), fingerprints)
    assert len(set(components)) < len(texts)
    assert collect_by_id(jobs.simhash_groups(spark, sample_dir)) == {
        doc_id: (f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in zip(texts, fingerprints, components)
    }


def test_benchmark_contamination(spark, sample_dir, texts):
    items = [row["text"] for row in table(sample_dir, "benchmark")]
    overlap_counts = {
        doc_id: brute_force.count_overlapping_tokens(text, items)
        for doc_id, text in texts.items()
    }
    assert any(overlap_counts.values())
    result = jobs.benchmark_contamination(spark, sample_dir).drop("item_ids", "windows")
    assert collect_by_id(result) == {
        doc_id: (count > 0, count) for doc_id, count in overlap_counts.items()
    }


def test_sequence_packing(spark, sample_dir, texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, jobs.TOKENIZER_FILE))
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = token_ids[start : start + 4096]
            expected.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )

    rows = jobs.sequence_packing(spark, sample_dir).collect()
    assert sorted(tuple(row[:5]) for row in rows) == expected
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 4096) + 1


def test_personal_data_report(spark, sample_dir, texts):
    report = collect_by_id(jobs.personal_data_report(spark, sample_dir))
    assert report.keys() == texts.keys()
    assert any(spans for *_, spans in report.values())
    for doc_id, (*counts, digest, all_spans) in report.items():
        spans = brute_force.find_base_pii_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        pii_types = [pii_type for pii_type, _, _ in spans]
        assert counts == [
            pii_types.count(pii_type) for pii_type in brute_force.PII_PATTERNS
        ]
        assert digest == sha256(",".join(serialized_spans).encode())
        assert [
            span for span in all_spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_embedding_groups(spark, sample_dir):
    rows = table(sample_dir, "embeddings")
    ids = [row["vec_id"] for row in rows]
    labels = np.array([row["label"] for row in rows])
    vectors = np.array([row["embedding"] for row in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    components = brute_force.find_component_ids(ids, adjacency)
    assert collect_by_id(jobs.embedding_groups(spark, sample_dir)) == {
        vec_id: (degree - 1, component, vec_id == component)
        for vec_id, degree, component in zip(ids, adjacency.sum(axis=1), components)
    }


def test_url_verdicts(spark, sample_dir):
    assert collect_by_id(jobs.url_verdicts(spark, sample_dir)) == {
        row["page_id"]: brute_force.evaluate_url_rules(row["url"], jobs.URL_RULES)
        for row in table(sample_dir, "pages")
    }


def test_repeated_word_report(spark, sample_dir, texts):
    expected = {}
    for (doc_id, text), retained_words in zip(
        texts.items(), brute_force.deduplicate_words([*texts.values()], 35)
    ):
        n_words = len(brute_force.split_words(text))
        expected[doc_id] = (
            n_words,
            n_words - len(retained_words),
            sha256(" ".join(retained_words).encode()),
        )
    assert any(0 < n_removed < n_words for n_words, n_removed, _ in expected.values())
    assert collect_by_id(jobs.repeated_word_report(spark, sample_dir)) == expected


def test_repeated_byte_report(spark, sample_dir, texts):
    expected = {}
    for doc_id, (retained_bytes, n_spans) in zip(
        texts, brute_force.deduplicate_bytes([*texts.values()], 100)
    ):
        n_bytes = len((texts[doc_id] or "").encode())
        expected[doc_id] = (
            n_bytes,
            n_bytes - len(retained_bytes),
            n_spans,
            sha256(retained_bytes),
        )
    assert any(n_spans > 1 for _, _, n_spans, _ in expected.values())
    assert collect_by_id(jobs.repeated_byte_report(spark, sample_dir)) == expected


def test_toxicity_scores_on_held_out_documents(spark, samples):
    # The smaller samples have almost no toxic examples in three of their four languages.
    data_dir = os.path.join(samples, "sf0.1")
    scores = collect_by_id(jobs.toxicity_scores(spark, data_dir))
    assert len(scores) == len(table(data_dir, "documents"))
    for doc_id, (held_out, score, predicted) in scores.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)

    held_out_labels = [
        row for row in table(data_dir, "labels") if scores[row["doc_id"]][0]
    ]
    toxic_doc_predictions = [
        scores[row["doc_id"]][2] for row in held_out_labels if row["toxic"]
    ]
    clean_doc_predictions = [
        scores[row["doc_id"]][2] for row in held_out_labels if not row["toxic"]
    ]
    assert (
        np.mean(toxic_doc_predictions) >= 0.9 and np.mean(clean_doc_predictions) <= 0.01
    )


def test_drop_toxic_classifies_long_texts_correctly_in_every_language(spark, samples):
    data_dir = os.path.join(samples, "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in table(data_dir, "labels")}
    held_out = defaultdict(list)
    for row in table(data_dir, "documents"):
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2:
            held_out[row["lang"], labels.get(row["doc_id"])].append(row["text"])

    # Build synthetic long texts by concatenating documents held out from training.
    rng = random.Random(0)
    cases = list(
        product(("de", "en", "es", "fr"), (0, 1), (60_000, 100_000, 200_000), range(3))
    )
    texts = [
        "\n".join(rng.choices(held_out[lang, toxic], k=500))[:size]
        for lang, toxic, size, _ in cases
    ]
    inputs = (
        read_input_with_inferred_schema(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    model = jobs.train_toxicity_classifier(*inputs)
    clean_df = toxicity.drop_toxic(documents(spark, enumerate(texts)), model).select(
        "doc_id"
    )
    assert [cases[n] for n in sorted(collect_by_id(clean_df))] == [
        case for case in cases if not case[1]
    ]
