"""Tests for near-duplicate detection with SimHash pivot tables and embedding lattice hashing."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tests.helpers import make_df, values
from tests.llm import brute_force
from tests.llm.corpora import documents, make_random_text, with_conflicting_columns
from wattlake.llm import simhash
from wattlake.llm.embedding_dedup import find_near_duplicate_vectors
from wattlake.llm.lattice import LatticeHash, e8_roots, nearest_e8


@pytest.mark.parametrize(
    ("limit", "groups", "part_size"), [(3, None, 1024), (2, 5, 16)]
)
def test_fingerprint_grouping_matches_brute_force(spark, limit, groups, part_size):
    rng = random.Random(limit)

    def flip_bits(bits, count, bit_width=64):
        return bits ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    fingerprints = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(600):
        fingerprints.append(flip_bits(rng.choice(fingerprints), rng.randrange(6)))
    fingerprints += [flip_bits(fingerprints[0], 6, bit_width=16) for _ in range(250)]
    ids = rng.sample(range(5000), len(fingerprints))

    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(
        spark, "id long, fingerprint long", list(zip(ids, signed))
    )
    grouped_df = simhash.group_fingerprints(fingerprints_df, limit, groups, part_size)
    expected = zip(
        ids, brute_force.find_fingerprint_components(ids, fingerprints, limit)
    )
    assert values(grouped_df, "id", "component_id") == sorted(expected)


def test_simhash_matches_brute_force_on_edge_case_texts(spark):
    texts = [None, "", " \t\n", "One", "ONE two", "É é", "a\u00a0b c\x0bd", "a a a a"]
    texts.append(make_random_text(0, 30_000))
    hashed_df = documents(spark, enumerate(texts)).withColumn(
        "bits", simhash.simhash("text")
    )
    unsigned = [bits % 2**64 for _, bits in values(hashed_df, "doc_id", "bits")]
    assert unsigned == [brute_force.fingerprint(text) for text in texts]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text = make_random_text(1, 5000)
    other_text = make_random_text(2, 50)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, None),
        (7, ""),
    ]
    docs_df = documents(
        spark, [*rows, (None, other_text), (9, make_random_text(3, 50))]
    )
    assert values(
        simhash.find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == [
        *[(None, None), (None, 3), (3, 3), (3, 3), (5, 3)],
        *[(7, 7), (8, 7), (9, 9)],
    ]
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "row") == [
        (doc_id, "extra") for doc_id in (None, 3, 7, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []


def embeddings(spark, rows):
    df = make_df(spark, "vec_id long, embedding array<double>, label int", rows)
    return with_conflicting_columns(df)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_nearest_e8_returns_closest_lattice_point():
    points = np.random.default_rng(0).normal(scale=3, size=(2000, 8))
    nearest, roots = nearest_e8(points), e8_roots()
    assert roots.shape == (240, 8) and (np.square(roots).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ roots.T <= 1 + 1e-9).all()


@pytest.mark.parametrize("dimension", [16, 64, 768])
def test_lattice_hash_recall_at_threshold_across_dimensions(dimension):
    rng = np.random.default_rng(dimension)
    vectors = normalize_vectors(rng.normal(size=(2000, dimension)))
    left_cells = LatticeHash().cells(vectors)
    right_cells = LatticeHash().cells(make_vectors_at_cosine(rng, vectors, 0.93))
    collisions = (left_cells == right_cells[:, :, :1]) | (
        right_cells == left_cells[:, :, :1]
    )
    assert collisions.any(axis=(1, 2)).mean() >= 0.96


def test_links_are_counted_once_and_meet_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    centers = normalize_vectors(rng.normal(size=(200, 64)))
    dense_cluster = make_vectors_at_cosine(
        rng, np.repeat(centers[:1], 150, axis=0), 0.967
    )
    above_threshold = make_vectors_at_cosine(rng, centers, 0.931)
    below_threshold = make_vectors_at_cosine(rng, centers, 0.929)
    vectors = np.concatenate(
        [
            centers,
            above_threshold,
            below_threshold,
            dense_cluster,
            centers[:20],
            dense_cluster[:5],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    ids = rng.permutation(len(vectors)).tolist()

    is_similar = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    cells = LatticeHash().cells(vectors)
    is_candidate = (cells[:, None] == cells[None, :, :, :1]).any(axis=(2, 3))
    is_linked = is_similar & (is_candidate | is_candidate.T)
    assert is_linked.sum() - len(ids) >= 0.95 * (is_similar.sum() - len(ids))

    rows = list(zip(ids, (4 * vectors).tolist(), labels.tolist()))
    result_df = find_near_duplicate_vectors(embeddings(spark, rows), part_size=32)
    expected = zip(
        ids, is_linked.sum(axis=1) - 1, brute_force.find_component_ids(ids, is_linked)
    )
    assert values(result_df, "vec_id", "n_links", "component_id") == sorted(expected)


def test_invalid_vectors_are_unlinked_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    rows += [(30, [1.0, 2.0], None), (31, [1.0, 2.0], None), (32, [1.0, 2.0, 0.0], 0)]
    linked = [
        (2, [1.0, 2.0], 0),
        (2, [1.0, 2.0], 0),
        (1, [1e300, 2e300], 0),
        (None, [2.0, 4.0], 0),
    ]
    result_df = find_near_duplicate_vectors(embeddings(spark, rows + linked))
    assert values(result_df, *result_df.columns) == [
        *[(None, 3, 1, False), (1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False)],
        *[(vec_id, 0, vec_id, True) for vec_id, _, _ in rows],
    ]
