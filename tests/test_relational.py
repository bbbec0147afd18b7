"""Test general-purpose operators against plain Python reference implementations."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, make_df, collect_rows, session_conf, values
from wattlake.operators.components import find_connected_components
from wattlake.operators.history import build_version_history
from wattlake.operators.joins import (
    asof_join,
    null_safe_join,
    join_dimension,
    salted_join,
    skew_join,
)
from wattlake.operators.ranking import (
    exact_percentiles,
    top_n_per_key,
    deduplicate,
    compute_value_ranks,
)
from wattlake.operators.regression import fit_least_squares
from wattlake.operators.skew import hot_keys

fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)
keys = st.sampled_from(["a", "b"])
naive_timestamps = st.integers(0, 60).map(
    lambda step: datetime(2025, 3, 8, 20) + timedelta(minutes=90 * step)
)


def test_top_n_per_key_ranks_rows_and_groups_null_keys(spark):
    df = make_df(
        spark, "k string, v int", [("a", 3), ("a", 1), ("a", 2), (None, 5), (None, 4)]
    )
    assert values(top_n_per_key(df, ["k"], ["v"], 2), "v", "row_position") == [
        (1, 1),
        (2, 2),
        (4, 1),
        (5, 2),
    ]
    assert values(deduplicate(deduplicate(df, ["k"], ["v"]), ["k"], ["v"]), "v") == [
        1,
        4,
    ]
    with pytest.raises(ValueError, match="negative"):
        top_n_per_key(df, ["k"], ["v"], -1)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("spread_by", ["n", None])
def test_dimension_join_above_broadcast_threshold_matches_plain_join(
    spark, how, spread_by
):
    facts = make_df(
        spark, "n int, k string", list(enumerate(["hot"] * 50 + ["b", "gone", None]))
    )
    dimension = make_df(
        spark, "k string, label string", [("hot", "H"), ("b", "B"), ("idle", "I")]
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        salted = join_dimension(facts, dimension, "k", how, spread_by)
        assert "Broadcast" not in salted._jdf.queryExecution().executedPlan().toString()
        assert salted.columns[:2] == ["n", "k"]
        assert_same_rows(
            collect_rows(salted), collect_rows(facts.join(dimension, "k", how))
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_and_skew_joins_match_plain_join(spark, how):
    facts = make_df(
        spark, "n int, k string", list(enumerate(["hot"] * 50 + ["b", "gone", None]))
    )
    lookup = make_df(
        spark, "k string, label string", [("hot", "H"), ("b", "B"), ("idle", "I")]
    )
    is_hot = hot_keys(facts, ["k"], max_rows=10)
    expected = collect_rows(facts.join(lookup, "k", how))
    assert set(values(facts.filter(is_hot), "k")) == {"hot"}
    assert_same_rows(
        collect_rows(salted_join(facts, lookup, ["k"], is_hot, "n", how)), expected
    )
    assert_same_rows(collect_rows(skew_join(facts, lookup, ["k"], "n", how)), expected)


def test_null_safe_join_matches_null_keys(spark):
    left = make_df(spark, "k string, l int", [(None, 1), ("", 2)])
    right = make_df(spark, "k string, r int", [(None, 9)])
    assert values(null_safe_join(left, right, ["k"], "left"), "l", "r") == [
        (1, 9),
        (2, None),
    ]


@fast_settings
@given(
    st.lists(st.tuples(keys, naive_timestamps), min_size=9),
    st.lists(st.tuples(keys, naive_timestamps), min_size=20),
)
def test_asof_join_matches_latest_row_within_tolerance(spark, left_rows, right_rows):
    indexed_rows = [(key, time, index) for index, (key, time) in enumerate(right_rows)]

    def find_match(key, time):
        ages = [(time - t, n) for k, t, n in indexed_rows if k == key and t <= time]
        return min(
            (a for a in ages if a[0] <= timedelta(hours=3)), default=(None, None)
        )[1]

    left = make_df(spark, "k string, lt timestamp_ntz", left_rows)
    right = make_df(spark, "k string, rt timestamp_ntz, n int", indexed_rows)
    expected = [
        {"k": key, "lt": time, "n": find_match(key, time)} for key, time in left_rows
    ]
    assert_same_rows(
        collect_rows(asof_join(left, right, "k", "lt", "rt", 3, "n")), expected
    )


@pytest.mark.parametrize("max_rows", [0, 7, 1000])
@fast_settings
@given(
    st.dictionaries(
        st.tuples(keys, naive_timestamps), st.sampled_from([1, 1, 1, 2]), min_size=12
    )
)
def test_version_history_collapses_unchanged_values_across_days(
    spark, max_rows, observations
):
    expected = []
    for key in "ab":
        timeline = sorted(
            (time, v) for (k, time), v in observations.items() if k == key
        )
        changes = [
            next(run)
            for _, run in itertools.groupby(timeline, key=lambda item: item[1])
        ]
        padded = [(None, None), *changes, (None, None)]
        expected += [
            {
                "k": key,
                "v": value,
                "version_number": version,
                "valid_from": time,
                "valid_to": padded[version + 1][0],
                "previous_value": padded[version - 1][1],
            }
            for version, (time, value) in enumerate(changes, 1)
        ]
    rows = [(key, time, value) for (key, time), value in observations.items()]
    df = make_df(spark, "k string, t timestamp_ntz, v int", rows)
    assert_same_rows(
        collect_rows(build_version_history(df, ["k"], "t", "v", max_rows)), expected
    )


@fast_settings
@given(
    st.lists(
        st.sampled_from([-7.0, 0.0, 1000.0, 1000.5]) | st.floats(-1e6, 1e6), min_size=1
    )
)
def test_ranks_and_percentiles_are_exact(spark, numbers):
    df = make_df(
        spark, "k string, v double", [(None, value) for value in [*numbers, None]]
    )
    for value, below, above in values(
        compute_value_ranks(df, ["k"], "v"), "v", "below", "above"
    ):
        assert (below, above) == (
            sum(n < value for n in numbers),
            sum(n > value for n in numbers),
        )
    quantiles = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}
    expected = {name: float(np.quantile(numbers, q)) for name, q in quantiles.items()}
    assert_same_rows(
        collect_rows(exact_percentiles(df, ["k"], "v", quantiles)), [expected]
    )


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    chain = random.Random(3).sample(range(200), 200)
    star = [(999, leaf) for leaf in range(300, 400)]
    cycle = [(500, 501), (501, 502), (502, 500), (501, 500)]
    edges = [*itertools.pairwise(chain), *star, *cycle, (700, 700), (None, 701)]
    expected = {node: 0 for node in range(1, 200)} | {
        node: 300 for node in [*range(301, 400), 999]
    }
    roots = find_connected_components(make_df(spark, "a int, b int", edges))
    assert values(roots, "node", "root") == sorted(
        (expected | {501: 500, 502: 500}).items()
    )


def test_least_squares_matches_numpy_and_returns_null_when_rank_deficient(spark):
    points = np.random.default_rng(5).normal(1000, 3, (40, 4))
    groups = {
        "plain": points.tolist() + [[None, 1.0, 1.0, 1.0]],
        "constant": [[0.1, b, c, y] for _, b, c, y in points.tolist()],
        "collinear": [[a, b, 2 * a - b, y] for a, b, _, y in points.tolist()],
        "too few": points[:3].tolist(),
    }
    rows = [(name, *point) for name, group in groups.items() for point in group]
    df = make_df(spark, "k string, a double, b double, c double, y double", rows)
    fits = {
        row["k"]: row
        for row in collect_rows(fit_least_squares(df, ["k"], ["a", "b", "c"], "y"))
    }

    full_rank_fit = fits.pop("plain")
    coefficients, [rss], *_ = np.linalg.lstsq(
        np.c_[np.ones(40), points[:, :3]], points[:, 3]
    )
    assert full_rank_fit["samples"] == 40
    assert [full_rank_fit["intercept"], *full_rank_fit["slopes"]] == pytest.approx(
        coefficients
    )
    assert full_rank_fit["residual_variance"] == pytest.approx(rss / 40)
    for fit in fits.values():
        assert [fit["intercept"], *fit["slopes"], fit["residual_variance"]] == [
            None
        ] * 5
