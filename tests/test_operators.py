"""Tests that compare the operators with brute-force implementations in plain Python."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from ledgerfold.operators import id_sets
from ledgerfold.operators.forest import find_roots
from ledgerfold.operators.joins import lookup, combine_totals
from ledgerfold.operators.pruning import build_id_range_filter
from ledgerfold.operators.ranking import top_n_per_group
from ledgerfold.operators.search import with_count_below
from ledgerfold.operators.selection import select_keys_at_points
from ledgerfold.operators.slices import SLICE_ROWS_SETTING, Slices
from ledgerfold.session import session_settings
from tests.support import collect_rows, collect_values

EXTREME_IDS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]


def table(spark, names, rows):
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=names.split()))


def make_id_df(spark, ids):
    return table(spark, "id", [(id_value,) for id_value in ids])


def make_skewed_rows(keys):
    """Return (group, key, value) rows, most of which belong to one group."""
    rng = random.Random(5)
    groups = ["hot"] * 20 + [None] * 4 + list("abcdefghij")
    return [
        (rng.choice(groups), rng.choice(keys), rng.randrange(9)) for _ in range(150)
    ]


@pytest.fixture(params=["whole", "sliced"])
def either_size(request):
    if request.param == "sliced":
        request.getfixturevalue("as_if_large")


def test_id_bitmap_membership_is_exact(spark):
    bitmap = id_sets.build_id_bitmap(make_id_df(spark, EXTREME_IDS * 2), "id")
    absent_ids = [None, -(2**63) + 1, -63, 1, 128, 2**63 - 2]
    probe_df = make_id_df(spark, EXTREME_IDS + absent_ids)
    assert collect_values(id_sets.members(probe_df, "id", bitmap), "id") == EXTREME_IDS
    assert (
        collect_values(id_sets.exclude_ids(probe_df, "id", bitmap), "id") == absent_ids
    )


def test_bitmap_to_ranges_round_trips_ids(spark):
    ids = sorted({*EXTREME_IDS, *range(100, 300), *range(400, 600, 3)})
    id_ranges = collect_rows(
        id_sets.bitmap_to_ranges(id_sets.build_id_bitmap(make_id_df(spark, ids), "id"))
    )
    assert [
        id_value for first, last in id_ranges for id_value in range(first, last + 1)
    ] == ids


def test_candidate_duplicates_include_every_duplicate_id(spark):
    df = make_id_df(spark, [*range(640), 3, *[70] * 2, *[130] * 3, *[200] * 2, 201])
    candidate_ids = set(
        collect_values(
            id_sets.members(df, "id", id_sets.find_candidate_duplicates(df, "id")), "id"
        )
    )
    assert {3, 70, 130, 200, 201} <= candidate_ids <= {3, *range(64, 256)}


def test_id_range_filter_keeps_target_ids_and_prunes_gaps_between_clusters(spark):
    target_ids = [-(2**63), 5, 9, 2**62, 2**63 - 1]
    df = make_id_df(spark, [*target_ids, -(2**40), 2**40])
    assert (
        collect_values(
            df.filter(build_id_range_filter(make_id_df(spark, target_ids), "id")), "id"
        )
        == target_ids
    )


@pytest.mark.parametrize(
    ("or_equal", "count_below"), [(False, bisect_left), (True, bisect_right)]
)
def test_binary_search(spark, or_equal, count_below):
    arrays = [None, [], [2], [1, 1, 3], [0, 1, 2, 2, 2, 4, 5, 5]]
    df = table(
        spark,
        "sorted value",
        [(array, value) for array in arrays for value in range(-1, 7)],
    )
    for array, value, actual in with_count_below(
        df, "found", "sorted", "value", 8, or_equal=or_equal
    ).collect():
        assert actual == count_below(array or [], value)


def test_joins_are_null_safe(spark):
    left_df = table(spark, "key x", [(None, 1), ("", 2)])
    right_df = table(spark, "key y", [(None, 3), ("a", 4)])
    assert collect_rows(lookup(left_df, right_df, ["key"])) == [
        (None, 1, 3),
        ("", 2, None),
    ]
    assert collect_rows(combine_totals([left_df, right_df], ["key"])) == [
        (None, 1, 3),
        ("", 2, 0),
        ("a", 0, 4),
    ]


def test_top_n_keeps_ties_at_last_rank(spark):
    df = table(spark, "team size", [("a", size) for size in (9, 7, 7, 1)])
    assert collect_rows(top_n_per_group(df, ["team"], col("size"), 2, "place")) == [
        ("a", 7, 2),
        ("a", 7, 2),
        ("a", 9, 1),
    ]


def test_running_sums_include_all_tied_rows(spark, either_size):
    data = make_skewed_rows([*range(30), *[11] * 15])
    df = table(spark, "team key value", data)
    result_df = Slices.plan(df, ["team"], ["key"]).running_sums(
        df, {"total": col("value")}
    )
    expected = [
        (team, key, value, sum(v for t, k, v in data if t == team and k <= key))
        for team, key, value in data
    ]
    assert Counter(collect_rows(result_df)) == Counter(expected)


def test_lag_and_lead_span_slices_including_empty_ones(spark, either_size):
    data = make_skewed_rows(range(200))
    df = table(spark, "team key value", data).drop("value")

    def add_lag_and_lead(subset_df, slices):
        filtered_df = subset_df.filter("key NOT BETWEEN 50 AND 120").distinct()
        return slices.with_next(
            slices.with_previous(filtered_df, "before", col("key")), "after", col("key")
        )

    expected = []
    for team in {team for team, _, _ in data}:
        keys = sorted(
            {
                key
                for row_team, key, _ in data
                if row_team == team and not 50 <= key <= 120
            }
        )
        expected += [
            (team, *key_with_neighbours)
            for key_with_neighbours in zip(keys, [None, *keys], [*keys[1:], None])
        ]
    assert Counter(
        collect_rows(Slices.plan(df, ["team"], ["key"]).apply(df, add_lag_and_lead))
    ) == Counter(expected)


@pytest.mark.parametrize(
    "key", ["id", "0L"], ids=["different rows", "copies of one row"]
)
def test_large_group_is_split_across_partitions(spark, key):
    df = spark.range(0, 40_000, 1, 32).selectExpr(
        "id div 40000 AS team", f"{key} AS key"
    )
    with session_settings(
        spark,
        {
            SLICE_ROWS_SETTING: "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        result_df = Slices.plan(df, ["team"], ["key"]).running_sums(
            df, {"total": lit(1)}
        )
        partition_stats = (
            result_df.groupBy(spark_partition_id())
            .agg(count("*").alias("rows"), F.max("total"))
            .collect()
        )
    assert max(stats[2] for stats in partition_stats) == 40_000
    assert max(stats.rows for stats in partition_stats) <= 40_000 / 4


@pytest.mark.parametrize("points", [1, 7, 100])
def test_keys_at_points_match_weighted_quantiles(spark, either_size, points):
    data = make_skewed_rows([*range(-40, 40), -(2**20), 2**21]) + [("weightless", 1, 0)]
    result_df = select_keys_at_points(
        table(spark, "team key value", data), ["team"], "key", F.sum("value"), points
    )

    expected = []
    for team in {team for team, _, value in data if value}:
        keys, weights = zip(
            *sorted((key, value) for row_team, key, value in data if row_team == team)
        )
        cumulative_weights = list(accumulate(weights))
        selected_keys = [
            keys[
                bisect_left(
                    cumulative_weights,
                    Fraction(cumulative_weights[-1] * (2 * k + 1), 2 * points),
                )
            ]
            for k in range(points)
        ]
        expected += [
            (team, key, selected_keys.index(key) + 1, selected_keys.count(key))
            for key in set(selected_keys)
        ]
    assert Counter(
        collect_rows(result_df, "team", "key", "first_point", "point_count")
    ) == Counter(expected)


def test_finds_roots_and_depths_for_long_chain_star_and_random_trees(spark):
    rng = random.Random(2)
    parents = {node: node - 1 for node in range(1, 300)}
    parents |= dict.fromkeys(range(1001, 1100), 1000)
    parents |= {node: rng.randrange(1990, node) for node in range(2000, 2200)}

    def get_root_and_depth(node):
        depth = 0
        while node in parents:
            node, depth = parents[node], depth + 1
        return node, depth

    roots_df = find_roots(table(spark, "node parent", parents.items()))
    assert collect_rows(roots_df) == [
        (node, parent, *get_root_and_depth(node)) for node, parent in parents.items()
    ]
