"""Test the distributed operators against single-task reference implementations."""

import random
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lag,
    lit,
    row_number,
    sort_array,
)

from giftwright.operators import ordering, salting
from giftwright.operators.components import component_roots
from giftwright.operators.grouping import aggregate, compute_deltas, fill_gaps
from giftwright.session import temporary_options
from tests.comparing import assert_rows, assert_same_rows, get_executed_plan, records


@pytest.fixture
def many_slices(spark):
    """Disable partition coalescing so that groups span multiple partitions."""
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "13",
    }
    with temporary_options(spark, options):
        yield


@pytest.fixture
def lopsided(spark):
    """Return skewed rows: a third in group 0, a third with a null key, the rest in small groups."""
    return spark.range(900).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END AS team",
        "nullif(hash(id) % 20, 7) AS points",
    )


@pytest.mark.parametrize("group", [["team"], []])
def test_running_totals_match_window_functions(many_slices, lopsided, group):
    group_window = Window.partitionBy(*group)
    ordered_window = group_window.orderBy("points", "id")
    expected = lopsided.withColumns(
        {
            "ids": F.sum("id").over(ordered_window),
            "ids_overall": F.sum("id").over(group_window),
            "previous_points": lag("points").over(ordered_window),
        }
    )
    actual = ordering.with_running_totals(
        lopsided, group, ["points", "id"], {"ids": col("id")}, ["points"]
    )
    assert_same_rows(actual, expected)


def test_only_hot_keys_are_split_across_partitions(many_slices, lopsided, monkeypatch):
    monkeypatch.setattr(salting, "COUNTED_SHARE", 1.0)
    args = (["points", "id"], {"ids": col("id")}, ["points"])
    skewed_totals = ordering.with_running_totals_per_entity(lopsided, ["team"], *args)
    assert "_slice" in get_executed_plan(skewed_totals)
    assert_same_rows(
        skewed_totals, ordering.with_running_totals(lopsided, ["team"], *args)
    )

    uniform_df = lopsided.withColumn("team", col("id") % 450)
    uniform_totals = ordering.with_running_totals_per_entity(
        uniform_df, ["team"], *args
    )
    assert get_executed_plan(uniform_totals).count("Exchange") == 1
    assert_same_rows(
        uniform_totals, ordering.with_running_totals(uniform_df, ["team"], *args)
    )


def test_exact_percentiles_match_reference(many_slices, lopsided):
    histogram = aggregate(lopsided, ["team", "points"], rows=count("*"))
    actual = aggregate(
        ordering.rank_values(histogram, ["team"], "points", "rows"),
        ["team"],
        median=ordering.exact_median("points"),
        p90=ordering.exact_percentile("points", 90),
    )
    teams = aggregate(
        lopsided, ["team"], points=sort_array(collect_list("points"))
    ).collect()
    assert_rows(
        actual,
        *((team, statistics.median(p), p[(9 * len(p) - 1) // 10]) for team, p in teams),
    )


def test_top_n_per_group_breaks_ties_by_key(lopsided, monkeypatch):
    monkeypatch.setattr(ordering, "TOP_K_HEATS", 4)
    rank = row_number().over(Window.partitionBy("team").orderBy(desc("points"), "id"))
    assert_same_rows(
        ordering.top_n_per_group(lopsided, ["team"], "points", "id", 10, "place"),
        lopsided.withColumn("place", rank).filter("place <= 10"),
    )


def test_connected_components_of_paths_stars_and_cycles(spark):
    shuffled_nodes = random.Random(3).sample(range(100, 160), 60)
    edges = [
        *((n, n + 1) for n in range(40)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((299, n) for n in range(200, 299)),
        *[(-1, -2), (-2, -3), (-3, -1), (-1, -2), (500, 500)],
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    assert_rows(
        component_roots(edges_df),
        *(
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ),
    )


def test_fill_gaps_stays_within_bounds(spark):
    df = spark.sql(
        "VALUES ('a', 0, 9), ('a', 2, 5), ('a', 7, 9), ('b', NULL, 9) t (g, step, n)"
    )
    filled = records(fill_gaps(df, ["g"], "step", (lit(1), lit(3)), ["n"]))
    assert {(row["g"], row["step"]): row["n"] for row in filled} == {
        (group, step): 5 if (group, step) == ("a", 2) else 0
        for group in "ab"
        for step in (1, 2, 3)
    }
    assert len(filled) == 6


def test_compute_deltas_returns_only_changed_keys(spark):
    after_df = spark.sql("VALUES ('same', 1), (NULL, 5), ('new', 2) t (k, n)")
    before_df = spark.sql("VALUES ('same', 1), (NULL, 3), ('gone', 4) t (k, n)")
    assert_rows(
        compute_deltas(after_df, before_df, ["k"]), (None, 2), ("new", 2), ("gone", -4)
    )
