"""Grouping helpers. Rows are partially aggregated before the shuffle, so hot keys cause no skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    greatest,
    inline,
    lead,
    least,
    max_by,
    negative,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)


def aggregate(
    rows: DataFrame, group_cols: Iterable[str], /, **measures: Column
) -> DataFrame:
    """Run ``groupBy().agg()``, aliasing each measure to its keyword name."""
    return rows.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )


def sum_by_group(
    rows: DataFrame, group_cols: Iterable[str], sum_cols: Iterable[str]
) -> DataFrame:
    """Sum columns per group, preserving their names."""
    return rows.groupBy(*group_cols).agg(
        *(F.expr(f"sum(`{name}`) AS `{name}`") for name in sum_cols)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each row into one row per variant, so all variants are computed in a single pass."""
    structs = (
        struct(*(expr.alias(name) for name, expr in variant.items()))
        for variant in variants
    )
    return inline(array(*structs))


def get_latest_per_key(
    rows: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_col``."""
    value_cols = [name for name in rows.columns if name not in key_cols]
    latest = aggregate(rows, key_cols, _newest=max_by(struct(*value_cols), version_col))
    return latest.select(*key_cols, "_newest.*")


def compute_deltas(
    added: DataFrame, removed: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Compute ``added`` minus ``removed`` per key and additive measure, dropping unchanged keys."""
    measures = [name for name in added.columns if name not in key_cols]
    negated = removed.withColumns({name: negative(name) for name in measures})
    deltas = sum_by_group(added.unionByName(negated), key_cols, measures)
    return deltas.filter(" OR ".join(f"`{name}` != 0" for name in measures))


def share_of_total(column: str, partition_cols: Sequence[str] = ()) -> Column:
    """Return each row's share of the column total in its group, or null if the total is 0.

    Each group is processed by a single task, so use this only for final reports whose size is
    bounded by a date range or a fixed set of labels. For unbounded tables, see
    :mod:`giftwright.operators.ordering`.
    """
    return try_divide(column, F.sum(column).over(Window.partitionBy(*partition_cols)))


def fill_gaps(
    rows: DataFrame,
    group_cols: Sequence[str],
    step_col: str,
    bounds: tuple[Column, Column],
    measures: Sequence[str],
) -> DataFrame:
    """Return a row per group for every ``step_col`` value (date or integer) within ``bounds``.

    The bounds are inclusive, and ``rows`` must have one row per group and step. Measures are 0 in
    generated rows. Rows with an out-of-range or null step are dropped, but their group is still
    filled.
    """
    start, end = bounds
    window = Window.partitionBy(*group_cols).orderBy(asc_nulls_last(step_col))
    ranges = rows.withColumns(
        {
            "_own": col(step_col),
            "_from": when(row_number().over(window) == 1, start).when(
                col(step_col).isNotNull(), greatest(step_col, start)
            ),
            "_to": least(lead(step_col).over(window) - 1, end),
        }
    )
    filled = ranges.filter("_from <= _to").withColumn(
        step_col, explode(sequence("_from", "_to"))
    )
    measure_exprs = {
        name: F.expr(f"if(_own = `{step_col}`, `{name}`, 0)") for name in measures
    }
    return filled.withColumns(measure_exprs).drop("_own", "_from", "_to")
