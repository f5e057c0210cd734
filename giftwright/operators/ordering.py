"""Running totals, ranks and percentiles over groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lag,
    lit,
    max_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from giftwright.functions.arithmetic import coalesce_zero
from giftwright.operators.grouping import aggregate
from giftwright.operators.salting import find_hot_keys
from giftwright.sources.scratch import materialize

# Number of hash buckets per group in the first stage of a two-stage top-k ranking.
TOP_K_HEATS = 1024


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add running totals and lag columns per group without shuffling a whole group to one task.

    Rows are range partitioned evenly by the sort order, so a large group spans many partitions.
    Each partition is summed locally, then offset by the group's subtotals from other partitions.

    Args:
        rows: The input DataFrame. ``order_cols`` must be unique within a group.
        group_cols: The grouping columns; empty for a global ordering.
        order_cols: The columns to sort by, ascending.
        totals: For each name, adds ``<name>``, the sum up to and including the current row, and
            ``<name>_overall``, the sum over the group.
        previous: For each column, adds ``previous_<column>``, its value in the preceding row.
    """
    totals = totals or {}
    ranged = rows.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned = materialize(ranged).withColumn("_group", struct(lit(0), *group_cols))
    offsets = _compute_slice_offsets(partitioned, order_cols, totals, previous)

    local_window = Window.partitionBy("_slice", "_group")
    ordered_window = local_window.orderBy(*order_cols)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_cols = {}
    for name, expr in totals.items():
        new_cols[name] = F.sum(expr).over(running_window) + coalesce_zero(
            f"_before_{name}"
        )
        new_cols[f"{name}_overall"] = coalesce(
            f"_overall_{name}", F.sum(expr).over(local_window)
        )
    for name in previous:
        is_first_row = row_number().over(ordered_window) == 1
        new_cols[f"previous_{name}"] = when(
            is_first_row, col(f"_before_{name}")
        ).otherwise(lag(name).over(ordered_window))
    # Safe to broadcast: there are at most two offset rows per partition, regardless of table size.
    joined = partitioned.join(broadcast(offsets), ["_slice", "_group"], "left")
    return joined.select(
        *rows.columns, *(expr.alias(name) for name, expr in new_cols.items())
    )


def with_running_totals_per_entity(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`with_running_totals`, but for mostly small groups, such as a gift's versions.

    Small groups use a regular window, which needs one shuffle. Only groups too large for one task
    are range partitioned.
    """
    window = Window.partitionBy(*group_cols)
    ordered_window = window.orderBy(*order_cols)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_cols = {}
    for name, expr in (totals or {}).items():
        new_cols |= {
            name: F.sum(expr).over(running_window),
            f"{name}_overall": F.sum(expr).over(window),
        }
    new_cols |= {
        f"previous_{name}": lag(name).over(ordered_window) for name in previous
    }

    df = materialize(rows)
    key = xxhash64(*group_cols)
    hot_keys = list(find_hot_keys(df.select(key.alias("key")), "key"))
    if not hot_keys:
        return df.withColumns(new_cols)
    skewed_df = with_running_totals(
        df.filter(key.isin(hot_keys)), group_cols, order_cols, totals, previous
    )
    return df.filter(~key.isin(hot_keys)).withColumns(new_cols).unionByName(skewed_df)


def _compute_slice_offsets(
    df: DataFrame,
    order_cols: Sequence[str],
    totals: Mapping[str, Column],
    previous: Sequence[str],
) -> DataFrame:
    """Compute cross-partition offsets, group totals and lag values for each partition.

    Only a partition's first and last group are included, as no others can span partitions.
    """
    bounds = aggregate(df, ["_slice"], ends=array(F.min("_group"), F.max("_group")))
    boundary_groups = bounds.select("_slice", explode("ends").alias("_group"))
    subtotals = aggregate(
        df.join(broadcast(boundary_groups), ["_slice", "_group"], "left_semi"),
        ["_slice", "_group"],
        **{name: F.sum(expr) for name, expr in totals.items()},
        **{name: max_by(name, struct(*order_cols)) for name in previous},
    )
    window = Window.partitionBy("_group")
    ordered_window = window.orderBy("_slice")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    return subtotals.select(
        "_slice",
        "_group",
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in totals
        ),
        *(F.sum(name).over(window).alias(f"_overall_{name}") for name in totals),
        *(lag(name).over(ordered_window).alias(f"_before_{name}") for name in previous),
    )


def rank_values(
    histogram: DataFrame, group_cols: Sequence[str], value: str, count_col: str
) -> DataFrame:
    """Add cumulative counts to a histogram for :func:`exact_percentile` and :func:`exact_median`.

    The histogram must have one row per group and value. Null values are not counted.
    """
    weight = when(col(value).isNotNull(), col(count_col)).otherwise(0)
    return with_running_totals(histogram, group_cols, [value], {"position": weight})


def exact_percentile(value: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile of the :func:`rank_values` output."""
    return F.expr(
        f"min(`{value}`) FILTER (WHERE 100 * position >= {percent} * position_overall)"
    )


def exact_median(value: str) -> Column:
    """Return an aggregate for the middle ranked value, or the mean of the two middle values."""
    upper_median = F.expr(
        f"min(`{value}`) FILTER (WHERE 2 * position > position_overall)"
    )
    return (exact_percentile(value, 50) + upper_median) / 2


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], value: str, key: str, n: int, rank: str
) -> DataFrame:
    """Return the top ``n`` rows per group by descending ``value``, breaking ties by lowest ``key``.

    Hash buckets within each group are ranked in parallel first, so the final ranking processes a
    bounded number of rows.
    """

    def keep_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(desc(value), key)
        return df.withColumn(rank, row_number().over(window)).filter(col(rank) <= n)

    candidates = keep_top_n(rows, *group_cols, pmod(xxhash64(key), lit(TOP_K_HEATS)))
    return keep_top_n(candidates, *group_cols).withColumn(rank, col(rank).cast("long"))
