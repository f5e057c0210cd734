"""Gift dimension tables, with helpers to enrich or aggregate gifts by dimension columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from giftwright.operators.grouping import sum_by_group, aggregate
from giftwright.operators.joins import lookup
from giftwright.operators.salting import find_keys_to_salt, salted_lookup


@dataclass(frozen=True)
class Dimension:
    """A lazily loaded dimension table that has one row per ``key`` and provides ``columns``."""

    key: str
    columns: tuple[str, ...]
    rows: Callable[[], DataFrame]


class DimensionContext:
    """Joins missing batch, sender, company or product columns onto a DataFrame on demand.

    Operators request the columns they need. The stored wide gift table needs few or no joins;
    staged gifts are joined only to the dimensions that provide those columns.

    Args:
        gifts: Loads all gift rows, which are counted to detect hot keys.
        dimensions: The available dimension tables.
    """

    def __init__(self, gifts: Callable[[], DataFrame], *dimensions: Dimension) -> None:
        self._gifts = gifts
        self._supplier = {
            name: dimension for dimension in dimensions for name in dimension.columns
        }
        self._hot_keys: dict[Dimension, list[object]] = {}

    def attach(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Left join the missing columns. Rows with an unmatched key are kept and get nulls.

        Indirect dimensions are joined to the directly referenced ones first, so ``rows`` is
        shuffled at most once per join key.
        """
        for dimension, missing in self._routes(rows, columns).items():
            dimension_df = self.attach(dimension.rows(), *missing)
            rows = self._join(
                rows, dimension_df.selectExpr(dimension.key, *missing), dimension
            )
        return rows

    def totals(
        self, rows: DataFrame, group_cols: Sequence[str], /, **measures: Column
    ) -> DataFrame:
        """Group by any mix of fact and dimension columns, pre-aggregating before the joins.

        This reduces a very large batch or company to a few rows on the map side. The measures must
        be counts or sums, unless ``group_cols`` includes the dimension join keys.
        """
        fact_cols = [name for name in group_cols if name in rows.columns]
        join_keys = sorted(
            {dim.key for dim in self._routes(rows, group_cols)} - set(group_cols)
        )
        subtotals = self.attach(
            aggregate(rows, join_keys + fact_cols, **measures), *group_cols
        )
        if join_keys:
            return sum_by_group(subtotals, group_cols, measures)
        return subtotals.selectExpr(*group_cols, *measures)

    def _join(
        self, rows: DataFrame, dimension_df: DataFrame, dimension: Dimension
    ) -> DataFrame:
        """Join a dimension, salting hot keys for gift-level rows.

        Pre-aggregated rows are too few to need salting.
        """
        key = dimension.key
        if "gift_id" not in rows.columns or key not in self._gifts().columns:
            return lookup(rows, dimension_df, key)
        if dimension not in self._hot_keys:
            self._hot_keys[dimension] = find_keys_to_salt(
                self._gifts(), dimension.rows(), key
            )
        return salted_lookup(rows, dimension_df, key, self._hot_keys[dimension])

    def _routes(
        self, rows: DataFrame, columns: Sequence[str]
    ) -> dict[Dimension, list[str]]:
        """Group the missing columns by the first dimension on their join path from ``rows``."""
        existing_cols = set(rows.columns)
        cols_by_dimension: dict[Dimension, list[str]] = {}
        for name in columns:
            if name not in existing_cols:
                dimension = self._supplier[name]
                while dimension.key not in existing_cols:
                    dimension = self._supplier[dimension.key]
                cols_by_dimension.setdefault(dimension, []).append(name)
        return cols_by_dimension
