"""The ten core models and their dependencies."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from giftwright.operators import (
    enrichment,
    marts,
    segmentation,
    sender_value,
    staging,
    versions,
)
from giftwright.operators.context import DimensionContext, Dimension
from giftwright.operators.joins import rows_with
from giftwright.session import fits_broadcast
from giftwright.settings import AT_SNAPSHOT, Settings
from giftwright.sources.raw import RawTables
from giftwright.sources.schemas import SourceError
from giftwright.sources.scratch import materialize
from giftwright.sources.warehouse import Warehouse

STAGING = (
    "stg_companies",
    "stg_users",
    "stg_gift_batches",
    "stg_gifts",
    "stg_products",
)
INTERMEDIATE = ("int_gifts_enriched", "int_sender_segment")
MARTS = ("fct_gmv_daily", "fct_acceptance_rate", "fct_sender_ltv")
LAYERS = {"staging": STAGING, "intermediate": INTERMEDIATE, "marts": MARTS}
MODEL_NAMES = (*STAGING, *INTERMEDIATE, *MARTS)


class Models:
    """Exposes each model as a lazy DataFrame.

    Args:
        raw: The raw exports by table name.
        settings: The reference dates and thresholds shared by all models.
        given: Precomputed models by name. The remaining models are built on top of them.
    """

    def __init__(
        self,
        raw: RawTables | Mapping[str, DataFrame],
        settings: Settings,
        **given: DataFrame,
    ) -> None:
        unknown = sorted(set(given) - set(MODEL_NAMES))
        if unknown:
            raise ValueError(f"Unknown model(s): {', '.join(unknown)}")
        self.raw = raw
        self.settings = settings
        self._given = given
        # An instance attribute shadows the cached property of the same name.
        vars(self).update(given)

    @classmethod
    def open(
        cls, spark: SparkSession, source: str, settings: Settings | None = None
    ) -> Models:
        """Load models from a directory of raw exports or a warehouse populated by a refresh.

        Without ``settings``, exports are evaluated as of their snapshot and a warehouse as of its
        refresh. With different settings, a warehouse's segments and marts are recomputed.
        """
        raw = RawTables(spark, source)
        warehouse = Warehouse(spark, source).snapshot()
        build_tag = warehouse.tag("stg_gifts")
        if "settings" not in build_tag:
            return cls(raw, settings or AT_SNAPSHOT)
        if any(warehouse.tag(name) != build_tag for name in STAGING):
            raise SourceError(
                f"The staging tables in {source} are from different refreshes"
            )
        build_settings = Settings.from_dict(build_tag["settings"])
        settings = settings or build_settings
        if settings.snapshot_at != build_settings.snapshot_at:
            raise SourceError(
                f"{source} was staged for the snapshot at {build_settings.snapshot_at}"
            )
        reusable = (
            MODEL_NAMES
            if settings == build_settings
            else (*STAGING, "int_gifts_enriched")
        )
        stored = {
            name: warehouse.read(name)
            for name in reusable
            if warehouse.tag(name) == build_tag
        }
        return cls(raw, settings, **stored)

    def over(
        self,
        gifts: DataFrame,
        segments: DataFrame | None = None,
        settings: Settings | None = None,
    ) -> Models:
        """Return the same models over different staged gifts, optionally with fixed segments."""
        precomputed = {name: df for name, df in vars(self).items() if name in STAGING}
        precomputed["stg_gifts"] = gifts
        if segments is not None:
            precomputed["int_sender_segment"] = segments
        return Models(self.raw, settings or self.settings, **precomputed)

    def over_part(self, gifts: DataFrame, segments: DataFrame | None = None) -> Models:
        """Like :meth:`over`, but for the small subset of gifts in one load or micro-batch.

        A left join cannot broadcast the gifts, so it would fully shuffle a large batch table for
        every subset. To avoid this, the table is first filtered to the batches the gifts reference.
        """
        if fits_broadcast(self.stg_gift_batches):
            return self.over(gifts, segments)
        subset = self.over(materialize(gifts), segments)
        batch_ids = subset.stg_gifts.select("batch_id").distinct()
        subset.stg_gift_batches = rows_with(
            self.stg_gift_batches, batch_ids, ["batch_id"]
        )
        subset.first_activity = self.first_activity
        return subset

    def for_several_passes(self) -> Models:
        """Return models that parse, enrich and segment the gifts once for all marts.

        Unless already stored, the required columns are materialized to scratch tables.
        """
        if "int_sender_segment" in self._given:
            return self
        enriched = self.context.attach(
            self.gifts, *marts.CONTEXT_INPUTS, "first_active_at"
        )
        gifts = materialize(
            enriched.select(
                *marts.GIFT_INPUTS, *marts.CONTEXT_INPUTS, "first_active_at"
            )
        )
        return self.over(gifts, materialize(self.over(gifts).int_sender_segment))

    def loads(self, load_dates: Sequence[date]) -> Iterator[tuple[date, DataFrame]]:
        """Yield each load date with its subset of :attr:`updates`."""
        for load_date, raw_updates in versions.split_into_loads(
            self.raw["gift_updates"], load_dates
        ):
            yield load_date, staging.stage_updates(raw_updates, self.settings)

    @property
    def gifts(self) -> DataFrame:
        """The gift rows to analyse with :attr:`context`: the enriched table, if precomputed."""
        return (
            self.int_gifts_enriched
            if "int_gifts_enriched" in self._given
            else self.lifecycles
        )

    @cached_property
    def lifecycles(self) -> DataFrame:
        """The rows of :attr:`stg_gifts`, for queries that filter on timestamps or flags."""
        if "stg_gifts" in self._given:
            return self.stg_gifts
        return staging.stage_for_lifecycle_filters(self.raw["gifts"], self.settings)

    @cached_property
    def context(self) -> DimensionContext:
        """The dimensions that can be joined to gifts."""
        return DimensionContext(
            lambda: self.gifts,
            Dimension(
                "batch_id", enrichment.BATCH_COLUMNS, lambda: self.stg_gift_batches
            ),
            Dimension(
                "sender_user_id", enrichment.ACCOUNT_COLUMNS, lambda: self.accounts
            ),
            Dimension(
                "sender_user_id", ("first_active_at",), lambda: self.first_activity
            ),
            Dimension(
                "company_id", ("sender_segment",), lambda: self.int_sender_segment
            ),
            Dimension(
                "product_id", enrichment.PRODUCT_COLUMNS, lambda: self.stg_products
            ),
        )

    @cached_property
    def stg_companies(self) -> DataFrame:
        """One row per customer account."""
        return staging.stage_companies(self.raw["companies"])

    @cached_property
    def stg_users(self) -> DataFrame:
        """One row per user."""
        return staging.stage_users(self.raw["users"])

    @cached_property
    def stg_gift_batches(self) -> DataFrame:
        """One row per gift batch (send action)."""
        return staging.stage_batches(self.raw["gift_batches"])

    @cached_property
    def stg_products(self) -> DataFrame:
        """One row per catalogue entry."""
        return staging.stage_products(self.raw["products"])

    @cached_property
    def stg_gifts(self) -> DataFrame:
        """One row per exported gift row, including duplicates."""
        return staging.stage_gifts(self.raw["gifts"], self.settings)

    @cached_property
    def updates(self) -> DataFrame:
        """The staged feed of gifts that changed after the snapshot."""
        return staging.stage_updates(self.raw["gift_updates"], self.settings)

    @cached_property
    def accounts(self) -> DataFrame:
        """One row per user, joined to their company."""
        return enrichment.build_sender_accounts(self.stg_users, self.stg_companies)

    @cached_property
    def first_activity(self) -> DataFrame:
        """One row per sender with at least one batch."""
        return sender_value.first_activity(self.stg_gift_batches)

    @cached_property
    def int_gifts_enriched(self) -> DataFrame:
        """One denormalized row per staged gift row."""
        return enrichment.enrich_gifts(self.stg_gifts, self.context)

    @cached_property
    def int_sender_segment(self) -> DataFrame:
        """One row per company with gifts, labelled with its segment."""
        return segmentation.segment_companies(self.gifts, self.context, self.settings)

    @cached_property
    def fct_gmv_daily(self) -> DataFrame:
        """GMV by acceptance date and dimension."""
        return marts.build_daily_gmv(self.gifts, self.context)

    @cached_property
    def fct_acceptance_rate(self) -> DataFrame:
        """Acceptance rate by send date and dimension."""
        return marts.build_daily_acceptance(self.gifts, self.context, self.settings)

    @cached_property
    def fct_sender_ltv(self) -> DataFrame:
        """Lifetime value per sender."""
        return sender_value.build_sender_ltv(self.gifts, self.context, self.settings)
