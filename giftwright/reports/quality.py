"""Data quality checks that report issues in the source tables without modifying the data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    lower,
    try_divide,
    unix_date,
    when,
)

from giftwright.functions import lifecycle
from giftwright.functions.arithmetic import coalesce_zero, sum_or_zero
from giftwright.functions.times import period_start, days_between
from giftwright.operators.grouping import (
    aggregate,
    explode_variants,
    share_of_total,
    union_all,
)
from giftwright.operators.salting import find_keys_to_salt, salted_lookup
from giftwright.operators.staging import cast_raw_column
from giftwright.plans.models import Models
from giftwright.settings import Settings
from giftwright.sources.raw import RawTables
from giftwright.sources.schemas import (
    FOREIGN_KEYS,
    KNOWN_LABELS,
    RAW_COLUMNS,
    SOURCE_TABLES,
    ColumnKind,
    get_key_column,
)
from giftwright.sources.warehouse import Warehouse

PARSED_COLUMN_KINDS = (ColumnKind.TIME, ColumnKind.INTEGER, ColumnKind.FLAG)
LATE_SIGNUP = "created_after_first_batch"


def key_profile(spark: SparkSession, source: str) -> DataFrame:
    """Check primary key uniqueness in each source table, since duplicates inflate amounts."""
    raw = RawTables(spark, source)
    return union_all(profile_key(raw[table], table) for table in SOURCE_TABLES)


def profile_key(df: DataFrame, table: str) -> DataFrame:
    """Return one row of null, distinct and duplicate key counts for a source table."""
    key = col(get_key_column(table))
    counts = aggregate(
        aggregate(df, [get_key_column(table)], copies=count("*")),
        [],
        table_name=lit(table),
        row_count=sum_or_zero("copies"),
        null_keys=sum_or_zero("copies", key.isNull()),
        distinct_keys=count(key),
        repeated_keys=count(when(col("copies") > 1, key)),
    )
    return counts.selectExpr(
        "*",
        "row_count - null_keys - distinct_keys AS surplus_rows",
        "null_keys = 0 AND repeated_keys = 0 AS is_unique",
    )


def category_domains(spark: SparkSession, source: str) -> DataFrame:
    """Count the values of each categorical column and flag unexpected ones."""
    raw = RawTables(spark, source)
    return union_all(
        count_labels(raw[table], column)
        for table in SOURCE_TABLES
        for column, kind in RAW_COLUMNS[table].items()
        if kind is ColumnKind.LABEL
    )


def count_labels(df: DataFrame, column: str) -> DataFrame:
    """Count rows per lowercased label. ``is_expected`` is null for columns without known labels."""
    if column in KNOWN_LABELS:
        is_expected = col("label").isin(*KNOWN_LABELS[column]).eqNullSafe(True)
    else:
        is_expected = lit(None).cast("boolean")
    labels = df.select(lit(column).alias("column_name"), lower(column).alias("label"))
    counts = aggregate(labels, labels.columns, row_count=count("*"))
    return counts.withColumn("is_expected", is_expected)


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count rows with null or orphaned foreign keys, which cannot join to their dimensions."""
    raw = RawTables(spark, source)
    return union_all(count_orphans(raw, *foreign_key) for foreign_key in FOREIGN_KEYS)


def count_orphans(
    raw: RawTables | Mapping[str, DataFrame], child: str, column: str, parent: str
) -> DataFrame:
    """Count null and orphan rows for a foreign key, pre-aggregating to join each value once."""
    key_counts = aggregate(
        raw[child].selectExpr(f"{column} AS id"), ["id"], uses=count("*")
    )
    parent_keys = (
        raw[parent]
        .selectExpr(f"{get_key_column(parent)} AS id", "true AS is_known")
        .distinct()
    )
    is_orphan = expr("id IS NOT NULL AND is_known IS NULL")
    return aggregate(
        key_counts.join(parent_keys, "id", "left"),
        [],
        foreign_key=lit(f"{child}.{column}"),
        child_rows=sum_or_zero("uses"),
        null_rows=sum_or_zero("uses", isnull("id")),
        orphan_rows=sum_or_zero("uses", is_orphan),
        missing_keys=count_if(is_orphan),
    )


def unreadable_values(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write the values that staging silently casts to null, so they can be fixed upstream."""
    raw = RawTables(spark, source)
    failures = union_all(
        find_parse_failures(raw[table], table) for table in SOURCE_TABLES
    )
    return Warehouse(spark, destination).replace("rejected_values", failures)


def find_parse_failures(df: DataFrame, table: str) -> DataFrame:
    """Return the non-null source values that become null when cast in staging."""
    column_kinds = {
        name: kind
        for name, kind in RAW_COLUMNS[table].items()
        if kind in PARSED_COLUMN_KINDS
    }
    failed_values = {
        name: when(
            cast_raw_column(name, kind, df.schema[name].dataType).isNull(),
            col(name).cast("string"),
        )
        for name, kind in column_kinds.items()
    }
    failed_rows = df.withColumns(failed_values).filter(
        coalesce(*column_kinds).isNotNull()
    )
    stack_args = ", ".join(
        f"'{name}', '{kind}', {name}" for name, kind in column_kinds.items()
    )
    unpivoted = failed_rows.selectExpr(
        f"'{table}' AS table_name",
        f"{get_key_column(table)} AS row_key",
        f"stack({len(column_kinds)}, {stack_args}) AS (column_name, expected_form, raw_text)",
    )
    return aggregate(
        unpivoted.filter("raw_text IS NOT NULL"), unpivoted.columns, copies=count("*")
    )


def anomaly_breakdown(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Count stage order violations by kind, including those not covered by the anomaly flag."""
    return count_stage_order_violations(Models.open(spark, source, settings).stg_gifts)


def count_stage_order_violations(gifts: DataFrame) -> DataFrame:
    """Return two rows of counts per transition: out-of-order stages and missing earlier stages."""
    conditions = {}
    for earlier, later in lifecycle.STAGE_TRANSITIONS:
        conditions[f"{later}_before_{earlier}"] = expr(f"{later}_at < {earlier}_at")
        conditions[f"{later}_without_{earlier}"] = expr(
            f"was_{later} AND NOT was_{earlier}"
        )
    return gifts.agg(
        explode_variants(
            {
                "kind": lit(kind),
                "gift_count": count_if(condition),
                "flagged_count": count_if(condition & col("has_lifecycle_anomaly")),
                "amount_cents": sum_or_zero("final_amount_cents", condition),
            }
            for kind, condition in conditions.items()
        )
    )


def censoring_profile(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Count timestamps censored at the snapshot and sum the affected amounts, per stage."""
    models = Models.open(spark, source, settings)
    return count_censored_stages(models.stg_gifts, models.settings)


def count_censored_stages(gifts: DataFrame, settings: Settings) -> DataFrame:
    """Return censoring metrics for each censorable stage, plus an overall ``any`` row."""
    stages = {
        stage: (col(f"was_{stage}"), lifecycle.is_pending(stage, settings))
        for stage in lifecycle.CENSORABLE_STAGES
    }
    reached_any = expr(" OR ".join(f"was_{stage}" for stage in stages))
    stages["any"] = (reached_any, col("is_lifecycle_censored"))
    return gifts.agg(
        explode_variants(
            {
                "stage": lit(stage),
                "reached": count_if(reached),
                "censored": count_if(censored),
                "censored_share": try_divide(count_if(censored), count_if(reached)),
                "censored_cents": sum_or_zero("final_amount_cents", censored),
            }
            for stage, (reached, censored) in stages.items()
        )
    )


def amount_consistency(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """List accepted gifts without a positive amount and unaccepted gifts whose amount is not 0."""
    return find_amount_violations(Models.open(spark, source, settings).lifecycles)


def find_amount_violations(gifts: DataFrame) -> DataFrame:
    """Return each gift with an invalid amount, along with its source row count."""
    validated = gifts.withColumn("violation", lifecycle.amount_violation())
    return aggregate(
        validated.filter("violation IS NOT NULL"),
        ["gift_id", "violation", "was_accepted", "final_amount_cents"],
        copies=count("*"),
    )


def signup_integrity(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Flag users who were created after their first batch or have no batches."""
    models = Models.open(spark, source, settings)
    return check_signups(models.stg_users, models.first_activity)


def check_signups(users: DataFrame, first_activity: DataFrame) -> DataFrame:
    """Assign each user a ``status`` by comparing their signup time with their first activity."""
    senders = first_activity.withColumnRenamed("sender_user_id", "user_id")
    is_late = col("user_created_at") > col("first_active_at")
    status = (
        when(isnull("batch_count"), "no_batch")
        .when(is_late.isNull(), "unknown")
        .when(is_late, LATE_SIGNUP)
        .otherwise("ok")
    )
    return users.join(senders, "user_id", "left").select(
        "user_id",
        "user_created_at",
        coalesce_zero("batch_count").alias("batch_count"),
        "first_active_at",
        status.alias("status"),
        when(is_late, days_between("first_active_at", "user_created_at")).alias(
            "days_late"
        ),
    )


def scheduling_profile(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Show how many batches are scheduled and the lag from batch creation to send."""
    models = Models.open(spark, source, settings)
    return profile_send_lags(models.lifecycles, models.stg_gift_batches)


def profile_send_lags(gifts: DataFrame, batches: DataFrame) -> DataFrame:
    """Return counts and send lag statistics for scheduled and unscheduled batches."""
    batches = batches.select(
        "batch_id", "batch_created_at", lifecycle.was_scheduled().alias("was_scheduled")
    )
    lag = days_between("batch_created_at", "sent_at")
    skewed_keys = find_keys_to_salt(gifts, batches, "batch_id")
    lag_stats = aggregate(
        salted_lookup(gifts, batches, "batch_id", skewed_keys, "inner"),
        ["was_scheduled"],
        gift_count=count("*"),
        min_lag_days=F.min(lag),
        mean_lag_days=avg(lag),
        max_lag_days=F.max(lag),
    )
    counts = aggregate(batches, ["was_scheduled"], batch_count=count("*"))
    shares = counts.withColumn("batch_share", share_of_total("batch_count"))
    return shares.join(lag_stats, "was_scheduled", "left").fillna({"gift_count": 0})


def quality_weekly_alerts(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Track the four known data issues by week and alert on week-over-week increases."""
    models = Models.open(spark, source, settings)
    signups = check_signups(models.stg_users, models.first_activity)
    return track_weekly_issues(models.lifecycles, signups)


def track_weekly_issues(gifts: DataFrame, signups: DataFrame) -> DataFrame:
    """Return a count and alert flag per issue and week, omitting zero counts."""
    gift_issues = aggregate(
        gifts.filter("was_sent").withColumn(
            "week_start", period_start("sent_at", "week")
        ),
        ["week_start"],
        lifecycle_anomaly=count_if("has_lifecycle_anomaly"),
        censored=count_if("is_lifecycle_censored"),
        amount_mismatch=count(lifecycle.amount_violation()),
    )
    user_issues = aggregate(
        signups.withColumn("week_start", period_start("first_active_at", "week")),
        ["week_start"],
        late_signup=count_if(col("status") == LATE_SIGNUP),
    )
    weekly = union_all(
        issues.unpivot("week_start", None, "issue", "issue_count")
        for issues in (gift_issues, user_issues)
    )
    issue_window = Window.partitionBy("issue").orderBy(unix_date("week_start"))
    prior_week_window = issue_window.rangeBetween(-7, -7)
    return (
        weekly.filter("issue_count > 0")
        .select("issue", "week_start", "issue_count")
        .withColumn(
            "previous_count",
            coalesce_zero(F.sum("issue_count").over(prior_week_window)),
        )
        .withColumn("is_alert", col("issue_count") > col("previous_count"))
    )
