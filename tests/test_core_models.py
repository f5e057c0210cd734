"""Tests for the ten core models, using datasets small enough to verify by hand."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from giftwright import AT_SNAPSHOT, Models, SegmentRule, Settings
from giftwright.operators.staging import cast_raw_table
from giftwright.plans.models import STAGING
from giftwright.sources.schemas import SOURCE_TABLES
from tests.comparing import assert_rows, assert_same_rows, collect_by_key
from tests.exports import ExportBuilder

# Synthetic dataset. Gifts 1 and 2 produce a rounding tie, 4 and 6 cover both anomaly types, 5 and
# 6 straddle the 180-day boundary, 7 and 8 straddle the maturity cutoff, and 9 has no company.
NINE_GIFTS = {
    "companies": """
        1,Aspen,120,Technology,2024-06-01,PRO
        2,Birch,n/a,RETAIL,2024-07-01,Starter
        3,Cedar,8,media,2024-08-01,team""",
    "users": """
        10,2024-12-01,1
        11,2025-12-30,2
        12,2024-12-01,99
        13,2024-12-01,3""",
    "gift_batches": """
        100,10,2025-01-01 12:00:00,,Specific_Gift,false
        101,10,2025-06-29 12:00:00,2025-06-30 11:00:00,collection,true
        102,11,2025-12-17 09:00:00,,gift_of_choice,false
        103,12,2025-01-01 00:00:00,,collection,false
        104,12,2025-09-01 00:00:00,,collection,false
        105,13,2025-02-01 00:00:00,,collection,false""",
    "products": """
        1,Fern,Food,2500,false
        2,Moss,APPAREL,4000,true""",
    "gifts": """
        1,100,1,,2025-01-01 23:00:00,2025-01-02,2025-01-02 01:00:00,2025-01-03,2025-01-06,2500,false
        2,100,1,,2025-01-01 23:00:00,2025-01-02 23:00:00,2025-01-02 23:00:00,,,2501,true
        3,100,1,,2025-01-01 23:00:00,,,,,0,false
        4,100,2,,2025-01-01 23:00:00,2025-01-05,2025-01-04,,,4000,false
        5,101,2,,2025-06-30 11:59:59,2025-07-01,2025-07-05,,,4000,false
        6,101,2,,2025-06-30 12:00:00,,2025-07-05,,,3000,false
        7,102,1,,2025-12-17 23:59:59,2025-12-20,2025-12-31 23:59:59,,,2500,false
        8,102,9,,2025-12-18,2025-12-18 06:00:00,2025-12-19,2025-12-31 23:59:59,,1000,false
        9,104,1,,2025-09-01 00:00:00,2025-09-02,,,,0,false""",
}


@pytest.fixture(scope="module")
def nine_gifts(spark, tmp_path_factory):
    exports = ExportBuilder()
    for table, csv_text in NINE_GIFTS.items():
        exports.add_csv(table, csv_text)
    return Models.open(spark, exports.write(tmp_path_factory.mktemp("nine")))


def assert_lines(df, expected_csv):
    columns_sql = ", ".join(f"coalesce(string({name}), '')" for name in df.columns)
    actual_lines = [
        row[0] for row in df.selectExpr(f"concat_ws(',', {columns_sql})").collect()
    ]
    assert sorted(actual_lines) == sorted(
        line.strip() for line in expected_csv.strip().splitlines()
    )


def test_enriched_gift_flags_and_dimensions(nine_gifts):
    assert_lines(
        nine_gifts.int_gifts_enriched.select(
            "gift_id",
            "days_to_accept",
            "has_lifecycle_anomaly",
            "is_lifecycle_censored",
            "was_scheduled",
            "sender_user_id",
            "company_id",
            "employee_count",
            "category",
        ),
        """
        1,0,false,false,false,10,1,120,food
        2,1,false,false,false,10,1,120,food
        3,,false,false,false,10,1,120,food
        4,2,true,false,false,10,1,120,apparel
        5,4,false,false,true,10,1,120,apparel
        6,4,true,false,true,10,1,120,apparel
        7,14,false,true,false,11,2,,food
        8,1,false,true,false,11,2,,
        9,,false,false,false,12,,,food""",
    )


def test_segments(nine_gifts):
    assert_rows(
        nine_gifts.int_sender_segment,
        (1, 6, 2, 0.75, "targeted"),
        (2, 2, 2, 1.0, "targeted"),
        (None, 1, None, 0.0, "targeted"),
    )


def test_daily_gmv(nine_gifts):
    assert_lines(
        nine_gifts.fct_gmv_daily,
        """
        2025-01-02,targeted,pro,technology,false,false,specific_gift,2,1,5001,50.01,25.01
        2025-07-05,targeted,pro,technology,true,true,collection,1,0,4000,40.0,40.0
        2025-12-19,targeted,starter,retail,false,,gift_of_choice,1,0,1000,10.0,10.0
        2025-12-31,targeted,starter,retail,false,false,gift_of_choice,1,0,2500,25.0,25.0""",
    )


def test_acceptance_rate(nine_gifts):
    assert_lines(
        nine_gifts.fct_acceptance_rate,
        """
        2025-01-01,targeted,specific_gift,false,pro,technology,3,2,0.6667
        2025-06-30,targeted,collection,true,pro,technology,1,1,1.0
        2025-09-01,,collection,false,,,1,0,0.0
        2025-12-17,targeted,gift_of_choice,false,starter,retail,1,1,1.0""",
    )


def test_sender_ltv(nine_gifts):
    assert_lines(
        nine_gifts.fct_sender_ltv.drop("first_sent_at", "last_sent_at"),
        """
        10,1,pro,technology,targeted,2025-01-01 12:00:00,179,6,5,0.8333,160.01,130.01
        11,2,starter,retail,targeted,2025-12-17 09:00:00,0,2,2,1.0,35.0,
        12,,,,,2025-01-01 00:00:00,0,1,0,0.0,0.0,""",
    )


def test_segment_thresholds(spark, tmp_path):
    small_batch = (10, 2)
    cases = [
        ([(99, 0)], "targeted"),
        ([(50, 50), (50, 50)], "mass_outreach"),
        ([(49, 49), (51, 51)], "targeted"),
        ([small_batch] * 10, "mass_outreach"),
        ([small_batch] * 9 + [(10, 3)], "targeted"),
        ([small_batch] * 2499 + [(10, 3)], "targeted"),
        ([(10, 0, "2025-12-18")] * 10, "targeted"),
    ]
    exports = ExportBuilder()
    for company_id, (batches, _) in enumerate(cases):
        exports.sender(company_id)
        for batch in batches:
            exports.batch(company_id, *batch)
    source = exports.write(tmp_path)

    actual = collect_by_key(Models.open(spark, source).int_sender_segment, "company_id")
    assert [actual[n]["sender_segment"] for n in range(len(cases))] == [
        label for _, label in cases
    ]
    assert actual[2]["median_gifts_per_batch"] == 49
    assert actual[5]["acceptance_rate"] == 0.2
    assert actual[6]["acceptance_rate"] is None

    lenient_settings = Settings(as_of=date(2026, 1, 1), rule=SegmentRule(99, 49, 21))
    segments_df = Models.open(
        spark, source, lenient_settings
    ).int_sender_segment.select("sender_segment")
    assert_rows(segments_df.distinct(), ("mass_outreach",))


def test_first_180d_gmv_distinguishes_zero_from_null(spark, tmp_path):
    exports = ExportBuilder()
    exports.batch(1, gifts=1, accepted=1, on="2025-07-04 23:59:59")
    exports.batch(2, gifts=1, accepted=1, on="2025-07-05")
    exports.batch(3, gifts=1)
    exports.gift(exports.batch(4), "2025-12-01", accepted=True)
    exports.gift(exports.batch(5), "2024-01-01", accepted=True)
    exports.batch(6, gifts=1, accepted=1, final_amount_cents="n/a")
    exports.batch(7)
    exports.batch(None, gifts=1, accepted=1)
    exports.gift(404, "2025-01-01", accepted=True)
    ltv_df = Models.open(spark, exports.write(tmp_path)).fct_sender_ltv
    assert_rows(
        ltv_df.select("sender_user_id", "gmv_lifetime_usd", "gmv_first_180d_usd"),
        (1, 10.0, 10.0),
        (2, 10.0, None),
        (3, 0.0, 0.0),
        (4, 10.0, None),
        (5, 10.0, 10.0),
        (6, None, None),
        (None, 20.0, None),
    )


def test_gifts_with_invalid_amounts_are_counted_but_excluded_from_gmv(spark, tmp_path):
    exports = ExportBuilder()
    for day, amounts in {
        "01": ["1000", None],
        "02": ["?"],
        "03": ["-14", "-15"],
    }.items():
        for amount in amounts:
            exports.gift(
                None, f"2025-01-{day}", accepted=True, final_amount_cents=amount
            )
    gmv_df = Models.open(spark, exports.write(tmp_path)).fct_gmv_daily
    assert_rows(
        gmv_df.select("gifts_accepted", "gmv_cents", "gmv_usd", "avg_amount_usd"),
        (2, 1000, 10.0, 10.0),
        (1, None, None, None),
        (2, -29, -0.29, -0.15),
    )


def test_typed_and_string_exports_produce_same_staging_rows(spark, awkward, tmp_path):
    string_models = Models.open(spark, awkward)
    for table in SOURCE_TABLES:
        typed_df = cast_raw_table(string_models.raw[table], table)
        type_overrides = {
            name: typed_df[name].cast(
                "timestamp_ntz" if name == "sent_at" else "double"
            )
            for name in {"sent_at", "price_cents"} & set(typed_df.columns)
        }
        reordered_df = typed_df.withColumns(type_overrides).select(
            *reversed(typed_df.columns)
        )
        reordered_df.write.parquet(f"{tmp_path}/{table}.parquet")
    typed_models = Models.open(spark, str(tmp_path))
    for name in STAGING:
        assert_same_rows(getattr(typed_models, name), getattr(string_models, name))


def test_results_are_independent_of_session_time_zone(spark, awkward):
    auckland_session = spark.newSession()
    auckland_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    assert_same_rows(
        Models.open(auckland_session, awkward).fct_acceptance_rate,
        Models.open(spark, awkward).fct_acceptance_rate,
    )


def test_snapshot_timestamp_is_configurable(nine_gifts):
    settings = replace(AT_SNAPSHOT, snapshot_at=datetime(2025, 1, 6))
    censored_df = Models(nine_gifts.raw, settings).stg_gifts.filter(
        "is_lifecycle_censored"
    )
    assert_rows(censored_df.select("gift_id"), (1,))
    assert Settings.from_dict(settings.to_dict()) == settings
