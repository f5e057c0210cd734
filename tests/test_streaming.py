"""Streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from giftwright import Models, Settings
from giftwright.plans.upkeep import SEGMENTS_TABLE
from giftwright.session import temporary_options
from giftwright.sources.files import Location
from giftwright.sources.schemas import SourceError
from giftwright.streaming import gifts, updates
from giftwright.streaming.runtime import deduplicate_stream, read_landing_stream
from tests.comparing import assert_rows, assert_same_rows, query_duckdb_rows
from tests.exports import ExportBuilder, write_table

DISTINCT_UPDATES = "SELECT DISTINCT * FROM gift_versions WHERE update_id IS NOT NULL"


class StreamHarness:
    """Runs a streaming job against a landing directory, one file per micro-batch."""

    def __init__(self, warehouse, source, table, start):
        self.warehouse = warehouse
        self.table = table
        self.start = start
        self.models = Models.open(warehouse.spark, source)
        self.rows = ExportBuilder.read(source).rows[table]
        self.landing = f"{warehouse.root}-landing"
        self.files = 0

    def land(self, rows):
        """Write a landing file atomically so the stream never reads a partial file."""
        self.files += 1
        temp_path = Path(self.landing, f"_{self.files}")
        write_table(temp_path, self.table, rows)
        temp_path.rename(temp_path.with_name(f"{self.files}.parquet"))

    def watch(self, interval=None):
        spark = self.warehouse.spark
        stream_df = read_landing_stream(
            spark, self.landing, self.table, portion_bytes=1
        )
        with temporary_options(spark, {"spark.sql.shuffle.partitions": "2"}):
            return self.start(stream_df, self.models, self.warehouse, interval)

    def deliver(self, rows):
        self.land(rows)
        self.watch().awaitTermination()

    def deliver_all_with_a_crash(self, monkeypatch):
        """Process all rows, failing after the second micro-batch is published to force a replay."""
        original_publish = Location.publish

        def publish_then_fail(location, text):
            original_publish(location, text)
            raise ConnectionError

        self.deliver(self.rows[0::3])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Location, "publish", publish_then_fail)
            self.deliver(self.rows[1::3])
        self.deliver(self.rows[2::3])


def test_each_gift_is_staged_exactly_once(awkward, warehouse, monkeypatch):
    harness = StreamHarness(warehouse, awkward, "gifts", gifts.start_gift_staging)
    harness.deliver_all_with_a_crash(monkeypatch)
    expected = query_duckdb_rows(awkward, "SELECT DISTINCT * FROM int_gifts_enriched")
    assert_same_rows(warehouse.read(gifts.ENRICHED_GIFTS), expected)


def test_duplicates_are_dropped_before_stateful_operator(spark, tmp_path):
    rows = [{"gift_id": i if i < 10 else 0} for i in range(5000)]
    write_table(tmp_path / "landing" / "1.parquet", "gifts", rows)
    stream_df = read_landing_stream(spark, str(tmp_path / "landing"), "gifts")
    writer = (
        deduplicate_stream(stream_df, "gift_id")
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        10,
        0,
    )


def test_streaming_gmv_matches_batch_mart(awkward, warehouse, monkeypatch):
    StreamHarness(
        warehouse, awkward, "gifts", gifts.start_gmv_daily
    ).deliver_all_with_a_crash(monkeypatch)
    expected = query_duckdb_rows(awkward, "SELECT * FROM fct_gmv_daily")
    assert_same_rows(warehouse.read(gifts.GMV_MART), expected)


def test_cohorts_mature_by_event_time_and_include_late_gifts(empty, warehouse):
    make_gift = ExportBuilder().gift
    harness = StreamHarness(warehouse, empty, "gifts", gifts.start_acceptance_cohorts)
    first = make_gift(1, "2025-03-01", accepted=True)
    harness.deliver(
        [
            first,
            make_gift(1, None),
            make_gift(1, "2025-09-01", accepted=True, opened_at=None),
        ]
    )
    assert_rows(
        warehouse.read(gifts.COHORTS), (date(2025, 3, 1), 1, 1, 1, "in_flight", None)
    )

    harness.deliver([make_gift(1, "2025-03-15")])
    latest_cohort = (date(2025, 3, 15), 1, 0, 0, "in_flight", None)
    assert_rows(
        warehouse.read(gifts.COHORTS),
        (date(2025, 3, 1), 1, 1, 1, "matured", 1.0),
        latest_cohort,
    )

    harness.deliver([first, make_gift(1, "2025-03-01"), make_gift(1, "2025-03-01")])
    updated_cohort = (date(2025, 3, 1), 3, 1, 1, "matured", 0.3333)
    assert_rows(warehouse.read(gifts.COHORTS), updated_cohort, latest_cohort)


def test_available_now_run_resumes_from_processing_time_checkpoint(
    spark, empty, warehouse
):
    make_gift = ExportBuilder().gift
    first, second, third = (make_gift(1, "2025-03-01") for _ in range(3))
    harness = StreamHarness(warehouse, empty, "gifts", gifts.start_acceptance_cohorts)
    harness.land([first])
    query = harness.watch(interval="100 milliseconds")
    try:
        harness.land([first, second])
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.read(gifts.COHORTS).first().gifts_sent == 2
    harness.deliver([second, third])
    assert warehouse.read(gifts.COHORTS).first().gifts_sent == 3


def test_segment_changes_are_logged_as_gift_batch_grows(warehouse, tmp_path):
    exports = ExportBuilder()
    exports.sender(1)
    for batch_size in (100, 1, 1):
        exports.batch(1, gifts=batch_size, accepted=batch_size)
    exports.gift(404, "2025-01-01")
    harness = StreamHarness(
        warehouse,
        exports.write(tmp_path / "exports"),
        "gifts",
        gifts.start_sender_segment,
    )
    for rows in (harness.rows[:60], harness.rows[60:100], harness.rows[100:]):
        harness.deliver(rows)
    assert_rows(warehouse.read(SEGMENTS_TABLE), (1, 102, 1, 1.0, "targeted"))
    changes_df = warehouse.read(gifts.SEGMENT_CHANGES)
    assert_rows(
        changes_df.select("portion", "previous_segment", "sender_segment"),
        (0, None, "targeted"),
        (1, "targeted", "mass_outreach"),
        (2, "mass_outreach", "targeted"),
    )


def test_streaming_segments_match_batch_model_without_broadcast(
    awkward, warehouse, no_broadcast, monkeypatch
):
    harness = StreamHarness(warehouse, awkward, "gifts", gifts.start_sender_segment)
    harness.deliver_all_with_a_crash(monkeypatch)
    expected = query_duckdb_rows(
        awkward, "SELECT * FROM int_sender_segment WHERE company_id IS NOT NULL"
    )
    assert_same_rows(warehouse.read(SEGMENTS_TABLE), expected)


def test_upsert_keeps_latest_update_regardless_of_arrival_order(
    awkward, warehouse, monkeypatch
):
    harness = StreamHarness(
        warehouse, awkward, "gift_updates", updates.start_gift_upsert
    )
    harness.deliver_all_with_a_crash(monkeypatch)
    columns = ("update_id", "exported_at", "accepted_at", "final_amount_cents")
    versions_by_gift = defaultdict(list)
    for update in query_duckdb_rows(awkward, DISTINCT_UPDATES):
        versions_by_gift[update["gift_id"]].append([update[name] for name in columns])
    assert_rows(
        warehouse.read(updates.GIFT_STATES).select(
            "gift_id", "version_count", *columns
        ),
        *(
            (gift_id, len(versions), *max(versions))
            for gift_id, versions in versions_by_gift.items()
        ),
    )


def test_each_update_is_counted_once_in_seven_sliding_windows(
    awkward, warehouse, monkeypatch
):
    harness = StreamHarness(
        warehouse, awkward, "gift_updates", updates.start_quality_monitor
    )
    harness.deliver_all_with_a_crash(monkeypatch)
    batch_ids = {
        batch["batch_id"] for batch in ExportBuilder.read(awkward).rows["gift_batches"]
    }
    counts_by_window = defaultdict(Counter)
    for update in query_duckdb_rows(awkward, DISTINCT_UPDATES):
        cents = update["final_amount_cents"]
        is_amount_mismatch = cents is None or (
            cents <= 0 if update["was_accepted"] else cents != 0
        )
        issues = {
            "anomalies": update["has_lifecycle_anomaly"],
            "amount_mismatches": is_amount_mismatch,
            "unknown_batches": update["batch_id"] not in batch_ids,
        }
        for days_back in range(7):
            window_start = update["exported_at"].date() - timedelta(days=days_back)
            counts_by_window[window_start].update(
                {"update_count": 1, **issues, "with_issue": any(issues.values())}
            )
    expected = [(day, *counts.values()) for day, counts in counts_by_window.items()]
    assert_rows(warehouse.read(updates.ISSUE_COUNTS), *expected)
    assert_rows(
        warehouse.read(updates.QUALITY_WINDOWS),
        *(
            (day, total, *issues, with_issue / total)
            for day, total, *issues, with_issue in expected
        ),
    )


def test_stream_rejects_table_owned_by_batch_job(spark, empty, warehouse):
    warehouse.replace(gifts.COHORTS, spark.range(1))
    with pytest.raises(ValueError, match="belongs to a batch job"):
        StreamHarness(
            warehouse, empty, "gifts", gifts.start_acceptance_cohorts
        ).deliver([])


def test_stream_fails_on_lost_checkpoint(spark, empty, warehouse):
    warehouse.replace(gifts.COHORTS, spark.range(1), {"portion": 5})
    with pytest.raises(StreamingQueryException, match="is at portion 5"):
        StreamHarness(
            warehouse, empty, "gifts", gifts.start_acceptance_cohorts
        ).deliver([])


def test_streaming_segments_reject_changed_as_of_date(spark, empty, warehouse):
    harness = StreamHarness(warehouse, empty, "gifts", gifts.start_sender_segment)
    harness.deliver([])
    harness.models = Models.open(spark, empty, Settings(as_of=date(2026, 3, 1)))
    with pytest.raises(ValueError, match="other settings"):
        harness.deliver([])


def test_landing_stream_allows_empty_directory_but_rejects_missing_columns(
    spark, tmp_path
):
    assert read_landing_stream(spark, str(tmp_path), "gift_updates").isStreaming
    write_table(tmp_path / "1.parquet", "gifts", [])
    with pytest.raises(SourceError, match="update_id, exported_at"):
        read_landing_stream(spark, str(tmp_path), "gift_updates")
