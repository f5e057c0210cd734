"""Test the column functions against plain Python reference implementations."""

import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, unix_micros

from giftwright.functions import arithmetic, times
from giftwright.functions.parsing import parse_boolean, parse_integer, parse_timestamp
from tests.comparing import assert_rows

EPOCH = datetime(1970, 1, 1)
TIMESTAMP_PATTERN = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)"
    r"(?:[ T](\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?(?:Z| UTC|([+-])(\d\d):([0-5]\d))?)?",
    re.ASCII,
)


def evaluate(spark, column, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return dict(df.select("text", column).collect())


def expected_micros(text):
    match = TIMESTAMP_PATTERN.fullmatch(text.strip(" "))
    if not match:
        return None
    *datetime_parts, fraction, sign, hours, minutes = match.groups("0")
    offset = timedelta(hours=int(hours), minutes=int(minutes))
    try:
        local = datetime(*map(int, datetime_parts), int(fraction.ljust(6, "0"))) - EPOCH
    except ValueError:
        return None
    if offset > timedelta(hours=18):
        return None
    return (local + offset if sign == "-" else local - offset) // timedelta(
        microseconds=1
    )


def assert_times_match(spark, texts):
    actual = evaluate(spark, unix_micros(parse_timestamp("text")), list(texts))
    assert actual == {text: expected_micros(text) for text in actual}


def test_equivalent_timestamp_formats_parse_to_same_instant(spark):
    texts = [
        "2025-12-31 23:59:59",
        " 2025-12-31T23:59:59 ",
        "2025-12-31T23:59:59Z",
        "2025-12-31 23:59:59.000 UTC",
        "2026-01-01T05:29:59+05:30",
        "2025-12-31 05:59:59-18:00",
    ]
    actual = evaluate(spark, parse_timestamp("text").cast("string"), texts)
    assert set(actual.values()) == {"2025-12-31 23:59:59"}


def test_parse_timestamp_is_stricter_than_cast(spark):
    texts = [
        "2025",
        "10:00:00",
        "2025-03-17 08:00",
        "2025-3-7",
        "0000-01-01 00:00:00",
        "2025-03-17 08:00:0Z",
        "2025-3-17 8:00:00.5",
        "12025-3-17 08:00:00",
        "2025-03-17 08:00:00\n",
        "2025-03-17 08:00:00 Europe/Oslo",
    ]
    assert None not in evaluate(spark, expr("string(timestamp(text))"), texts).values()
    assert set(
        evaluate(spark, parse_timestamp("text"), [*texts, "", None]).values()
    ) == {None}


@pytest.mark.parametrize(
    "valid", ["2024-02-29 23:59:09", "0001-01-01T00:00:00.5+18:00"]
)
def test_parse_timestamp_matches_reference_on_mutated_input(spark, valid):
    chars = "0169 -:.+TZ\t٣"
    positions = range(len(valid))
    deletions = [valid[:pos] + valid[pos + 1 :] for pos in positions]
    mutations = {
        text[:pos] + char + text[pos:]
        for text, pos, char in product(
            [valid, *deletions], range(len(valid) + 1), chars
        )
    }
    assert_times_match(spark, [*mutations, *deletions, "2024-02-29".center(19)])


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.datetimes(), st.sampled_from(["", "Z", "-09:30", "+18:01"])),
        min_size=30,
    )
)
def test_parse_timestamp_matches_reference_on_arbitrary_datetimes(spark, instants):
    texts = [f"{instant}{zone}" for instant, zone in instants]
    assert_times_match(spark, [*texts, *(text[:19] for text in texts)])


def test_parse_integer(spark):
    expected = {
        " +0042 ": 42,
        "-7": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [str(2**63), "12.5", "1,200", "$25", "1e3", "", "-", "٣", "7\n", None]
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, parse_integer("text"), list(expected)) == expected


def test_parse_boolean(spark):
    expected = {"TRUE": True, " fAlse ": False}
    expected |= dict.fromkeys(["yes", "0", "t", "", "true\t", None])
    assert evaluate(spark, parse_boolean("text"), list(expected)) == expected


def test_rounding_matches_decimal_half_up(spark):
    operands_df = spark.range(-330, 330).selectExpr(
        "id AS a", "explode(sequence(0L, 160L)) AS b"
    )
    for a, b, quotient, rate in operands_df.select(
        "a",
        "b",
        arithmetic.rounded_quotient("a", "b"),
        arithmetic.rounded_rate("a", "b"),
    ).collect():
        if b == 0:
            assert quotient is None and rate is None
            continue
        exact = Decimal(a) / b
        assert quotient == exact.quantize(Decimal(1), ROUND_HALF_UP)
        assert a < 0 or rate == float(exact.quantize(Decimal("0.0001"), ROUND_HALF_UP))


def test_counts_in_the_trillions_do_not_overflow(spark):
    counts_df = spark.sql("SELECT 3000000000001 AS a, 9000000000000 AS b")
    assert_rows(
        counts_df.select(
            arithmetic.exact_product("a", "b"), arithmetic.rounded_rate("a", "b")
        ),
        (3_000_000_000_001 * 9_000_000_000_000, 0.3333),
    )


def test_cents_to_dollars_round_trip(spark):
    amounts_df = spark.range(-50_000, 50_000).withColumn(
        "usd", arithmetic.cents_to_dollars("id")
    )
    assert amounts_df.filter(arithmetic.dollars_to_cents("usd") != col("id")).isEmpty()


@pytest.mark.parametrize(
    ("end", "days"),
    [
        ("2025-01-02 01:00:00", 0),
        ("2025-01-02 23:00:00", 1),
        ("2024-12-31 11:00:00", -1),
    ],
)
def test_days_between_truncates_elapsed_time_toward_zero(spark, end, days):
    df = spark.sql(
        f"SELECT TIMESTAMP '2025-01-01 23:00:00' AS a, TIMESTAMP '{end}' AS b"
    )
    assert_rows(df.select(times.days_between("a", "b")), (days,))
