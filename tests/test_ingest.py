"""Test CSV ingestion. All edge-case and malformed input here is synthetic."""

import csv
import gzip

import pytest

from giftwright import AT_SNAPSHOT, Models
from giftwright.plans.ingest import gift_csv_quarantine, ingest_csv_exports
from giftwright.sources.csv_exports import read_csv_export
from giftwright.sources.csv_lines import HEADER
from giftwright.sources.schemas import RAW_COLUMNS, SOURCE_TABLES, SourceError
from tests.comparing import assert_rows, assert_same_rows, collect_by_key, records
from tests.exports import ExportBuilder

EDGE_CASE_NAMES = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    '","',
    "back\\slash\\",
    '\\"',
    "unix\nbreak",
    "windows\r\nbreak",
    "old\rbreak",
    "\n",
    "  padded  ",
    " ",
    "#hash",
    "null",
    "nul\0byte",
    'quoted "\0" nul',
    "\N{BYTE ORDER MARK}mark",
    "Ås 商会 🎁",
    "name",
    "x" * 70_000,
]


def deliver(output_dir, exports):
    for table in SOURCE_TABLES:
        with open(
            output_dir / f"{table}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(file, list(reversed(RAW_COLUMNS[table])))
            writer.writeheader()
            writer.writerows(exports.rows[table])
    return str(output_dir)


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_values_round_trip(spark, tmp_path, line_ending, quoting):
    path = tmp_path / "companies.csv"
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=line_ending, quoting=quoting)
        writer.writerow(RAW_COLUMNS["companies"])
        writer.writerows(
            [n, name, "", None, "", name] for n, name in enumerate(EDGE_CASE_NAMES)
        )
    assert_rows(
        read_csv_export(spark, str(path), "companies"),
        *((n, name, None, None, None, name) for n, name in enumerate(EDGE_CASE_NAMES)),
    )


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("user_id,created_at,company_id\n1,noon,10\n")
    csv_with_bom = b"\xef\xbb\xbfcompany_id,note,user_id,created_at\r\n20,x,2,"
    (tmp_path / "b [2].csv").write_bytes(csv_with_bom)
    compressed = gzip.compress(b"created_at,company_id,user_id\ndusk,30,3\n")
    (tmp_path / "c.csv.gz").write_bytes(compressed)
    (tmp_path / "d.csv").write_text("")
    users_df = read_csv_export(spark, str(tmp_path), "users")
    assert_rows(users_df, (1, "noon", 10), (2, None, 20), (3, "dusk", 30))


def test_ingested_tables_are_complete_and_usable_as_source(
    spark, awkward, warehouse, tmp_path
):
    exports = ExportBuilder.read(awkward)
    profile = records(
        ingest_csv_exports(spark, deliver(tmp_path, exports), warehouse.root)
    )
    assert len(profile) == 31
    for stats in profile:
        values = [
            row[stats["column_name"]] for row in exports.rows[stats["table_name"]]
        ]
        non_empty = [str(value) for value in values if value not in (None, "")]
        assert list(stats.values())[2:] == [
            len(values),
            len(values) - len(non_empty),
            len(set(non_empty)),
            sum(map(len, non_empty)),
        ]
    loaded = Models.open(spark, warehouse.root, AT_SNAPSHOT)
    assert_same_rows(
        loaded.int_sender_segment, Models.open(spark, awkward).int_sender_segment
    )


@pytest.mark.parametrize(
    ("users", "complaint"),
    [
        ("user_id,created_at\n1,noon\n", "lacks the column.* company_id"),
        ("user_id,created_at,company_id\none,noon,10\n", "users .* damaged row"),
        ("user_id,created_at,company_id\n1,noon\n", "users .* damaged row"),
    ],
)
def test_invalid_export_leaves_tables_unchanged(
    spark, warehouse, tmp_path, users, complaint
):
    source = deliver(tmp_path, ExportBuilder())
    (tmp_path / "users.csv").write_text(users)
    with pytest.raises(SourceError, match=complaint):
        ingest_csv_exports(spark, source, warehouse.root)
    assert "companies" not in warehouse


def test_invalid_lines_are_quarantined_with_raw_text(spark, warehouse, tmp_path):
    trailing_fields = "2025-01-01,,,,,0,false"
    long_recipient_list = '""a"" <a@example.com>, ' * 20_000
    lines = {
        HEADER: "header",
        "  ": "blank",
        f'1,2,3,"Lee, ""A""",{trailing_fields}': "loaded",
        ' 2 ,,"",a@example.com,junk,,,,,12.5,maybe': "loaded",
        f'3,2,3,"{long_recipient_list}",{trailing_fields}': "loaded",
        f'4,2,3,"{long_recipient_list},{trailing_fields}': "malformed",
        f'5,2,3,a"b,{trailing_fields}': "malformed",
        f"6,2,3,a,b,{trailing_fields}": "malformed",
        f",2,3,a,{trailing_fields}": "bad_id",
        f"8,2.0,3,a,{trailing_fields}": "bad_id",
    }
    exports = ExportBuilder()
    for line_no, text in enumerate(lines, start=1):
        location = {"line_id": line_no, "file_name": "a.csv", "line_no": line_no}
        exports.add("gift_csv_lines", **location, line_text=text)

    source = exports.write(tmp_path)
    results = collect_by_key(
        gift_csv_quarantine(spark, source, warehouse.root), "line_id"
    )
    assert [results[line_no]["status"] for line_no in sorted(results)] == list(
        lines.values()
    )
    assert_rows(
        warehouse.read("delivered_gifts").select(
            "gift_id", "recipient_email", "was_swapped"
        ),
        (1, 'Lee, "A"', False),
        (2, "a@example.com", None),
        (3, long_recipient_list.replace('""', '"'), False),
    )
    assert_rows(
        warehouse.read("quarantined_gift_lines"),
        *(
            (line_no, "a.csv", line_no, status, text)
            for line_no, (text, status) in enumerate(lines.items(), start=1)
            if status in ("malformed", "bad_id")
        ),
    )
