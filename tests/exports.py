"""Builders for raw exports. All names, addresses and malformed values are synthetic test data."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from giftwright.sources.schemas import RAW_COLUMNS, raw_schema

SNAPSHOT = datetime(2025, 12, 31, 23, 59, 59)


def write_table(path, table, rows):
    """Write dicts as one Parquet file in an export's declared schema; missing values are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(raw_schema(table))), path)


class ExportBuilder:
    """Incrementally build the rows of each raw export table."""

    def __init__(self):
        self.rows = {table: [] for table in RAW_COLUMNS}

    def add(self, table, **values):
        self.rows[table].append(values)
        return values

    def add_csv(self, table, text):
        """Add rows from CSV text whose fields are in declared column order."""
        for fields in csv.reader(line.strip() for line in text.strip().splitlines()):
            cells = zip(RAW_COLUMNS[table], fields, strict=True)
            self.add(
                table, **{k: int(v) if k.endswith("_id") else v for k, v in cells if v}
            )

    def sender(self, sender_id, **company_fields):
        """Add a company and one user, both with the id ``sender_id``."""
        self.add("companies", company_id=sender_id, **company_fields)
        self.add("users", user_id=sender_id, company_id=sender_id)

    def batch(self, sender_id, gifts=0, accepted=0, on="2025-03-01", **gift_fields):
        """Add a batch and return its id. The first ``accepted`` gifts are accepted at send time."""
        batch_id = len(self.rows["gift_batches"]) + 1
        self.add(
            "gift_batches", batch_id=batch_id, sender_user_id=sender_id, created_at=on
        )
        for position in range(gifts):
            self.gift(batch_id, on, position < accepted, **gift_fields)
        return batch_id

    def gift(self, batch_id, sent_at, accepted=False, **overrides):
        """Add a gift that is either unopened or accepted at send time for ten dollars."""
        row = {
            "gift_id": len(self.rows["gifts"]) + 1,
            "batch_id": batch_id,
            "sent_at": sent_at,
        }
        row["final_amount_cents"] = "1000" if accepted else "0"
        if accepted:
            row["opened_at"] = row["accepted_at"] = sent_at
        return self.add("gifts", **row | overrides)

    def update(self, gift, exported_on="2026-01-02", **changes):
        """Add a newer version of a gift."""
        version = {
            "update_id": len(self.rows["gift_updates"]) + 1,
            "exported_at": datetime.fromisoformat(exported_on),
        }
        return self.add("gift_updates", **gift | version | changes)

    def write(self, folder):
        for table, rows in self.rows.items():
            write_table(f"{folder}/{table}.parquet", table, rows)
        return str(folder)

    @classmethod
    def read(cls, folder):
        exports = cls()
        for table in RAW_COLUMNS:
            exports.rows[table] = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        return exports


def make_edge_case_exports(seed=7):
    """Generate small exports rich in boundary values, with a third of the gifts in one batch."""
    return _EdgeCaseGenerator(seed).build()


class _EdgeCaseGenerator(random.Random):
    COMPANIES, USERS, BATCHES, PRODUCTS = 14, 36, 170, 8
    EDGE_DAYS = (
        "2023-11-20",
        "2024-01-31",
        "2024-02-29",
        "2024-12-31",
        "2025-06-16",
        "2025-07-04",
        "2025-09-30",
        "2025-12-17",
        "2025-12-24",
        "2025-12-31",
        "2026-01-17",
    )

    def build(self):
        self.exports = ExportBuilder()
        self._add_lookups()
        for batch_id in range(1, self.BATCHES + 1):
            self._add_batch(batch_id)
        self._add_updates()
        self._add_csv_lines()
        for table in ("gifts", "gift_updates"):
            rows = self.exports.rows[table]
            rows += [*self.sample(rows, 40), *[rows[5]] * 30]
            self.shuffle(rows)
        return self.exports

    def _mostly(self, value, *edge_values):
        return self.choice([None, *edge_values]) if self.random() < 0.07 else value

    def _flag(self):
        return self._mostly(
            self.choice(["true", "FALSE", "false ", "False"]), "yes", ""
        )

    def _spelled(self, timestamp):
        india_time = timestamp + timedelta(hours=5, minutes=30)
        variants = [
            f" {timestamp} ",
            f"{timestamp} UTC",
            f"{india_time.isoformat()}+05:30",
        ]
        text = self.choice([str(timestamp)] * 6 + variants)
        return self._mostly(
            text, "2025", "2025-02-30 10:00:00", "", str(timestamp.date())
        )

    def _instant(self):
        if self.random() < 0.3:
            day = datetime.fromisoformat(self.choice(self.EDGE_DAYS))
            return day + timedelta(seconds=self.choice([0, 86_399, 86_400]))
        return datetime(2024, 1, 1) + timedelta(hours=self.randrange(730 * 24))

    def _add_lookups(self):
        add = self.exports.add
        for row_id in range(1, self.COMPANIES + 2):
            add(
                "companies",
                company_id=row_id,
                name=self.choice(
                    [None, "Ås & Co", 'Say "hi", Inc.', "two\nlines", " back\\ "]
                ),
                employee_count=self._mostly(str(self.randrange(500)), "1,200", "-4"),
                industry=self.choice(
                    ["Retail", "retail", "ÉNERGIE", " media", "", None]
                ),
                created_at=self._spelled(self._instant()),
                plan_type=self.choice(["PRO", "team", "starter", None]),
            )
        for row_id in range(1, self.USERS + 2):
            company_id = self._mostly(row_id % self.COMPANIES + 1, 999)
            created_at = self._spelled(self._instant())
            add("users", user_id=row_id, created_at=created_at, company_id=company_id)
        for row_id in range(1, self.PRODUCTS + 1):
            add(
                "products",
                product_id=row_id,
                brand_name=self.choice(["Fern", "Moss, Ltd", None]),
                category=self.choice(["CAFÉ", "café", "plants ", None]),
                price_cents=self.choice(["1000", " 2500", "+4000", "0", "$25.00"]),
                is_swag=self._flag(),
            )

    def _add_batch(self, batch_id):
        sender_id = self.randint(1, self.USERS)
        created_at = self._instant()
        self.exports.add(
            "gift_batches",
            batch_id=batch_id,
            sender_user_id=self._mostly(sender_id, 888),
            created_at=self._spelled(created_at),
            scheduled_send_at=self.choice([None, None, self._spelled(created_at)]),
            gift_type=self._mostly(
                self.choice(["Collection", "specific_gift"]), "other"
            ),
            is_international=self._flag(),
        )
        sender_profile = sender_id % self.COMPANIES % 4
        batch_size = self.choice(
            [3, 49, 50, 51] if sender_profile == 0 else [0, 1, 2, 7, 20, 25]
        )
        for _ in range(1500 if batch_id == 1 else batch_size):
            sent_at = created_at + timedelta(
                days=self.choice([0, 0, 0, 0, 1, -1.5, 45, 180])
            )
            gift_id = len(self.exports.rows["gifts"]) + 1
            acceptance_rate = 0.3 if sender_profile == 1 else 0.7
            self.exports.add(
                "gifts", **self._gift(gift_id, batch_id, sent_at, acceptance_rate)
            )

    def _gift(self, gift_id, batch_id, sent_at, acceptance_rate):
        recipient_id = self.choice([batch_id % 5 and batch_id, 1000 + gift_id])
        email = self.choice(
            [f"pé{recipient_id}@example.com", f" PÉ{recipient_id}@example.com "]
        )
        row = {
            "gift_id": gift_id,
            "batch_id": self._mostly(batch_id, 777),
            "product_id": self._mostly(self.randint(1, self.PRODUCTS), 666),
            "recipient_email": self._mostly(email, "unknown", "", '"Lee, A"'),
            "sent_at": self._spelled(sent_at),
            "was_swapped": self._flag(),
        }
        timestamp = sent_at
        stages = {
            "opened": 0.8,
            "accepted": acceptance_rate,
            "shipped": 0.9,
            "delivered": 0.9,
        }
        for stage, probability in stages.items():
            if self.random() > probability:
                break
            timestamp += timedelta(
                hours=self.choice([0, 24, -30, *(self.uniform(0, 300),) * 7])
            )
            recorded_at = self.choice([timestamp, *[min(timestamp, SNAPSHOT)] * 4])
            row[f"{stage}_at"] = self._spelled(recorded_at)
        cents = (
            self.choice(["1000", "1001", "2500", "0004000"])
            if "accepted_at" in row
            else "0"
        )
        return row | {
            "final_amount_cents": self._mostly(cents, "-1503", "0", "12.5", "77")
        }

    def _add_updates(self):
        gifts = self.exports.rows["gifts"]
        for gift in self.choices(self.sample(gifts, 700), k=1200):
            gift_id = self.choice([gift["gift_id"]] * 3 + [gift["gift_id"] + 100_000])
            batch_id = self.choice(
                [gift["batch_id"] or 2] * 2 + [self.randint(1, self.BATCHES)]
            )
            exported_at = datetime(
                2026, 1, self.choice([1, 7, 8, 20, 31]), self.choice([0, 23])
            )
            self.exports.update(
                self._gift(gift_id, batch_id, self._instant(), 0.3), str(exported_at)
            )

    def _add_csv_lines(self):
        lines = [None, "", "  ", "\t", ",".join(RAW_COLUMNS["gifts"])]
        for gift in self.sample(self.exports.rows["gifts"], 200):
            buffer = io.StringIO()
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.DictWriter(buffer, RAW_COLUMNS["gifts"], quoting=quoting).writerow(gift)
            line = buffer.getvalue().rstrip("\r\n")
            pos = self.randrange(len(line))
            lines += [
                line,
                line[:pos] + self.choice(['"', '""', ",", "x", " ", "\n"]) + line[pos:],
            ]
        for line_no, line in enumerate(lines, start=1):
            metadata = {
                "line_id": line_no,
                "file_name": "gifts.csv",
                "line_no": line_no,
            }
            self.exports.add("gift_csv_lines", **metadata, line_text=line)
