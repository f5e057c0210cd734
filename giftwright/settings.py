"""Run configuration: all inputs to a run other than its source tables."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime, timedelta
from typing import Any

# Sentinel timestamp that the export writes for every stage still pending at snapshot time.
SNAPSHOT_INSTANT = datetime(2025, 12, 31, 23, 59, 59, tzinfo=UTC)


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


@dataclass(frozen=True)
class SegmentRule:
    """Thresholds that separate mass outreach from targeted gifting.

    A company is mass outreach if it sent at least ``min_gifts`` gifts, and either its median batch
    size is at least ``bulk_median`` or at most ``max_rate_percent`` of its matured gifts were
    accepted.
    """

    min_gifts: int = 100
    bulk_median: int = 50
    max_rate_percent: float = 20


@dataclass(frozen=True)
class Settings:
    """Reference dates and business parameters for a run.

    Attributes:
        as_of: Reference date for age calculations. It shifts cutoffs but never filters later rows.
        snapshot_at: Sentinel timestamp for pending stages. Naive datetimes are treated as UTC.
        maturity_days: Days allowed for a gift to be accepted before it counts toward a rate.
        value_window_days: Length of the early-value window that makes senders comparable.
        rule: Sender segmentation thresholds.
    """

    as_of: date = field(default_factory=today)
    snapshot_at: datetime = SNAPSHOT_INSTANT
    maturity_days: int = 14
    value_window_days: int = 180
    rule: SegmentRule = SegmentRule()

    def __post_init__(self) -> None:
        if self.maturity_days < 0 or self.value_window_days < 0:
            raise ValueError("maturity_days and value_window_days cannot be negative")
        aware_snapshot_at = self.snapshot_at.replace(
            tzinfo=self.snapshot_at.tzinfo or UTC
        )
        object.__setattr__(self, "snapshot_at", aware_snapshot_at.astimezone(UTC))

    @property
    def matured_through(self) -> date:
        """The latest send date for which the maturity period has fully elapsed."""
        return self.as_of - timedelta(days=self.maturity_days)

    def to_dict(self) -> dict[str, Any]:
        """Serialize the settings to a JSON-compatible dict, to store with the output tables."""
        dates = {
            "as_of": self.as_of.isoformat(),
            "snapshot_at": self.snapshot_at.isoformat(),
        }
        return asdict(self) | dates

    @classmethod
    def from_dict(cls, values: dict[str, Any]) -> Settings:
        """Deserialize settings from the output of :meth:`to_dict`."""
        parsed = {
            "as_of": date.fromisoformat(values["as_of"]),
            "snapshot_at": datetime.fromisoformat(values["snapshot_at"]),
            "rule": SegmentRule(**values["rule"]),
        }
        return cls(**values | parsed)


# Evaluates an export as of its snapshot date, so results do not depend on the run date.
AT_SNAPSHOT = Settings(as_of=SNAPSHOT_INSTANT.date())
