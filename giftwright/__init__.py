"""Gift-lifecycle analytics on Spark: typed staging, sender segments, revenue and LTV marts."""

from giftwright.plans.models import Models
from giftwright.plans.refresh import refresh
from giftwright.session import build_session
from giftwright.settings import AT_SNAPSHOT, SegmentRule, Settings
from giftwright.sources.warehouse import Warehouse

__all__ = [
    "AT_SNAPSHOT",
    "Models",
    "SegmentRule",
    "Settings",
    "Warehouse",
    "build_session",
    "refresh",
]
