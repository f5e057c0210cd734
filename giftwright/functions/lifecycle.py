"""Gift lifecycle rules shared by all models, reports and streams.

A gift has five stages. Each has a ``<stage>_at`` column that is null until the stage is reached.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, expr

from giftwright.functions.times import start_of_day, days_between
from giftwright.settings import Settings

STAGES = ("sent", "opened", "accepted", "shipped", "delivered")
STAGE_TRANSITIONS = tuple(pairwise(STAGES))
# A gift exists once it is sent, so only the later stages can be pending at the snapshot.
CENSORABLE_STAGES = STAGES[1:]


def stage_flags() -> dict[str, Column]:
    """Return a ``was_<stage>`` flag for each stage."""
    return {f"was_{stage}": expr(f"{stage}_at IS NOT NULL") for stage in STAGES}


def days_to_accept() -> Column:
    """Return whole days from send to acceptance; out-of-order timestamps can make this negative."""
    return days_between("sent_at", "accepted_at")


def has_anomaly() -> Column:
    """Flag gifts accepted without being opened first, which is invalid. Never null."""
    return expr(
        "accepted_at IS NOT NULL AND NOT coalesce(opened_at <= accepted_at, false)"
    )


def is_pending(stage: str, settings: Settings) -> Column:
    """Flag gifts whose ``stage`` has the snapshot timestamp as a placeholder. Never null."""
    return expr(_is_pending_sql(stage, settings))


def is_censored(settings: Settings) -> Column:
    """Flag gifts with any pending stage. The gift and charge are valid; only timing is unknown."""
    return expr(
        " OR ".join(_is_pending_sql(stage, settings) for stage in CENSORABLE_STAGES)
    )


def was_scheduled() -> Column:
    """Flag batches that were scheduled rather than sent immediately."""
    return expr("scheduled_send_at IS NOT NULL")


def has_valid_lifecycle() -> Column:
    """Flag gifts with no lifecycle anomaly, which are eligible for revenue and rate metrics."""
    return expr("NOT has_lifecycle_anomaly")


def is_booked() -> Column:
    """Flag valid, accepted gifts. These count as revenue, as senders are charged on acceptance."""
    return expr("was_accepted AND NOT has_lifecycle_anomaly")


def is_recent(settings: Settings) -> Column:
    """Flag gifts still within the maturity window; null if ``sent_at`` is null."""
    return col("sent_at") >= start_of_day(settings.matured_through + timedelta(days=1))


def is_matured(settings: Settings) -> Column:
    """Flag valid gifts past the maturity window. These count toward acceptance rates."""
    return has_valid_lifecycle() & ~is_recent(settings)


def matured_counts(settings: Settings) -> dict[str, Column]:
    """Return the two counts used for acceptance rates. Roll these up; never average the rates."""
    matured = is_matured(settings)
    return {
        "matured_sent": count_if(matured),
        "matured_accepted": count_if(matured & col("was_accepted")),
    }


def furthest_stage() -> Column:
    """Return the last stage with a timestamp, even if earlier timestamps are null."""
    cases = " ".join(
        f"WHEN {stage}_at IS NOT NULL THEN '{stage}'" for stage in reversed(STAGES)
    )
    return expr(f"CASE {cases} END")


def amount_violation() -> Column:
    """Classify violations of the charge rule "positive if accepted, otherwise 0"; null if valid."""
    return expr("""CASE
            WHEN final_amount_cents IS NULL THEN 'amount_missing'
            WHEN final_amount_cents < 0 THEN 'amount_negative'
            WHEN was_accepted AND final_amount_cents = 0 THEN 'accepted_without_charge'
            WHEN NOT was_accepted AND final_amount_cents > 0 THEN 'charged_without_acceptance'
        END""")


def recipient() -> Column:
    """Return the trimmed, lowercased recipient email, or null if it contains no ``@``."""
    return expr(
        "CASE WHEN contains(recipient_email, '@') THEN lower(trim(recipient_email)) END"
    )


def _is_pending_sql(stage: str, settings: Settings) -> str:
    return f"{stage}_at <=> TIMESTAMP '{settings.snapshot_at.isoformat()}'"
