"""Tests that an audited refresh publishes all ten tables or none."""

import pytest

from giftwright import Models
from giftwright.plans import audit
from giftwright.plans.models import MODEL_NAMES
from tests.comparing import assert_rows, collect_by_key
from tests.exports import ExportBuilder


@pytest.fixture
def sources(tmp_path):
    """Return paths to a valid export and a later export containing a duplicate gift."""
    exports = ExportBuilder()
    exports.sender(1)
    exports.batch(1, gifts=2, accepted=1)
    valid_source = exports.write(tmp_path / "sound")
    exports.sender(2)
    exports.add("gifts", **exports.rows["gifts"][0])
    return valid_source, exports.write(tmp_path / "doubled")


def test_rejected_and_interrupted_runs_leave_published_tables_unchanged(
    spark, sources, warehouse, monkeypatch
):
    valid_source, duplicate_source = sources
    assert_rows(
        audit.audited_refresh(spark, valid_source, warehouse.root).filter(
            "table_name = 'stg_gifts'"
        ),
        (1, "stg_gifts", 2, 0, True, 2, 1000),
    )
    published_folders = [warehouse.folders(name) for name in MODEL_NAMES]
    assert Models.open(spark, warehouse.root).fct_gmv_daily.first().gmv_cents == 1000

    rejected = collect_by_key(
        audit.audited_refresh(spark, duplicate_source, warehouse.root), "table_name"
    )
    assert tuple(rejected["stg_gifts"].values()) == (
        2,
        "stg_gifts",
        3,
        1,
        False,
        2,
        1000,
    )
    assert tuple(rejected["stg_users"].values()) == (
        2,
        "stg_users",
        2,
        0,
        False,
        1,
        None,
    )
    assert_rows(
        warehouse.read(audit.DUPLICATE_KEYS_TABLE),
        *(
            (2, name, '{"gift_id":1}', 2)
            for name in ("stg_gifts", "int_gifts_enriched")
        ),
    )

    def raise_connection_error(*_):
        raise ConnectionError

    monkeypatch.setattr(audit, "union_all", raise_connection_error)
    with pytest.raises(ConnectionError):
        audit.audited_refresh(spark, valid_source, warehouse.root)
    assert [warehouse.folders(name) for name in MODEL_NAMES] == published_folders
    assert warehouse.read(audit.AUDIT_TABLE).count() == 20


def test_rejected_first_run_publishes_no_models(spark, sources, warehouse):
    audit_df = audit.audited_refresh(spark, sources[1], warehouse.root)
    assert_rows(audit_df.select("is_published", "visible_rows"), *[(False, None)] * 10)
    assert not any(name in warehouse for name in MODEL_NAMES)
