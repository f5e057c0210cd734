"""Fixtures shared by all tests."""

import os
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest

from giftwright import AT_SNAPSHOT, Warehouse, build_session, refresh
from giftwright.session import temporary_options
from tests.exports import ExportBuilder, make_edge_case_exports


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the folder containing the sample exports at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a folder of small exports with ties, nulls, orphans, duplicates and a few hot keys."""
    return make_edge_case_exports().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a folder of empty exports."""
    return ExportBuilder().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def refreshed(spark, sample_data, tmp_path_factory):
    """Return the path of a warehouse refreshed from the medium (sf0.01) sample."""
    destination = str(tmp_path_factory.mktemp("refreshed"))
    refresh(spark, str(sample_data / "sf0.01"), destination, AT_SNAPSHOT)
    return destination


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that jobs run as they would on large tables."""
    with temporary_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def shuffled_rows(stage_figures):
    """Provide a context manager that collects the shuffle write record count of each stage."""
    return partial(stage_figures, "shuffleWriteRecords")


@pytest.fixture
def stage_figures(spark, request):
    """Provide a context manager that collects the given metric for each stage.

    The yielded list is populated when the block exits.
    """
    sc = spark.sparkContext
    job_group = request.node.nodeid

    @contextmanager
    def collect_stage_metric(metric):
        values = []
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            yield values
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
            if tracker.getStageInfo(stage_id):
                values.append(
                    getattr(status_store.lastStageAttempt(stage_id), metric)()
                )

    return collect_stage_metric


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
