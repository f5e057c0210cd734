"""Intermediate data, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from giftwright.sources.files import Location

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A path nobody has used yet under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/giftwright/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage and gives the planner accurate size statistics for downstream joins.
    """
    return _write_and_reload(df, _SCOPE.get())


def materialize_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    outer_scope = _SCOPE.get()
    with scratch_scope():
        return _write_and_reload(build_df(), outer_scope)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete a ``with`` block's scratch tables on exit. Results must be written elsewhere."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def _write_and_reload(df: DataFrame, scope: ExitStack | None) -> DataFrame:
    spark = df.sparkSession
    folder = scratch_folder(spark, "rows")
    if scope:
        scope.enter_context(Location(spark, folder).temporary())
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="giftwright-"))
    return sc.getCheckpointDir()
