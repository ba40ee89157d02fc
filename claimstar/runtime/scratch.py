"""Scratch space in the cluster's shared folder, ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet, so they outlive any executor and give the
optimizer true sizes to plan with.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimstar.runtime.filesystem import resolve_hadoop_path

_cleanups: ContextVar[ExitStack | None] = ContextVar("scratch_cleanups", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimstar-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch data created within this context."""
    with ExitStack() as cleanups:
        cleanups.callback(_cleanups.reset, _cleanups.set(cleanups))
        yield


def register_cleanup(cleanup: Callable[[], object]) -> None:
    """Register ``cleanup`` to run when the innermost :func:`scratch_scope`, if any, exits."""
    if (cleanups := _cleanups.get()) is not None:
        cleanups.callback(cleanup)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    scratch_dir = f"{_get_checkpoint_dir(spark)}/claimstar-{label}-{uuid.uuid4().hex}"

    def delete_scratch_dir() -> None:
        file_system, path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)

    register_cleanup(delete_scratch_dir)
    return scratch_dir


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to scratch storage and read it back, computing it once and truncating lineage."""
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, label)
    df.write.parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def materialize_with_metric(
    df: DataFrame, metric: Column, label: str
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("measure")), label)
    return materialized, observation.get["measure"]
