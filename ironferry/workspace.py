"""Helpers for intermediate storage, partition sizing and concurrent Spark actions."""

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr

from ironferry.storage import qualify

TASK_INPUT_BYTES = 16 * 1024 * 1024
BROADCAST_BYTES = 64 * 1024 * 1024
MAX_CONCURRENT_ACTIONS = 8

# Intermediate folders created inside the innermost ``discarding_intermediates`` context.
_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out. It then gets a temporary folder that is
    removed again when the process ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = _temporary_folder()
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="ironferry-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _unique_path(spark: SparkSession, purpose: str) -> str:
    return f"{shared_folder(spark)}/{purpose}-{uuid4().hex[:12]}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for intermediate data under the shared folder."""
    folder = _unique_path(spark, purpose)
    if (tracked_paths := _intermediates.get()) is not None:
        tracked_paths.append(folder)
    return folder


def output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return the job's output path: ``out_dir`` if given, otherwise a unique path under the shared folder."""
    return qualify(spark, out_dir) if out_dir else _unique_path(spark, job)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once into a reliable checkpoint that survives executor loss."""
    shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    if (tracked_paths := _intermediates.get()) is not None:
        tracked_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the checkpoints and intermediate tables created inside this context.

    Outputs and indexes are preserved. A DataFrame returned by a job may depend on intermediate data,
    so consume it before the context exits.
    """
    token = _intermediates.set(tracked_paths := [])
    try:
        yield
    finally:
        _intermediates.reset(token)
        for path in map(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), tracked_paths
        ):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_measuring(frame: DataFrame, aggregate: str) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and the value of ``aggregate`` observed in the same pass (0 if empty)."""
    observation = Observation()
    checkpointed_df = materialize(
        frame.observe(observation, expr(f"{aggregate} AS value"))
    )
    return checkpointed_df, observation.get.get("value") or 0


def lookup_side(frame: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if its measured size is within the limit.

    Otherwise, Spark would only learn the size after it had started shuffling the larger side.
    Above the limit, both sides are shuffled and adaptive query execution splits skewed partitions.
    It only does so for a materialized side, not for one that comes directly from an aggregation.
    """
    checkpointed_df, size_bytes = materialize_measuring(
        frame, "sum(octet_length(to_json(struct(*))))"
    )
    return (
        checkpointed_df.hint("broadcast")
        if size_bytes <= BROADCAST_BYTES
        else prevent_broadcast(checkpointed_df)
    )


def prevent_broadcast(frame: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid a broadcast, as Spark greatly underestimates the size of exploded documents."""
    return frame.hint("merge")


def collect_bounded(frame: DataFrame, most: int, label: str) -> list[Row]:
    """Collect a control table to the driver, raising ``ValueError`` if it has more than ``most`` rows.

    The session setting ``spark.ironferry.max.<label>``, with underscores for spaces, overrides ``most``.
    """
    config_key = f"spark.ironferry.max.{label.replace(' ', '_')}"
    most = int(frame.sparkSession.conf.get(config_key, str(most)))
    rows = frame.coalesce(1).limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(
            f"more than {most} {label}: raise {config_key} if so many fit in memory"
        )
    return rows


def scan_size_bytes(scan_df: DataFrame) -> int:
    """Return the total input size of a plain file scan, using Spark's cached file listing."""
    return int(
        scan_df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )


def task_count(
    spark: SparkSession, input_bytes: int, task_bytes: int = TASK_INPUT_BYTES
) -> int:
    """Return the number of tasks needed to use every core and limit each task to about ``task_bytes``."""
    return max(spark.sparkContext.defaultParallelism, input_bytes // task_bytes)


def repartition_documents(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition documents by their unique ``key`` before exploding them into more rows.

    Windows and aggregations that include the key then need no further shuffle, so only the compact
    documents are sent over the network.
    """
    return scan_df.repartition(
        task_count(scan_df.sparkSession, scan_size_bytes(scan_df)), key
    )


def repartition_if_small(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that has too few splits to use every core; return a large scan unchanged."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores, key)
        if scan_size_bytes(scan_df) < num_cores * TASK_INPUT_BYTES
        else scan_df
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before expensive work, with an explicit count so Spark does not coalesce by size."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, *keys)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return tuple(future.result() for future in futures)


def run_timestamp() -> str:
    """Return the current UTC time as a string, captured once so that retried tasks write the same value."""
    return datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")


def file_timestamp() -> str:
    """Return the current UTC time in the format used in load file names."""
    return datetime.now(UTC).strftime("%Y%m%d-%H%M%S")
