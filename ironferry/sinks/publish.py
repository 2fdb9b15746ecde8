"""Replace outputs by renaming, so that an interrupted or retried run neither loses nor duplicates data.

New data is staged in a hidden ``_runs`` folder next to its target and moved into place when it is
complete. Unlike Spark's overwrite mode, this deletes nothing: the previous data is kept in the
run's ``replaced`` folder until the storage retention policy expires it.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from ironferry.storage import Storage


def run_folder(target: str) -> str:
    """Return a unique hidden folder path next to ``target``, on the same file system."""
    parent, _, name = target.rstrip("/").rpartition("/")
    return f"{parent}/_runs/{name.replace('=', '-')}-{uuid4().hex[:12]}"


def swap_folder(
    storage: Storage,
    staging_dir: str,
    target: str,
    backup_dir: str,
    keep_empty: bool = True,
) -> None:
    """Back up ``target`` and replace it with ``staging_dir``. If that is missing, ``keep_empty`` creates an empty folder."""
    if storage.exists(target):
        storage.move(target, backup_dir)
    if storage.exists(staging_dir):
        storage.move(staging_dir, target)
    elif keep_empty:
        storage.make_folder(target)


def _pending_path(folder: str, by_partition: bool) -> str:
    parent, _, name = folder.rstrip("/").rpartition("/")
    return f"{parent}/_runs/{name}-pending-{'partitions' if by_partition else 'table'}"


def finish_replacement(spark: SparkSession, folder: str) -> None:
    """Complete a ``replacing_only_copy`` that was interrupted between renames."""
    storage = Storage(spark, folder)
    run_dir = run_folder(folder)
    if storage.exists(pending_dir := _pending_path(folder, by_partition=False)):
        swap_folder(storage, pending_dir, folder, f"{run_dir}/replaced")
    elif storage.exists(pending_dir := _pending_path(folder, by_partition=True)):
        for name in storage.find(pending_dir, "*=*"):
            swap_folder(
                storage,
                f"{pending_dir}/{name}",
                f"{folder}/{name}",
                f"{run_dir}/replaced/{name}",
            )
        storage.move(pending_dir, f"{run_dir}/staged")


@contextmanager
def replacing_only_copy(
    spark: SparkSession, folder: str, by_partition: bool = False
) -> Iterator[str]:
    """Yield a staging path; on success it replaces ``folder``, or its partitions replace those of ``folder``.

    Use this for data derived from the folder itself, which a rerun could not rebuild from any input. The complete
    result is first moved to a fixed path, where ``finish_replacement`` can recover it after an interruption.
    """
    yield (staging_dir := f"{run_folder(folder)}/staged")
    Storage(spark, folder).move(staging_dir, _pending_path(folder, by_partition))
    finish_replacement(spark, folder)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path; on success it replaces ``folder``."""
    storage = Storage(spark, folder)
    run_dir = run_folder(storage.qualify(folder))
    yield f"{run_dir}/staged"
    swap_folder(storage, f"{run_dir}/staged", folder, f"{run_dir}/replaced")


@contextmanager
def replacing_parts(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str] = (".",),
    partitions: str | None = None,
    keep_empty: bool = True,
) -> Iterator[str]:
    """Yield a staging path; on success the ``tables`` under it replace those under ``folder``.

    If the ``partitions`` glob is given, only the partitions that were written are replaced in each table.
    The rest of ``folder`` is unchanged. If ``keep_empty`` is false, a listed table that was not written is removed.
    """
    storage = Storage(spark, folder)
    run_dir = run_folder(f"{storage.qualify(folder)}/parts")
    yield f"{run_dir}/staged"
    for table in tables:
        paths = [table]
        if partitions:
            storage.make_folder(f"{folder}/{table}")
            paths = [
                f"{table}/{name}"
                for name in storage.find(f"{run_dir}/staged/{table}", partitions)
            ]
        for path in paths:
            swap_folder(
                storage,
                f"{run_dir}/staged/{path}",
                f"{folder}/{path}",
                f"{run_dir}/replaced/{path}",
                keep_empty,
            )
