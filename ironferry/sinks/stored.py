"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Each commit has its own folder and becomes visible once Spark writes its ``_SUCCESS`` marker. The
commit number identifies the cycle or batch it includes, so data and progress are saved in one step.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ironferry.operators.latest import top_one_per_group
from ironferry.storage import Storage, escape_glob

# An upsert table is compacted into a full snapshot on every batch whose ID is a multiple of this.
COMPACTION_INTERVAL = 16


def scan_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read zero or more Parquet folders into one DataFrame."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*map(escape_glob, folders))


@dataclass(frozen=True)
class VersionedTable:
    """A table in which every commit is a full snapshot."""

    spark: SparkSession
    folder: str
    schema: StructType | str

    def versions(self) -> dict[int, str]:
        """Return the folder of each completed commit, keyed by commit number in ascending order."""
        names = [
            marker.split("/")[0]
            for marker in Storage(self.spark, self.folder).find(
                self.folder, "*/_SUCCESS"
            )
        ]
        return {int(name.split("-")[0]): f"{self.folder}/{name}" for name in names}

    def commit(self, rows: DataFrame, number: int) -> None:
        """Write ``rows`` as a new commit. If a commit number is retried after a failure, only one attempt is read."""
        rows.write.parquet(
            f"{self.folder}/{number:010d}-{uuid4().hex[:12]}", compression="snappy"
        )

    def read(self) -> DataFrame:
        """Read the latest commit, or return an empty DataFrame if there is none."""
        return scan_folders(
            self.spark, list(self.versions().values())[-1:], self.schema
        )


@dataclass(frozen=True)
class UpsertTable(VersionedTable):
    """A merge-on-read table deduplicated on ``keys``, keeping the first row in ``newest_first`` order.

    A batch commits only its own rows, which readers merge with the few commits since the last
    compaction. The cost of a batch therefore scales with its own size, not the table's.
    """

    keys: str
    newest_first: str

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table, or its state ``before`` a batch. ``narrow`` may filter out entire keys before the merge."""
        commits = {
            number: path
            for number, path in self.versions().items()
            if before is None or number < before
        }
        last_compaction = max(
            (number for number in commits if number % COMPACTION_INTERVAL == 0),
            default=0,
        )
        rows = scan_folders(
            self.spark,
            [path for number, path in commits.items() if number >= last_compaction],
            self.schema,
        )
        return top_one_per_group(
            narrow(rows) if narrow else rows, self.keys, self.newest_first
        )

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert a batch of rows. Each replaces the existing row for its key unless the existing row is newer.

        ``narrow`` may filter out obsolete keys from the existing rows during compaction.
        """
        if batch_id % COMPACTION_INTERVAL == 0:
            rows = rows.unionByName(self.read(batch_id, narrow))
        self.commit(top_one_per_group(rows, self.keys, self.newest_first), batch_id)
