"""File scans driven by a DataFrame listing, so that paths are never collected in a single process.

Files are read in place, in blocks distributed evenly across tasks. Reading a block is an ordinary column expression,
so Spark pushes any filter on the listing's columns below the read and never opens a file that such a filter
excludes.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct

from ironferry.workspace import task_count

MEGABYTE = 1024 * 1024
TASK_BYTES = 128 * MEGABYTE

# Columns that identify a file version and how it is split into blocks.
FILE_STATE = ("path", "length", "modified_at", "block_bytes")

Block = Mapping[str, Any]


def flat_map_blocks(
    blocks: DataFrame,
    read_block: Callable[[Block], pa.RecordBatch],
    columns: str,
    *input_exprs: str,
) -> DataFrame:
    """Call ``read_block`` on each block's ``input_exprs`` and explode the result, keeping the block's columns.

    ``columns`` is the result's schema, whose first column must never be null. A task holds one block at a time.
    """

    @arrow_udf(f"array<struct<{columns}>>")
    def read_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for record_batch in (
            read_block(block) for batch in batches for block in batch.to_pylist()
        ):
            yield pa.ListArray.from_arrays(
                [0, len(record_batch)], record_batch.to_struct_array()
            )

    # Use an outer generator: otherwise Spark adds a non-empty filter first and reads every block twice.
    nested_df = blocks.withColumn(
        "block_rows", read_blocks(struct(*map(expr, input_exprs)))
    )
    exploded_df = nested_df.selectExpr(
        "* EXCEPT (block_rows)", "inline_outer(block_rows)"
    )
    return exploded_df.where(f"{columns.split()[0]} IS NOT NULL")


def pieces(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return ascending byte ranges of ``data`` as a binary array, by viewing it as alternating ranges and gaps."""
    offsets = np.append(
        np.column_stack([starts, ends]).clip(max=len(data)), len(data)
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )[::2]


@dataclass(frozen=True)
class FileSet:
    """A ``listing`` of files with their qualified ``path``, ``length``, ``modified_at`` and any additional columns.

    ``total_bytes`` and ``longest`` are upper bounds on the total size and the largest file size.
    """

    listing: DataFrame
    total_bytes: int
    longest: int

    @classmethod
    def of(cls, listing: DataFrame, **options: Any) -> Self:
        """Build a file set with size statistics. The listing is read several times, so it should be materialized."""
        size_stats = listing.selectExpr(
            "coalesce(sum(length), 0)", "coalesce(max(length), 0)"
        ).first()
        return cls(listing, *size_stats, **options)

    @property
    def tasks(self) -> int:
        """The number of tasks to use, based on the total file size."""
        return task_count(self.listing.sparkSession, self.total_bytes, TASK_BYTES)

    def dealt(self, blocks: DataFrame) -> DataFrame:
        """Distribute each file's blocks round-robin across partitions.

        After a join on path and part, Spark would optimize away a shuffle on the same keys and then coalesce the
        small partitions, leaving one task to do all the reading.
        """
        return blocks.repartitionById(
            self.tasks, expr(f"int(pmod(hash(path) + part, {self.tasks}))")
        )

    def divided(self, files: DataFrame) -> DataFrame:
        """Split files into one row per block of ``block_bytes``, with block index ``part`` and count ``parts``."""
        with_block_counts = files.selectExpr(
            "*", "greatest(length - 1, 0) div block_bytes + 1 AS parts"
        )
        return self.dealt(
            with_block_counts.selectExpr(
                "*", "explode(sequence(0L, parts - 1)) AS part"
            )
        )
