"""Assign consecutive, globally ordered row numbers without shuffling all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame

from ironferry.sql import collection_literal
from ironferry.workspace import materialize

# monotonically_increasing_id stores the partition ID in its upper bits and the row offset in this many lower bits.
ROW_OFFSET_BITS = 33


def with_row_numbers(df: DataFrame, order: str, number: str, total: str) -> DataFrame:
    """Add a 1-based row number in ascending ``order`` as column ``number``, and the row count as ``total``.

    Each range partition is sorted and numbered by its own task, and only the partition counts are collected.
    The partitions are checkpointed first, because Spark would resample the range boundaries on recomputation.
    """
    partitioned = materialize(
        df.repartitionByRange(order)
        .sortWithinPartitions(order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() % {2**ROW_OFFSET_BITS} AS _place",
        )
    )
    counts = dict(partitioned.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (counts.get(index, 0) for index in range(max(counts, default=0) + 1)),
            initial=0,
        )
    )
    return partitioned.selectExpr(
        "* EXCEPT (_range, _place)",
        f"{collection_literal(offsets, 'array<bigint>')}[_range] + _place + 1 AS {number}",
        f"{offsets[-1]}L AS {total}",
    )
