"""Deduplicate by keeping the top-ranked row of each group."""

from pyspark.sql import DataFrame

from ironferry.sql import sql


def top_one_per_group(df: DataFrame, partition_by: str, order_by: str) -> DataFrame:
    """Return the first row by ``order_by`` for each value of the comma-separated ``partition_by`` columns.

    Spark applies this top-one filter in each task before the shuffle, which mitigates skew from very
    large groups. The leading hash lets the sort resolve nearly every comparison on a single number.
    """
    return sql(
        f"""SELECT * EXCEPT (place)
            FROM (SELECT *, row_number() OVER (PARTITION BY xxhash64({partition_by}), {partition_by} ORDER BY {order_by}) AS place
                  FROM candidates)
            WHERE place = 1""",
        candidates=df,
    )
