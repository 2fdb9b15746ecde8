"""Helpers to build input tables and to compare results."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ironferry.sources.tables import SCHEMAS
from tests.models import MODELS, Tables


def write_tables(folder: Path, **tables) -> str:
    """Write each list of tuples as a Parquet input table named after its keyword. Requires an active SparkSession."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_file(path: Path, content: str | bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def collect_rows(df) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def count_shuffles(df) -> int:
    """Count the hash-partitioning shuffles in the physical plan of ``df``."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


def normalise_rows(rows) -> Counter:
    """Return rows as a multiset, converting lists to tuples and rounding floats to 12 significant digits."""

    def normalise_value(value):
        if isinstance(value, list):
            return tuple(value)
        return float(f"{value:.12g}") if isinstance(value, float) else value

    return Counter(tuple(map(normalise_value, row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    actual = normalise_rows(actual)
    expected = normalise_rows(expected)
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected rows {unexpected}, missing rows {missing}"


def assert_matches_model(spark, job, data_dir: str, **options) -> None:
    """Run a job and compare it with the sequential reference model of the same name, ignoring the run timestamp."""
    result_df = job(spark, data_dir, **options).drop("datalake_timestamp")
    assert_same_rows(collect_rows(result_df), MODELS[job.__name__](Tables(data_dir)))


def read_visible_files(folder) -> dict[str, str]:
    """Return the text of every non-hidden file under ``folder``, keyed by relative path."""
    paths = (
        path.relative_to(folder)
        for path in sorted(Path(folder).rglob("*"))
        if path.is_file()
    )
    visible_paths = (
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )
    return {
        str(path): (Path(folder) / path).read_bytes().decode() for path in visible_paths
    }


def read_visible_lines(folder) -> list[str]:
    """Return the lines of all non-hidden files under ``folder``, in file path order."""
    return [
        line
        for text in read_visible_files(folder).values()
        for line in text.split("\n")[:-1]
    ]


def job_name(job) -> str:
    return job.__name__
