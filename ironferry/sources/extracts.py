"""File discovery for binary extracts, laid out as ``<feed>/<cycle date>/<file id>.bin``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ironferry.functions.paths import name_matches
from ironferry.sinks.files import safe_path
from ironferry.sources.folders import unescape_path, list_files_recursive
from ironferry.sources.rdw import RecordFiles
from ironferry.storage import qualify

EXTRACT_FILE_PATTERN = "*.bin"
EXTRACT_PATH = "concat(feed, '/', cycle_date, '/', file_id, '.bin')"
# If the file name is not numeric, the ID falls back to a hash of the relative path.
PATH_COLUMNS = (
    """coalesce(try_cast(substring_index(substring_index(path, '/', -1), '.', 1) AS bigint),
                xxhash64(substring_index(path, '/', -3))) AS file_id""",
    unescape_path("element_at(split(path, '/'), -3)") + " AS feed",
    "date(element_at(split(path, '/'), -2)) AS cycle_date",
)


def describe_extracts(files: DataFrame) -> DataFrame:
    """Filter a ``(path, length, modified_at)`` listing to extracts, adding file ID, feed and cycle date."""
    return files.where(name_matches("path", EXTRACT_FILE_PATTERN)).selectExpr(
        "path", "length", "modified_at", *PATH_COLUMNS
    )


def open_extracts(
    spark: SparkSession,
    folder: str,
    block_bytes: int | None = None,
    feed: str | None = None,
    cycle: date | None = None,
) -> RecordFiles:
    """List the extracts under ``folder`` on the executors, pruning subfolders by ``feed`` and ``cycle`` if given."""
    root = qualify(spark, folder)
    segment_filters = (feed and safe_path(feed), cycle and str(cycle))

    def matches_filters(subfolder: str) -> bool:
        return all(
            expected in (None, segment)
            for expected, segment in zip(
                segment_filters, subfolder[len(root) + 1 :].split("/")
            )
        )

    return RecordFiles.of(
        describe_extracts(list_files_recursive(spark, root, enter=matches_filters)),
        block_bytes=block_bytes,
    )
