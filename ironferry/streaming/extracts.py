"""Streaming job that splits binary extracts into records as they arrive in a source folder."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ironferry.sinks.files import write_documents
from ironferry.sinks.stored import UpsertTable
from ironferry.sinks.tables import read_parquet, write_partitions
from ironferry.sources.extracts import (
    EXTRACT_FILE_PATTERN,
    EXTRACT_PATH,
    describe_extracts,
    open_extracts,
)
from ironferry.sources.inputs import read_input
from ironferry.sources.rdw import RecordFiles
from ironferry.sql import sql
from ironferry.storage import Storage
from ironferry.streaming.replay import (
    DEFAULT_ARRIVALS,
    materialize_batch,
    replay,
    run_until_caught_up,
    with_arrival,
)
from ironferry.workspace import (
    run_concurrently,
    lookup_side,
    materialize,
    output_folder,
)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
INGESTED_SCHEMA = "feed string, cycle_date date, digest string, file_id bigint"
STORED_RECORD_SCHEMA = (
    "file_id bigint, record_type string, body binary, feed string, cycle_date date"
)


def ingest_extracts(spark: SparkSession, source_dir: str, folder: str) -> None:
    """Append the records of new extracts to ``records`` in ``folder``, deduplicating files by content.

    The ``ingested`` table tracks file digests. Each micro-batch writes its own partitions under feed and
    cycle date and overwrites them when retried after a failure, so no record is lost or duplicated.
    """
    ingested_table = UpsertTable(
        spark,
        f"{folder}/ingested",
        INGESTED_SCHEMA,
        "digest, feed, cycle_date",
        "file_id",
    )
    parallelism = spark.sparkContext.defaultParallelism

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = RecordFiles.of(materialize_batch(batch_df.coalesce(parallelism), spark))
        new_files = materialize(
            sql(
                """SELECT feed, cycle_date, digest, length, min(path) AS path, min_by(file_id, path) AS file_id,
                          min_by(modified_at, path) AS modified_at
                   FROM arrived ANTI JOIN known USING (feed, cycle_date, digest) GROUP BY ALL""",
                arrived=files.with_digests(),
                known=ingested_table.read(before=batch_id),
            )
        )
        records = replace(files, listing=new_files.drop("digest")).records()
        records = records.hint("rebalance", "feed", "cycle_date").selectExpr(
            "*", f"{batch_id} AS batch"
        )
        run_concurrently(
            spark,
            lambda: write_partitions(
                records, f"{folder}/records", ["feed", "cycle_date", "batch"]
            ),
            lambda: ingested_table.upsert(
                new_files.drop("path", "length", "modified_at"), batch_id
            ),
        )

    Storage(spark, folder).make_folder(f"{folder}/records")
    # By default Spark starts one task per new file just to look up its size.
    stream_session = spark.newSession()
    stream_session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )
    reader = stream_session.readStream.options(
        recursiveFileLookup=True, pathGlobFilter=EXTRACT_FILE_PATTERN
    )
    file_stream = reader.load(source_dir, "binaryFile", BINARY_FILE_SCHEMA)
    extract_stream = describe_extracts(
        file_stream.withColumnRenamed("modificationTime", "modified_at")
    )
    run_until_caught_up(
        extract_stream.writeStream.foreachBatch(ingest_batch), f"{folder}/progress"
    )


def stream_extract_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    arrivals: int = DEFAULT_ARRIVALS,
) -> DataFrame:
    """Ingest extracts exactly once as they arrive, skipping duplicate files, and return stored record counts."""
    folder = output_folder(spark, out_dir, "stream_extract_ingest")

    def stage_arrivals(staging_dir: str, source_dir: str) -> None:
        delivered = lookup_side(
            open_extracts(spark, source_dir).listing.select(
                "file_id", "feed", "cycle_date"
            )
        )
        pending = read_input(spark, data_dir, "extract_files").join(
            delivered, delivered.columns, "anti"
        )
        path_expr = f"concat('arrival=', arrival, '/', {EXTRACT_PATH}) AS path"
        write_documents(
            with_arrival(pending, "arrived_at", arrivals).selectExpr(
                path_expr, "content"
            ),
            staging_dir,
        )

    replay(
        spark,
        folder,
        stage_arrivals,
        catch_up=lambda source_dir: ingest_extracts(spark, source_dir, folder),
    )
    return sql(
        """SELECT feed, cycle_date, record_type, count(DISTINCT file_id) AS files, count(*) AS records,
                  sum(length(body)) AS body_bytes
           FROM stored GROUP BY ALL""",
        stored=read_parquet(spark, f"{folder}/records", STORED_RECORD_SCHEMA),
    )
