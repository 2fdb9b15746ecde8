"""Apply corrected layouts by re-decoding only the affected record types from a raw record archive."""

import json
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ironferry.definitions import TableDefinition, TypedColumn, deduplicate_column_names
from ironferry.layouts import Feed, Table
from ironferry.operators.decoding import NUMBER_TYPE, RecordDecoder
from ironferry.operators.lake_load import QUARANTINE
from ironferry.operators.table_totals import exact_sum
from ironferry.plans.records import RECORD_COLUMNS
from ironferry.sinks.catalog import qualified, register_tables, unregister_table
from ironferry.sinks.files import write_parts
from ironferry.sinks.publish import replacing_parts
from ironferry.sinks.record_archive import PREFACE, read_archive, write_archive
from ironferry.sinks.stored import VersionedTable
from ironferry.sinks.table_sets import staged_by, write_parquet_tables
from ironferry.sinks.tables import read_parquet
from ironferry.sources.config import read_feeds
from ironferry.sources.folders import list_files_recursive
from ironferry.sources.inputs import read_input
from ironferry.sources.tables import SCHEMAS
from ironferry.sql import collection_literal, constant_table, quote, sql
from ironferry.storage import Storage, escape_glob
from ironferry.workspace import (
    collect_bounded,
    run_concurrently,
    materialize,
    output_folder,
)

# Archive partition (``shelf``) for records whose type had no layout when they were archived.
UNKNOWN = "unknown"
MAX_RECORD_TYPES = 200_000
STATE_SCHEMA = "shelf string, layout string, has_shelf boolean, is_settled boolean"
TOTALS_SCHEMA = f"feed string, cycle_date date, table_id string, row_count bigint, number_total {NUMBER_TYPE}, shelf string"


class RecordTypeState(NamedTuple):
    """A record type's ``layout`` as standalone JSON. ``is_settled`` is true once its tables match that layout."""

    layout: str | None
    has_shelf: bool
    is_settled: bool


def escape_name(name: str) -> str:
    """Return a lowercase name that is safe for paths and the catalog, hex-escaping characters outside ``A-Z0-9_``."""
    return re.sub("[^A-Z0-9_]", lambda match: f"x{ord(match[0]):x}", name).lower()


def table_stem(table: Table) -> str:
    """Return the name of a table and its folder. For a root table, this is also the archive partition name."""
    return escape_name(f"{table.feed}_{table.table_id}")


def _layouts_by_partition(feeds: Iterable[Feed]) -> dict[str, str]:
    """Map each archive partition to a processing document containing only its record type and elements."""
    layouts = {}
    for feed in feeds:
        for root in feed.record_types:
            type_config = {
                "PreviousFolder": "",
                "Elements": feed.params["RecordTypes"][root.record_type]["Elements"],
            }
            document = {
                "Company": "",
                "FileName": feed.name,
                "RecordTypes": {root.record_type: type_config},
            }
            layouts[table_stem(root)] = json.dumps(document, sort_keys=True)
    return layouts


def _build_decoder(layouts: Iterable[str | None]) -> RecordDecoder:
    documents = map(json.loads, filter(None, layouts))
    return RecordDecoder(
        [Feed(document["FileName"], "binary", None, document) for document in documents]
    )


def _partition_expr(layouts: Mapping[str, str | None], default_expr: str) -> str:
    """Build a SQL expression that looks up a record's partition in ``layouts`` by feed and record type."""
    lookup: dict[str, dict[str, str]] = {}
    for partition, document in (
        (partition, json.loads(layout))
        for partition, layout in layouts.items()
        if layout
    ):
        lookup.setdefault(document["FileName"], {}).update(
            dict.fromkeys(document["RecordTypes"], partition)
        )
    return f"coalesce({collection_literal(lookup, 'map<string, map<string, string>>')}[feed][rec_type], {default_expr})"


def _columns(table: Table) -> list[TypedColumn]:
    leading = [(name, PREFACE[name]) for name in RECORD_COLUMNS] + [
        (name, "int") for name in table.index_names
    ]
    names, types = zip(
        *leading, *((element.name, element.value_type) for element in table.elements)
    )
    return list(map(TypedColumn, deduplicate_column_names(names), types))


class DecodedRecordStore:
    """Manages a raw record ``archive`` in ``folder``, its typed ``tables`` in ``database``, and a ``quarantine``.

    The applied layouts are committed to ``layouts``. A rollout first marks its record types there as pending and
    sets ``is_settled`` last, so the next rollout resumes any interrupted work.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str = "decoded"):
        self._spark = spark
        self._folder = folder
        self._database = database
        self._log = VersionedTable(spark, f"{folder}/layouts", STATE_SCHEMA)
        rows = collect_bounded(self._log.read(), MAX_RECORD_TYPES, "record types")
        self._types = {partition: RecordTypeState(*state) for partition, *state in rows}

    @property
    def is_loaded(self) -> bool:
        return bool(self._types)

    def load(self, records_df: DataFrame, feeds: Sequence[Feed]) -> None:
        """Overwrite the archive with ``records_df`` and decode all records using the layouts of ``feeds``."""
        layouts = _layouts_by_partition(feeds)
        previous_states = self._types
        if previous_states:
            self._commit({})
        write_archive(
            records_df,
            f"{self._folder}/archive",
            _partition_expr(layouts, quote(UNKNOWN)),
        )
        archived = layouts | {UNKNOWN: None}
        applied = archived | {
            name: state.layout for name, state in previous_states.items()
        }
        self._types = {
            name: RecordTypeState(layout, name in archived, False)
            for name, layout in applied.items()
        }
        self.roll_out(feeds)

    def roll_out(
        self,
        feeds: Sequence[Feed],
        record_types: Collection[tuple[str, str]] | None = None,
    ) -> set[str]:
        """Apply the layouts of ``feeds`` to the given ``(feed, record type)`` pairs, or by default to changed types.

        Replaces their tables, quarantined records and catalog entries; no other type is read or written. Added and
        removed types are also supported. Returns the partition names of the reprocessed types.
        """
        layouts = _layouts_by_partition(feeds)
        applied = {name: state.layout for name, state in self._types.items()}
        selected = {
            name for name in layouts | applied if layouts.get(name) != applied.get(name)
        }
        if record_types is not None:
            selected = {
                escape_name(f"{feed}_{record_type.strip(' ')}")
                for feed, record_type in record_types
            }
            if undefined_types := selected - layouts.keys() - applied.keys():
                raise ValueError(
                    f"no layout defines {', '.join(sorted(undefined_types))}"
                )
        if selected := selected | {
            name for name, state in self._types.items() if not state.is_settled
        }:
            self._decode_again({name: layouts.get(name) for name in selected})
        return selected - {UNKNOWN}

    def totals(self) -> DataFrame:
        """Return control totals (``TOTALS_SCHEMA``) for the quarantine and registered tables of non-pending types."""
        tables = _build_decoder(
            state.layout for state in self._types.values() if state.is_settled
        ).tables
        self._register(tables)

        def aggregate_table(table: Table) -> DataFrame:
            data_columns = _columns(table)[
                len(RECORD_COLUMNS) + len(table.index_names) :
            ]
            total_expr = " + ".join(
                [
                    "0",
                    *(exact_sum(column) for column in data_columns if column.is_number),
                ]
            )
            partition = escape_name(f"{table.feed}_{table.record_type.strip(' ')}")
            return self._spark.sql(
                f"""SELECT {quote(table.feed)}, cycle_date, {quote(table.table_id)}, count(*),
                           CAST({total_expr} AS {NUMBER_TYPE}), {quote(partition)}
                    FROM {qualified(self._definition(table).name)} GROUP BY cycle_date"""
            ).transform(materialize)

        def aggregate_quarantine() -> DataFrame:
            query = f"SELECT feed, cycle_date, '{QUARANTINE}', count(*), 0, '' FROM kept GROUP BY feed, cycle_date"
            return materialize(sql(query, kept=self.quarantine()))

        dfs = run_concurrently(
            self._spark,
            aggregate_quarantine,
            *(partial(aggregate_table, table) for table in tables),
        )
        return reduce(
            DataFrame.union, dfs, constant_table(self._spark, [], TOTALS_SCHEMA)
        )

    def quarantine(self) -> DataFrame:
        """Return the records that could not be fully decoded, with their bodies and the failure ``reason``."""
        Storage(self._spark, self._folder).make_folder(
            folder := f"{self._folder}/{QUARANTINE}"
        )
        return read_parquet(
            self._spark,
            folder,
            f"{SCHEMAS['split_records']}, reason string, shelf string",
        )

    def _definition(self, table: Table) -> TableDefinition:
        name = table_stem(table)
        return TableDefinition(
            f"{self._database}.{name}",
            _columns(table),
            f"{self._folder}/tables/{name}",
            "parquet",
        )

    def _register(self, tables: Iterable[Table]) -> None:
        register_tables(
            self._spark,
            list(map(self._definition, tables)),
            f"{self._folder}/databases",
        )

    def _commit(self, states: dict[str, RecordTypeState]) -> None:
        df = constant_table(
            self._spark,
            ({"shelf": name} | state._asdict() for name, state in states.items()),
            STATE_SCHEMA,
        )
        self._log.commit(df, max(self._log.versions(), default=0) + 1)
        self._types = states

    def _listed_records(self, partitions: Collection[str]) -> DataFrame:
        """Write the archive file paths of ``partitions`` to the ``reprocess`` manifest, then read the listed files."""
        archive_dir = f"{self._folder}/archive"
        manifest_dir = f"{self._folder}/reprocess"
        files_df = list_files_recursive(self._spark, archive_dir, sorted(partitions))
        write_parts(
            files_df.selectExpr(
                "'files' AS path", f"substr(path, {len(archive_dir) + 2}) AS line"
            ),
            manifest_dir,
            ".txt",
        )
        manifest_df = self._spark.read.text(escape_glob(manifest_dir))
        return read_archive(
            manifest_df.selectExpr(f"concat({quote(archive_dir)}, '/', value) AS path")
        )

    def _decode_again(self, layouts: dict[str, str | None]) -> None:
        pending = {
            name: self._types.get(name, RecordTypeState(None, False, False))
            for name in layouts
        }
        if not all(state.has_shelf for state in pending.values()):
            pending[UNKNOWN], layouts = self._types[UNKNOWN], layouts | {UNKNOWN: None}
        self._commit(
            self._types
            | {
                name: state._replace(is_settled=False)
                for name, state in pending.items()
            }
        )
        final_states = self._types | {
            name: RecordTypeState(layouts[name], state.has_shelf, True)
            for name, state in pending.items()
        }

        # Quarantine a record under its type's partition, or under its archive partition if the type was removed.
        partition_col = expr(
            _partition_expr(
                {name: state.layout for name, state in final_states.items()}, "shelf"
            )
        )
        df = self._listed_records(
            [name for name, state in pending.items() if state.has_shelf]
        )
        df = df.withColumn("shelf", partition_col)
        decoder = _build_decoder(layouts[name] for name in sorted(layouts))
        self._write(
            decoder.with_faults(df.where(df["shelf"].isin(list(layouts)))),
            decoder,
            layouts.keys(),
        )

        self._register(decoder.tables)
        current_table_names = set(map(table_stem, decoder.tables))
        for table in _build_decoder(state.layout for state in pending.values()).tables:
            if table_stem(table) not in current_table_names:
                unregister_table(self._spark, self._definition(table).name)
        self._commit(final_states)

    def _write(
        self,
        validated_df: DataFrame,
        decoder: RecordDecoder,
        partitions: Collection[str],
    ) -> None:
        """Write the tables and quarantine, staging records so validation runs once and each table scans only its rows."""
        columns = (
            "feed",
            "rec_type",
            *RECORD_COLUMNS,
            "body",
            "fault AS reason",
            "shelf",
        )
        staged_df = staged_by(
            validated_df.selectExpr(
                *columns, "IF(fault IS NULL, root_no, -1) AS root_no"
            ),
            "root_no",
        )
        tables = {}
        for index, table in enumerate(decoder.tables):
            if not table.suffix:
                root_df = staged_df.where(f"root_no = {index}").select(
                    "feed", "rec_type", *RECORD_COLUMNS, "body"
                )
            typed_df = decoder.typed_table(
                root_df, table.feed, table.table_id, inherit=False
            )
            names = "-feed", "-type", *(column.name for column in _columns(table))
            tables[table_stem(table)] = typed_df.toDF(*names).drop(*names[:2])

        def write_quarantine() -> None:
            subdirs = [f"shelf={partition}" for partition in partitions]
            with replacing_parts(
                self._spark, f"{self._folder}/{QUARANTINE}", subdirs, keep_empty=False
            ) as folder:
                staged_df.where("root_no = -1").drop("root_no").write.parquet(
                    folder, partitionBy="shelf"
                )

        write_tables = partial(
            write_parquet_tables, self._spark, tables, f"{self._folder}/tables"
        )
        run_concurrently(self._spark, write_quarantine, write_tables)


def reprocess_record_types(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    record_types: str | None = None,
    database: str = "decoded",
) -> DataFrame:
    """Apply corrected layouts: re-decode only the changed record types and replace their tables.

    The first run archives and decodes all records. Later runs decode the types whose elements differ from the applied
    layouts, or the ``record_types`` given as ``FEED/TYPE,FEED/TYPE``, from the files listed in ``reprocess``.
    Returns before and after row counts and numeric totals per table and cycle, from the tables in ``database``.
    """
    store = DecodedRecordStore(
        spark, output_folder(spark, out_dir, "reprocess_record_types"), database
    )
    feeds = read_feeds(spark, data_dir, "binary")
    if not store.is_loaded:
        store.load(read_input(spark, data_dir, "split_records"), feeds)
    before_df = store.totals()
    selected_types = (
        [name.partition("/")[::2] for name in record_types.split(",")]
        if record_types
        else None
    )
    partitions = store.roll_out(feeds, selected_types)
    after_df = store.totals() if partitions else before_df
    is_reprocessed = f"array_contains({collection_literal(sorted(partitions), 'array<string>')}, shelf)"
    return before_df.selectExpr(
        "'before' AS stage", "* EXCEPT (shelf)", "false AS reprocessed"
    ).union(after_df.selectExpr("'after'", "* EXCEPT (shelf)", is_reprocessed))
