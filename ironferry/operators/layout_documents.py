"""Parse processing and text-layout documents into the tables and columns they describe.

Each record type is a table, and each repeating group in it a child table, to any depth. A document
is flattened within its own row, which avoids both a shuffle and a job per nesting level.
"""

from pyspark.sql import DataFrame

from ironferry.functions.arrays import let
from ironferry.functions.documents import parse_json_strict
from ironferry.functions.paths import name_matches
from ironferry.sql import evaluate_once, sql

PROCESSING_FILE_PATTERN = "processing_params_*.json"
TEXT_LAYOUT_FILE_PATTERN = "cobol_parsing_params_*.json"
LAYOUT_FILE_PATTERNS = (PROCESSING_FILE_PATTERN, TEXT_LAYOUT_FILE_PATTERN)

# Lengths are read as strings because documents specify them as either numbers or digit strings. Member
# lists are read as JSON strings because they mix elements and groups.
BASE_ELEMENT_SCHEMA = "Element string, DataType string, ByteLength string, Scale string"
ELEMENT_SCHEMA = (
    f"struct<{BASE_ELEMENT_SCHEMA}, SourceFields array<struct<{BASE_ELEMENT_SCHEMA}>>>"
)
LAYOUT_DOCUMENT_SCHEMA = f"""struct<
    Company string, FileName string, EODFolder string, TrailerID string, Elements array<string>,
    RecordPreface array<{ELEMENT_SCHEMA}>,
    SpecialTrailerIds array<string>, SpecialTrailerPreface map<string, array<{ELEMENT_SCHEMA}>>,
    RecordTypes map<string, struct<PreviousBucket string, PreviousFolder string, Elements array<string>>>>"""

REJECTION_REASON = """CASE
    WHEN document.Company IS NULL OR document.FileName IS NULL THEN 'unreadable'
    WHEN document.RecordTypes IS NULL AND document.TrailerID IS NOT NULL AND document.Elements IS NOT NULL THEN 'flat'
    WHEN NOT is_text AND document.RecordPreface IS NULL THEN 'unreadable'
    WHEN forall(tables, one -> one.previous_folder IS NOT NULL AND forall(
             one.columns, c -> c.name IS NOT NULL AND c.data_type IS NOT NULL AND c.byte_length IS NOT NULL))
         IS NOT TRUE THEN 'unreadable'
    WHEN is_text AND exists(tables, one -> one.suffix != '') THEN 'repeating_group' END"""


def is_invalid_column_name(name: str) -> str:
    """Build a predicate that is true if a column name is invalid in a table definition."""
    return f"(contains({name}, '-') OR contains({name}, ' '))"


def _column_struct(element: str) -> str:
    return f"""named_struct('name', {element}.Element, 'data_type', {element}.DataType,
                            'byte_length', try_cast({element}.ByteLength AS int),
                            'scale', try_cast({element}.Scale AS int))"""


def _columns(elements: str) -> str:
    """Build an expression for the columns of a list of elements, each preceded by its source fields."""
    source_columns = f"coalesce(transform(element.SourceFields, source -> {_column_struct('source')}), array())"
    return f"flatten(transform({elements}, element -> concat({source_columns}, array({_column_struct('element')}))))"


def _member_lists(members: str) -> str:
    """Build an expression that collects the member lists of a record type and its nested groups, breadth-first."""
    group_members = let(
        "listed",
        "from_json(member, 'array<string>')",
        "slice(listed, 1, greatest(size(listed) - 1, 0))",
    )
    children = f"""flatten(transform(level.open, parent -> transform(
        filter(parent.members, member -> startswith(member, '[')),
        (member, place) -> named_struct(
            'suffix', concat(parent.suffix, '-', place + 1), 'depth', parent.depth + 1, 'members', {group_members}))))"""
    root = f"array(named_struct('suffix', '', 'depth', 0, 'members', {members}))"
    return rf"""aggregate(
        sequence(0, regexp_count(concat_ws('', {members}), r'\[')),
        named_struct('done', slice({root}, 1, 0), 'open', {root}),
        (level, pass) -> IF(size(level.open) = 0, level,
                            named_struct('done', concat(level.done, level.open), 'open', {children}))).done"""


def _tables_expr() -> str:
    preface = """CASE
        WHEN is_text THEN array()
        WHEN array_contains(document.SpecialTrailerIds, type.key) THEN document.SpecialTrailerPreface[type.key]
        ELSE document.RecordPreface END"""
    elements = f"""transform(filter(list.members, member -> startswith(member, '[') IS NOT TRUE),
                             member -> from_json(member, '{ELEMENT_SCHEMA}'))"""
    indexes = """transform(array_repeat(0, list.depth), (ignored, place) -> named_struct(
        'name', concat('subIndex_', place + 1), 'data_type', 'ubinary', 'byte_length', 4, 'scale', int(NULL)))"""
    table = f"""named_struct(
        'record_type', type.key, 'suffix', list.suffix, 'bucket', type.value.PreviousBucket,
        'previous_folder', concat(type.value.PreviousFolder, list.suffix),
        'keys', concat(filter(preface.Element, name -> contains(name, 'MRID')), array('SeqNum'), {indexes}.name),
        'own_columns', size(own),
        'columns', concat({_columns("slice(preface, 2, size(preface))")}, {indexes}, own))"""
    type_tables = f"transform({_member_lists('type.value.Elements')}, list -> {let('own', _columns(elements), table)})"
    return f"flatten(transform(map_entries(document.RecordTypes), type -> {let('preface', preface, type_tables)}))"


def parse_layouts(documents: DataFrame, is_text: str = "false") -> DataFrame:
    """Parse each ``(file_path, body)`` document into its ``tables``; a table without a preface has null ``columns``.

    ``problem`` holds the rejection reason, if any: ``unreadable``, ``flat`` (a bare list of elements), or
    ``repeating_group`` (a text layout, as identified by the ``is_text`` expression, contains a repeating group).
    """
    return sql(
        f"""
        SELECT file_path, body, is_text, document.Company AS company, document.FileName AS feed,
               document.EODFolder AS eod_folder, document.TrailerID AS flat_trailer,
               array_size(document.Elements) AS flat_fields, tables, problem,
               array_distinct(filter(flatten(array_compact(tables.columns)).name, name -> {is_invalid_column_name("name")}))
                   AS bad_names
        FROM (SELECT file_path, body, {is_text} AS is_text FROM documents)
        {evaluate_once(parse_json_strict("body", LAYOUT_DOCUMENT_SCHEMA), "document")}
        {evaluate_once(_tables_expr(), "tables")}
        {evaluate_once(REJECTION_REASON, "problem")}""",
        documents=documents,
    )


def read_layouts(
    files: DataFrame, patterns: tuple[str, ...] = LAYOUT_FILE_PATTERNS
) -> DataFrame:
    """Parse the configuration store files matching ``patterns``; the file name determines the document type."""
    return parse_layouts(
        files.where(name_matches("file_path", *patterns)),
        name_matches("file_path", TEXT_LAYOUT_FILE_PATTERN),
    )


def keep_prefaced_tables(layouts: DataFrame) -> DataFrame:
    """Mark generated documents as valid, keeping only their tables that have a preface."""
    return layouts.selectExpr(
        "* EXCEPT (body, tables, problem)",
        "filter(tables, one -> one.columns IS NOT NULL) AS tables",
        "string(NULL) AS problem",
    )


def tables(layouts: DataFrame) -> DataFrame:
    """Return one row per table and child table of the valid documents."""
    return layouts.where("problem IS NULL").selectExpr(
        "file_path",
        "is_text",
        "company",
        "feed",
        "eod_folder",
        "size(bad_names) = 0 AS well_named",
        "inline(tables)",
    )


def columns(layout_tables: DataFrame) -> DataFrame:
    """Explode the output of ``tables`` into one row per column."""
    return sql(
        """SELECT file_path, record_type, suffix, index + 1 AS position, one.name AS column_name, one.* EXCEPT (name)
           FROM described LATERAL VIEW posexplode(columns) AS index, one""",
        described=layout_tables,
    )


def rejected_documents(layouts: DataFrame, reject_bad_names: bool) -> DataFrame:
    """Return the rejected documents with their rejection reason."""
    bad_name_reason = f"IF({reject_bad_names} AND size(bad_names) > 0, 'bad_name: ' || array_join(bad_names, ', '), NULL)"
    return layouts.selectExpr(
        "file_path", f"coalesce(problem, {bad_name_reason}) AS reason"
    ).where("reason IS NOT NULL")


def field_counts(layouts: DataFrame) -> DataFrame:
    """Count fields per record type, excluding catch-all and preface fields, with per-document and overall totals."""
    counts = """IF(problem = 'flat', array(named_struct('trailer_id', flat_trailer, 'fields', bigint(flat_fields))),
        transform(filter(tables, one -> one.suffix = ''), root -> named_struct(
            'trailer_id', root.record_type,
            'fields', aggregate(filter(tables, one -> one.record_type = root.record_type), -1L,
                                (fields, one) -> fields + one.own_columns))))"""
    return sql(
        f"""
        WITH documents AS (
            SELECT file_path, company, feed, counts, bigint(size(counts)) AS trailers,
                   aggregate(counts, 0L, (fields, one) -> fields + one.fields) AS fields
            FROM layouts {evaluate_once(counts, "counts")} WHERE problem IS NULL OR problem = 'flat')
        SELECT 'trailer' AS level, file_path, one.trailer_id, company, feed, 1L AS files, 1L AS trailers, one.fields
        FROM documents LATERAL VIEW explode(counts) AS one
        UNION ALL
        SELECT 'file', file_path, '', company, feed, 1, trailers, fields FROM documents
        UNION ALL
        SELECT 'all', '', '', NULL, NULL, count(*), coalesce(sum(trailers), 0), coalesce(sum(fields), 0)
        FROM documents""",
        layouts=layouts,
    )
