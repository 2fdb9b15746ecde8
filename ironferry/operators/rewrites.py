"""Search and rewrite text files stored as ``(file_path, body)`` rows."""

from pyspark.sql import DataFrame

from ironferry.functions.arrays import let
from ironferry.functions.paths import file_name, replace_in_file_name
from ironferry.functions.text import lines, words
from ironferry.settings import Settings
from ironferry.sql import evaluate_once, quote, sql

ELEMENT_NAME = r'"Element"\s*:\s*"((?:[^"\\]++|\\.)*+)"'
FOLDER_LINE = r'\A\s*"Previous(?:Bucket|Folder)":'
CREATE_DATABASE_LINE = r"CREATE DATABASE IF NOT EXISTS[^\n]*"


def find_hyphenated_lines(documents: DataFrame) -> DataFrame:
    """Return lines that contain a hyphen, excluding ``PreviousBucket`` and ``PreviousFolder`` entries."""
    return sql(
        f"""SELECT file_path, index + 1 AS line_no, line
            FROM documents LATERAL VIEW posexplode({lines("body")}) AS index, line
            WHERE contains(line, '-') AND NOT rlike(line, {quote(FOLDER_LINE)})""",
        documents=documents,
    )


def _rename_quoted(text_expr: str, quote_char: str) -> str:
    is_old_name = "place > 0 AND place < size(pieces) - 1 AND contains(piece, '-') AND array_contains(old_names, piece)"
    rename_expr = f"transform(pieces, (piece, place) -> IF({is_old_name}, replace(piece, '-', '_'), piece))"
    return let(
        "pieces",
        f"split({text_expr}, {quote(quote_char)})",
        f"array_join({rename_expr}, {quote(quote_char)})",
    )


def underscore_element_names(documents: DataFrame) -> DataFrame:
    """Replace hyphens with underscores in every quoted element name, leaving all other text unchanged."""
    names = f"array_distinct(filter(regexp_extract_all(body, {quote(ELEMENT_NAME)}), name -> contains(name, '-')))"
    new_body = _rename_quoted(_rename_quoted("body", '"'), "'")
    return sql(
        f"""SELECT file_path, size(old_names) AS renamed, IF(size(old_names) = 0, body, {new_body}) AS new_body
            FROM documents {evaluate_once(names, "old_names")}""",
        documents=documents,
    )


def move_to_target_database(files: DataFrame, settings: Settings) -> DataFrame:
    """Rewrite current-table scripts to use their company's target database.

    If a script cannot be rewritten, ``skipped`` holds the reason.
    """
    company = f"get(split({file_name('file_path')}, '_'), 1)"
    create_db_line = f"regexp_extract(body, {quote(CREATE_DATABASE_LINE)}, 0)"
    removed_length = "length(body) - length(replace(body, old_database))"
    return files.where(
        f"contains({file_name('file_path')}, '_CURRENT.txt')"
    ).selectExpr(
        "file_path",
        rf"regexp_replace(try_element_at({words(create_db_line)}, -1), r';[^;]*\z', '') AS old_database",
        f"{settings.lookup('target_database', company)} AS new_database",
        f"int(({removed_length}) div greatest(length(old_database), 1)) AS replacements",
        "replace(body, old_database, new_database) AS new_body",
        """CASE WHEN new_database IS NULL THEN 'no_target_database'
                WHEN old_database IS NULL THEN 'no_create_database' END AS skipped""",
    )


def plan_renames(files: DataFrame, old: str, new: str) -> DataFrame:
    """Compute new paths by replacing the first ``old`` in each file name with ``new``, and flag path collisions."""
    return sql(
        f"""
        WITH planned AS (SELECT file_path, {replace_in_file_name("file_path", old, new)} AS new_path FROM files),
        contested AS (
            SELECT claimed AS new_path, true AS taken
            FROM planned LATERAL VIEW explode(array_distinct(array(file_path, new_path))) AS claimed
            GROUP BY claimed HAVING count(*) > 1)
        SELECT file_path, new_path, new_path != file_path AS renamed, renamed AND taken IS TRUE AS collides
        FROM planned LEFT JOIN contested USING (new_path)""",
        files=files,
    )
