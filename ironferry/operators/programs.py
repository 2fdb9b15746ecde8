"""Extract statements, fields, blocks and calls from report-writer programs given as ``(program_id, body)``.

No formal grammar is used. Each result comes from filters on statement tokens and window functions per program.
"""

from pyspark.sql import DataFrame

from ironferry.functions.text import lines, strip, word_at_offset
from ironferry.sql import evaluate_once, quote, sql

# Only columns 1 to 71 of a source line contain code.
CODE = strip("left(line, 71)")

TOKEN = r"'[^']*'|[^\s']+"
VARIABLE_START = "^[^-+'0-9]"


def _is_variable(token: str) -> str:
    return f"rlike({token}, {quote(VARIABLE_START)})"


def _has_any_keyword(*keywords: str) -> str:
    return (
        "("
        + " OR ".join(
            f"array_contains(words, {quote(keyword)})" for keyword in keywords
        )
        + ")"
    )


STARTS_PROCEDURE = f"(in_job AND {_has_any_keyword('PROC', 'PROC.')})"
ENDS_PROCEDURE = f"(in_job AND {_has_any_keyword('END-PROC', 'END-PROC.')} AND NOT {STARTS_PROCEDURE})"
IS_EXTERNAL_CALL = f"({_has_any_keyword('CALL')} AND {_has_any_keyword('USING')})"

ASSIGNED_FIELDS = rf"""array_distinct(filter(
    CASE WHEN NOT in_job THEN array()
         WHEN {IS_EXTERNAL_CALL}
         THEN transform(slice(words, int(array_position(words, 'USING')) + 1, size(words)),
                        word -> regexp_replace(word, r',\z', ''))
         WHEN {_has_any_keyword("IF", "ELSE-IF", "DO")} THEN array()
         ELSE filter(words, (word, place) ->
                  get(words, place + 1) = '=' OR get(words, place - 1) = 'TO' AND NOT get(words, place - 2) <=> 'GO')
    END,
    word -> {_is_variable("word")}))"""


def statements(programs: DataFrame) -> DataFrame:
    """Parse programs into numbered statements, each with its tokens in ``words`` and an ``in_job`` flag.

    Every complete statement has an even number of quotes, so a running count over the whole program
    shows whether a line ends inside a string literal.
    """
    return sql(
        f"""
        WITH code_lines AS (
            SELECT program_id, line_no, endswith(code, '+') AS continued, IF(continued, code || ' ', code) AS text,
                   length(code) - length(replace(code, {quote("'")})) AS quotes
            FROM programs LATERAL VIEW posexplode({lines("body")}) AS line_no, line {evaluate_once(CODE, "code")}
            WHERE code != '' AND NOT startswith(code, '*')),
        ended AS (
            SELECT *, NOT continued AND sum(quotes) OVER (PARTITION BY program_id ORDER BY line_no) % 2 = 0 AS ends
            FROM code_lines),
        numbered AS (
            SELECT *, int(count_if(ends) OVER (PARTITION BY program_id ORDER BY line_no)) + int(NOT ends) AS stmt_no
            FROM ended),
        joined AS (
            SELECT program_id, stmt_no, array_join(sort_array(collect_list(struct(line_no, text))).text, '') AS text
            FROM numbered GROUP BY program_id, stmt_no HAVING bool_or(ends)),
        tokenised AS (
            SELECT program_id, stmt_no, words,
                   min(IF(words[0] = 'JOB', stmt_no, NULL)) OVER (PARTITION BY program_id ORDER BY stmt_no) AS job_stmt
            FROM joined {evaluate_once(f"regexp_extract_all(text, {quote(TOKEN)}, 0)", "words")})
        SELECT program_id, stmt_no, words, job_stmt IS NOT NULL AS in_job, job_stmt <=> stmt_no AS opens_job
        FROM tokenised""",
        programs=programs,
    )


def describe_statements(parsed: DataFrame) -> DataFrame:
    """Return the text, token count and variable count of each row from ``statements``."""
    return parsed.selectExpr(
        "program_id",
        "stmt_no",
        "array_join(words, ' ') AS statement",
        "size(words) AS tokens",
        f"size(filter(words, word -> {_is_variable('word')})) AS variables",
        "in_job",
    )


def with_procedures(parsed: DataFrame) -> DataFrame:
    """Add a ``routine`` struct with the name and the first and last statement of the enclosing procedure.

    A procedure is ignored if it is not closed before the next one starts, or if a later procedure
    redefines its name.
    """
    return sql(
        f"""
        WITH marked AS (SELECT *, {STARTS_PROCEDURE} AS starts, {ENDS_PROCEDURE} AS ends FROM statements),
        opened AS (
            SELECT *, last(IF(starts, struct(stmt_no, substring_index(words[0], '.', 1) AS name), NULL), true)
                          OVER (PARTITION BY program_id ORDER BY stmt_no) AS opening
            FROM marked),
        closed AS (
            SELECT *, min(IF(ends AND opening IS NOT NULL, stmt_no, NULL))
                          OVER (PARTITION BY program_id, opening.stmt_no) AS closing
            FROM opened)
        SELECT * EXCEPT (starts, ends, opening, closing),
               IF(stmt_no <= closing AND closing = max(closing) OVER (PARTITION BY program_id, opening.name),
                  struct(opening.name, opening.stmt_no AS first_stmt, closing AS last_stmt), NULL) AS routine
        FROM closed""",
        statements=parsed,
    )


def procedures(scoped_statements: DataFrame) -> DataFrame:
    """Return one row per procedure from the output of ``with_procedures``."""
    return scoped_statements.where("stmt_no = routine.first_stmt").selectExpr(
        "program_id", "routine.*"
    )


def calls(scoped_statements: DataFrame) -> DataFrame:
    """Return the caller and callee of every PERFORM and PRINT, and of the job's START and FINISH."""
    callees = """array_distinct(filter(words, (word, place) ->
        IF(opens_job, get(words, place - 1) IN ('START', 'FINISH'), place = 1)))"""
    return sql(
        f"""
        SELECT program_id, stmt_no, callee, caller, first_stmt AS callee_first, last_stmt AS callee_last
        FROM (SELECT program_id, stmt_no, routine.name AS caller, explode({callees}) AS callee
              FROM statements WHERE opens_job OR in_job AND words[0] IN ('PERFORM', 'PRINT'))
        LEFT JOIN (SELECT *, name AS callee FROM routines) USING (program_id, callee)""",
        statements=scoped_statements,
        routines=procedures(scoped_statements),
    )


def setters(parsed: DataFrame) -> DataFrame:
    """Return one row per statement and assigned ``field``. ``source_field`` is the first operand, if a variable."""
    operand = f"get(words, IF({_has_any_keyword('=')}, 2, 1))"
    return parsed.selectExpr(
        "*",
        f"explode({ASSIGNED_FIELDS}) AS field",
        f"IF(NOT {IS_EXTERNAL_CALL} AND {_is_variable(operand)}, {operand}, NULL) AS source_field",
    )


def fields(parsed: DataFrame) -> DataFrame:
    """Return the fields of each file, working storage and each printed report, numbered by first appearance."""
    report_fields = f"""filter(transform(slice(words, 3, size(words)), word -> replace(word, ',')),
                        word -> {_is_variable("word")})"""
    return sql(
        f"""
        WITH marked AS (
            SELECT program_id, stmt_no, in_job,
                   IF(in_job AND words[0] = 'REPORT' AND {_has_any_keyword("PRINTER")}, words[1], NULL) AS report,
                   CASE WHEN NOT in_job AND words[0] = 'FILE' THEN struct(get(words, 1) AS owner)
                        WHEN NOT in_job AND get(words, 1) = 'W' THEN struct('WORKING' AS owner)
                        WHEN report IS NOT NULL THEN struct({word_at_offset("words", "PRINTER")} AS owner)
                        WHEN {STARTS_PROCEDURE} THEN struct(string(NULL) AS owner) END AS opens,
                   CASE WHEN NOT in_job AND words[0] != 'FILE' THEN array(words[0])
                        WHEN in_job AND words[0] IN ('TITLE', 'LINE') THEN {report_fields} END AS declared
            FROM statements),
        owned AS (
            SELECT *, last(opens, true) OVER (PARTITION BY program_id, in_job ORDER BY stmt_no) AS open
            FROM marked WHERE opens IS NOT NULL OR declared IS NOT NULL),
        reported AS (
            SELECT program_id, stmt_no, open.owner, declared,
                   max_by(report, IF(report IS NULL, NULL, stmt_no)) OVER (PARTITION BY program_id, open.owner)
                       AS report_name
            FROM owned WHERE open.owner IS NOT NULL)
        SELECT program_id, owner, field,
               row_number() OVER (PARTITION BY program_id, owner ORDER BY appearance) AS position, report_name
        FROM (SELECT program_id, owner, field, report_name, min(struct(stmt_no, place)) AS appearance
              FROM reported LATERAL VIEW posexplode(declared) AS place, field GROUP BY ALL)""",
        statements=parsed,
    )


def _depth_change(open_keyword: str, close_keyword: str, *branch_keywords: str) -> str:
    """Build SQL for a statement's change in nesting depth for one block type.

    The result is 1 for an opening keyword, 0 for a branch, -1 per closing keyword, and null otherwise.
    """
    branch_clause = (
        f"WHEN {_has_any_keyword(*branch_keywords)} THEN 0" if branch_keywords else ""
    )
    return f"""CASE WHEN {_has_any_keyword(open_keyword)} THEN 1 {branch_clause}
                    WHEN {_has_any_keyword(close_keyword)} THEN size(array_remove(words, '{close_keyword}')) - size(words) END"""


def blocks(parsed: DataFrame) -> DataFrame:
    """Return IF and DO blocks with their branches, closing statement, depth and assignment statement count.

    No stack is needed. The depth is the running sum of depth changes minus its running minimum, which ignores
    unmatched closing keywords. A branch or closing statement belongs to the last block opened at its depth.
    """
    return sql(
        f"""
        WITH counted AS (
            SELECT *, int(sum(is_setter) OVER (PARTITION BY program_id ORDER BY stmt_no)) AS setters_so_far
            FROM (SELECT program_id, stmt_no, words, int(size({ASSIGNED_FIELDS}) > 0) AS is_setter
                  FROM statements WHERE in_job)),
        steps AS (
            SELECT program_id, stmt_no, is_setter, setters_so_far, kind, step,
                   sum(step) OVER (PARTITION BY program_id, kind ORDER BY stmt_no) AS balance
            FROM counted
            LATERAL VIEW stack(2, 'IF', {_depth_change("IF", "END-IF", "ELSE", "ELSE-IF")}, 'DO', {_depth_change("DO", "END-DO")})
                AS kind, step
            WHERE step IS NOT NULL),
        depths AS (
            SELECT *, int(balance - least(min(balance) OVER in_order, 0)) AS depth_after,
                   int(balance - step - min(balance - step) OVER in_order) AS depth_before
            FROM steps WINDOW in_order AS (PARTITION BY program_id, kind ORDER BY stmt_no)),
        matched AS (
            SELECT *, max(IF(step = 1, stmt_no, NULL)) OVER (PARTITION BY program_id, kind, depth ORDER BY stmt_no)
                          AS open_stmt
            FROM depths
            LATERAL VIEW explode(IF(step < 0, sequence(depth_after + 1, depth_before), array(depth_after))) AS depth
            WHERE step = 1 OR depth_before > 0)
        SELECT program_id, kind, open_stmt, max(IF(step < 0, stmt_no, NULL)) AS close_stmt,
               sort_array(collect_list(IF(step = 0, stmt_no, NULL))) AS branch_stmts, depth,
               max(IF(step < 0, setters_so_far, NULL)) - min(setters_so_far - is_setter) AS setters
        FROM matched GROUP BY program_id, kind, depth, open_stmt""",
        statements=parsed,
    )
