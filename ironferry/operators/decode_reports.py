"""Report errors, unmapped bytes and control totals for decoded records."""

from pyspark.sql import DataFrame

from ironferry.operators.decoding import RecordDecoder
from ironferry.sql import evaluate_once, sql
from ironferry.workspace import materialize


def find_decode_errors(records: DataFrame, decoder: RecordDecoder) -> DataFrame:
    """Return one row per element that fails to decode, and per record with an unknown type or no body.

    Validation runs at the record level first, so only invalid records are decoded element by element.
    """
    failed_checks_df = decoder.with_faults(records).where("fault IS NOT NULL")
    invalid_df = materialize(
        failed_checks_df.selectExpr("record_id", "feed", "rec_type", "body", "fault")
    )
    return sql(
        """
        SELECT record_id, feed, rec_type, element, sub_index, error FROM decoded WHERE error IS NOT NULL
        UNION ALL
        SELECT record_id, feed, rec_type, '', '', fault FROM faulty WHERE fault IN ('unknown_type', 'no_body')""",
        decoded=decoder.values(invalid_df),
        faulty=invalid_df,
    )


def count_errors(errors: DataFrame) -> DataFrame:
    """Aggregate ``find_decode_errors`` output by feed, record type, element and error type."""
    return sql(
        """SELECT feed, rec_type, element, error, count(*) AS errors, count(DISTINCT record_id) AS records,
                  min(record_id) AS first_record_id
           FROM errors GROUP BY ALL""",
        errors=errors,
    )


def tail_statistics(records: DataFrame, decoder: RecordDecoder) -> DataFrame:
    """Summarize the bytes after the last declared element per record type and cycle. Only count fields are decoded."""
    tail_limit = decoder.by_record_type(
        lambda root: str(
            sum(field.element.length for field in root.fields if field.catch_all)
        )
    )
    return sql(
        rf"""
        SELECT feed, rec_type, cycle_date, count(*) AS records, count_if(length(tail) > 0) AS with_tail,
               count_if(length(tail) > 0 AND rlike(decode(tail, 'ISO-8859-1'), r'[^\x00\x40]')) AS with_data,
               count_if(length(tail) > tail_limit) AS over_limit,
               sum(length(tail)) AS tail_bytes, max(length(tail)) AS max_tail
        FROM (SELECT feed, rec_type, cycle_date, substr(body, stop + 1) AS tail, {tail_limit} AS tail_limit
              FROM counted {evaluate_once(decoder.by_record_type(lambda root: root.stop), "stop")} WHERE stop <= length(body))
        GROUP BY ALL""",
        counted=decoder.with_counts(records),
    )


def numeric_totals(records: DataFrame, decoder: RecordDecoder) -> DataFrame:
    """Compute the exact sum, minimum and maximum of each numeric element per record type and cycle."""
    return sql(
        """SELECT feed, cycle_date, rec_type, element, count_if(error IS NULL) AS value_count,
                  count(error) AS error_count, sum(number_value) AS total,
                  min(number_value) AS min_value, max(number_value) AS max_value
           FROM decoded WHERE is_number GROUP BY ALL""",
        decoded=decoder.values(records),
    )
