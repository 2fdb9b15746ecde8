"""Predict record types and infer record layouts from raw bytes."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ironferry.functions import ebcdic
from ironferry.sources.rdw import TYPE_BYTES, TYPE_START
from ironferry.sql import collection_literal, sql
from ironferry.workspace import lookup_side

# Predicates that classify a byte by the kind of data it could encode. A byte can match several classes.
BYTE_CLASSES: dict[str, Callable[[int], bool]] = {
    "zero": lambda byte: byte == 0x00,
    "space": lambda byte: byte == 0x40,
    "digit": lambda byte: 0xF0 <= byte <= 0xF9,
    "capital": lambda byte: "A" <= ebcdic.CODE_PAGE_500[byte] <= "Z",
    "small": lambda byte: "a" <= ebcdic.CODE_PAGE_500[byte] <= "z",
    "pair": lambda byte: byte >> 4 <= 9 and byte & 15 <= 9,
    "sign": lambda byte: byte >> 4 <= 9 and byte & 15 in (0xB, 0xC, 0xD, 0xF),
    "overpunch": lambda byte: byte >> 4 in (0xC, 0xD) and byte & 15 <= 9,
    "signed_zero": lambda byte: byte in (0xC0, 0xD0),
    "printable": lambda byte: " " <= ebcdic.CODE_PAGE_500[byte] <= "~",
}

# Approximate fraction of a type's records that must have a feature for it to count as more than noise.
NOISE_THRESHOLD = 0.01

# Minimum fraction of records that must share a byte class for it to be dominant at an offset.
DOMINANCE_THRESHOLD = 0.85

# An offset counts as uniform, like the last digit of a number, if its most common byte is below this frequency.
UNIFORMITY_THRESHOLD = 0.3

# Z-score for the Wilson lower bound on the agreement rate, which gives small samples low confidence.
UNCERTAINTY_FACTOR = 2


def _extract_features(relation: str) -> str:
    """Build a subquery with a row per distinct record feature: a bias term, the length, and byte offset/class pairs."""
    predicates = list(BYTE_CLASSES.values())
    class_ids = [
        next(
            (i for i, matches in enumerate(predicates) if matches(byte)),
            len(predicates),
        )
        for byte in range(256)
    ]
    byte_feature = f"""IF(offset >= {TYPE_START - 1} AND offset < {TYPE_START - 1 + TYPE_BYTES}, -1,
                     offset * {len(predicates) + 1} + {collection_literal(class_ids, "array<int>")}[ascii(byte)])"""
    body_features = (
        f"transform({ebcdic.decode_latin_1('body')}, (byte, offset) -> {byte_feature})"
    )
    features = f"array_distinct(concat(array(-1, -2 - length(body)), {body_features}))"
    return f"(SELECT * EXCEPT (body), explode({features}) AS feature FROM {relation})"


def predict_record_types(records: DataFrame, is_known: str) -> DataFrame:
    """Predict the type of every record that is in the latest cycle or has an unknown type.

    Trains a naive Bayes model on records of known type from earlier cycles, excluding the bytes that
    hold the type. The model has one weight per record type, offset and byte class, regardless of the record count.
    Weights are integers, so identical bodies get identical scores regardless of summation order.
    """
    flagged_df = sql(
        f"""SELECT record_id, feed, rec_type, body, {is_known} AS known_type,
                   known_type AND cycle_date < (SELECT max(cycle_date) FROM records) AS teaches
            FROM records WHERE body IS NOT NULL""",
        records=records,
    )
    model_df = sql(
        f"""
        SELECT feed, candidate, feature, seen / max(seen) OVER (PARTITION BY feed, candidate) AS share,
               bigint(1000 * ln(IF(feature = -1, seen, 1 + share / {NOISE_THRESHOLD}))) AS weight
        FROM (SELECT feed, rec_type AS candidate, feature, count(*) AS seen
              FROM {_extract_features("marked WHERE teaches")} GROUP BY ALL)""",
        marked=flagged_df,
    )
    return sql(
        f"""
        WITH scores AS (
            SELECT record_id, candidate, sum(weight) AS score
            FROM {_extract_features("marked WHERE NOT teaches")} JOIN model USING (feed, feature) GROUP BY ALL),
        ranked AS (
            SELECT record_id, sort_array(collect_list(struct(score, candidate)), false) AS ranking
            FROM scores GROUP BY ALL)
        SELECT record_id, feed, rec_type, known_type, ranking[0].candidate AS guessed_type,
               1 / aggregate(ranking, 0D, (odds, one) -> odds + exp((one.score - ranking[0].score) / 1000))
                   AS confidence
        FROM marked LEFT JOIN ranked USING (record_id) WHERE NOT teaches""",
        marked=flagged_df,
        model=lookup_side(model_df.drop("share")),
    )


def infer_layouts(records: DataFrame) -> DataFrame:
    """Infer the fields of each feed and record type from the byte distribution at each offset.

    An offset's encoding is determined by its dominant byte class. Digit pairs count as packed decimal
    only if terminated by a sign, and constant digits after constant letters are treated as part of a code.
    A field starts where the encoding changes, after a sign, after a constant code or trailing spaces,
    and where a uniformly distributed last digit is followed by a skewed leading digit. Records are misaligned
    after a variable-length repeating group, which produces low-confidence binary fields. Variable-length
    record types are therefore also profiled with the ``anchor`` at the end of the record, over the
    offsets present in nearly all records; those fields have negative positions.
    """
    class_frequencies = ", ".join(
        f"sum(seen * {collection_literal([int(matches(byte)) for byte in range(256)], 'array<int>')}[code]) / sum(seen) AS {name}"
        for name, matches in BYTE_CLASSES.items()
    )
    return sql(
        f"""
        WITH histogram AS (
            SELECT feed, rec_type, place, ascii(byte) AS code, count(*) AS seen
            FROM (SELECT *, length(body) AS size FROM records)
            LATERAL VIEW posexplode({ebcdic.decode_latin_1("body")}) AS from_start, byte
            LATERAL VIEW explode(array(from_start, from_start - size)) AS place
            WHERE size > 0 GROUP BY ALL),
        profiles AS (
            SELECT feed, rec_type, IF(place < 0, 'end', 'start') AS anchor, place, sum(seen) AS reach,
                   max(seen) / sum(seen) AS commonest, {class_frequencies}
            FROM histogram GROUP BY ALL),
        places AS (
            SELECT * FROM (SELECT *, min(reach) OVER own AS fewest, max(reach) OVER own AS most
                           FROM profiles WINDOW own AS (PARTITION BY feed, rec_type, anchor))
            WHERE anchor = 'start' OR fewest < most AND reach >= {DOMINANCE_THRESHOLD} * most),
        classified AS (
            SELECT *, commonest >= {DOMINANCE_THRESHOLD} AND capital + digit >= {DOMINANCE_THRESHOLD} AS is_constant,
                   CASE WHEN digit + overpunch >= {DOMINANCE_THRESHOLD} AND signed_zero > {NOISE_THRESHOLD} THEN 'overpunch'
                        WHEN digit >= {DOMINANCE_THRESHOLD} THEN 'digit'
                        WHEN sign >= {DOMINANCE_THRESHOLD} AND printable < {DOMINANCE_THRESHOLD} THEN 'sign'
                        WHEN printable >= {DOMINANCE_THRESHOLD} THEN 'text'
                        WHEN pair >= {DOMINANCE_THRESHOLD} THEN 'pair'
                        ELSE 'binary' END AS kind
            FROM places),
        encoded AS (
            SELECT *, is_constant AND (last(IF(is_constant AND kind = 'digit', NULL, is_constant), true) OVER forwards)
                          IS TRUE AS in_code,
                   CASE WHEN kind = 'text' OR in_code THEN 'text'
                        WHEN kind IN ('digit', 'overpunch') THEN 'zoned'
                        WHEN last(nullif(kind, 'pair'), true) OVER backwards = 'sign' THEN 'packed'
                        ELSE 'binary' END AS encoding,
                   kind = 'sign' OR kind = 'overpunch' AND commonest < {UNIFORMITY_THRESHOLD} AS closes
            FROM classified
            WINDOW forwards AS (PARTITION BY feed, rec_type, anchor ORDER BY place),
                   backwards AS (PARTITION BY feed, rec_type, anchor ORDER BY place DESC)),
        paired AS (
            SELECT *, lag(struct(encoding, closes, in_code, space, commonest))
                          OVER (PARTITION BY feed, rec_type, anchor ORDER BY place) AS prior
            FROM encoded),
        numbered AS (
            SELECT *, int(count_if(
                       NOT prior.encoding <=> encoding OR prior.closes
                       OR IF(encoding = 'text',
                             space < prior.space - 0.5 OR prior.in_code AND commonest < {DOMINANCE_THRESHOLD},
                             prior.commonest < {UNIFORMITY_THRESHOLD} AND commonest > 0.5)
                   ) OVER (PARTITION BY feed, rec_type, anchor ORDER BY place)) AS field_no,
                   least(CASE encoding WHEN 'zoned' THEN digit + overpunch WHEN 'packed' THEN greatest(pair, sign)
                                       WHEN 'text' THEN printable ELSE 1 - printable END, 1) AS agreeing
            FROM paired)
        SELECT feed, rec_type, anchor, field_no, min(place) AS start_pos, int(count(*)) AS byte_length, encoding,
               min(reach) AS records,
               min((agreeing * reach + {UNCERTAINTY_FACTOR**2 / 2}
                    - {UNCERTAINTY_FACTOR} * sqrt(agreeing * (1 - agreeing) * reach + {UNCERTAINTY_FACTOR**2 / 4}))
                   / (reach + {UNCERTAINTY_FACTOR**2})) AS confidence
        FROM numbered GROUP BY ALL""",
        records=records,
    )
