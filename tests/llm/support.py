"""Small test corpora. All text in this folder is synthetic, including names, numbers and keys."""

from random import Random

import pyarrow.parquet as pq

from ironferry.llm.tables import SCHEMAS
from ironferry.sql import constant_table

SYLLABLES = "ba be bo da di do fa fe ka ki ko la le li lu ma me mi na ne no pa pi ra re ri sa se so ta te ti vo".split()
STOP_WORDS = "a and in is it of that the to was".split()

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = """bucket component end gram has_digit kept n_rows n_shingles n_tokens node ordered paragraph place
              probability row row_id sampled score span spans start state text_key topic value votes words""".split()


def words(count: int, seed: int) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(count: int, seed: int) -> str:
    """Generate random sentences with a total of ``count`` words."""
    rng, remaining_words, sentences = Random(seed), words(count, seed), []
    while remaining_words:
        length = rng.randint(6, 14)
        sentence = [
            rng.choice(STOP_WORDS) if rng.random() < 0.3 else word
            for word in remaining_words[:length]
        ]
        sentences.append(" ".join(sentence).capitalize() + ".")
        remaining_words = remaining_words[length:]
    return " ".join(sentences)


def table(spark, rows, columns: str):
    names = [column.split()[0] for column in columns.split(", ")]
    return constant_table(
        spark, [dict(zip(names, row)) for row in rows], columns
    ).repartition(2)


def corpus(spark, texts, add_conflicting_columns: bool = True):
    """Build a documents DataFrame from an ``{id: text}`` dictionary or ``(id, text)`` pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs]
    extra_columns = [
        f"'kept as it is' AS `{name}`"
        for name in CONFLICTING_COLUMNS
        if add_conflicting_columns
    ]
    return table(spark, rows, SCHEMAS["documents"]).selectExpr("*", *extra_columns)


def read_sample_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def read_sample_texts(folder: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_sample_rows(folder, "documents")}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
