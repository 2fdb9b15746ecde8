"""Topic assignment for unlabelled documents: spherical k-means on hashed word features, fitted on all documents."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from ironferry.llm.batches import (
    hash_strings,
    to_list_array,
    apply_text_udf,
    record,
    split_words,
)
from ironferry.llm.frames import stored
from ironferry.llm.kmeans_tree import unit
from ironferry.sql import sql
from ironferry.workspace import lookup_side

DIMENSIONS = 32
MIN_WORD_CHARS = 5
LLOYD_ITERATIONS = 4


def _text_profiles(texts: pa.Array) -> pa.StructArray:
    """Return each text's word count and a unit vector built by signed feature hashing of its longer words."""
    words = split_words(pc.utf8_lower(texts))
    terms = pc.utf8_trim(words.vocabulary, ".,;:!?\"'()")
    hashes = hash_strings(terms)
    signs = np.where(hashes >> 63, 1, -1) * (
        pc.utf8_length(terms).to_numpy() >= MIN_WORD_CHARS
    )
    rows, ids, frequencies = words.frequencies()
    flat_indices = rows * DIMENSIONS + (hashes % DIMENSIONS).astype(int)[ids]
    sums = np.bincount(
        flat_indices, signs[ids] * np.sqrt(frequencies), len(texts) * DIMENSIONS
    ).reshape(-1, DIMENSIONS)
    profiles = to_list_array(
        np.arange(len(texts)).repeat(DIMENSIONS),
        pa.array(unit(sums).ravel(), pa.float32()),
        len(texts),
    )
    return record(n_words=words.per_text(), profile=profiles)


def _center_profiles(profiles: pa.Array, language_means: pa.Array) -> np.ndarray:
    return (
        profiles.flatten().to_numpy() - language_means.flatten().to_numpy()
    ).reshape(-1, DIMENSIONS)


def _partial_topic_sums(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros_like(centres)
    for batch in batches:
        deviations = _center_profiles(batch["profile"], batch["usual"])
        np.add.at(sums, (deviations @ centres.T).argmax(axis=1), deviations)
    yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})


def assign_topics(documents: DataFrame, topics: int = 8) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``n_words`` and a zero-based ``topic`` (null if no words) for each row.

    Profiles are centred on their language mean before clustering; otherwise the clusters would just reproduce the
    languages. Ties go to the lowest topic ID. Duplicate rows are all used and returned, and a null language forms
    its own group. Other columns are ignored. Empty input returns no rows.
    """
    profile_col = apply_text_udf(
        _text_profiles, "struct<n_words bigint, profile array<float>>"
    ).alias("profiled")
    profiles_df = stored(
        documents.select("doc_id", "source", "lang", profile_col)
        .select("*", "profiled.*")
        .drop("profiled")
    )
    mean_exprs = ", ".join(
        f"round(avg(profile[{dim}]), 6)" for dim in range(DIMENSIONS)
    )
    with_means_df = sql(
        "SELECT p.*, usual FROM profiles p JOIN languages l ON p.lang <=> l.lang",
        profiles=profiles_df,
        languages=lookup_side(
            profiles_df.groupBy("lang").agg(expr(f"array({mean_exprs}) AS usual"))
        ),
    )
    centres = unit(np.random.default_rng(0).normal(size=(topics, DIMENSIONS)))
    for _ in range(LLOYD_ITERATIONS):
        partial_sums_df = with_means_df.select("profile", "usual").mapInArrow(
            partial(_partial_topic_sums, centres), "cell bigint, part double"
        )
        sums = dict(partial_sums_df.groupBy("cell").sum("part").collect())
        centres = unit(
            np.reshape(
                [sums.get(i, 0.0) for i in range(centres.size)], centres.shape
            ).round(6)
        )

    @arrow_udf("int")
    def predict_topic(
        n_words: pa.Array, profiles: pa.Array, language_means: pa.Array
    ) -> pa.Array:
        topic_ids = (_center_profiles(profiles, language_means) @ centres.T).argmax(
            axis=1
        )
        return pa.array(topic_ids, pa.int32(), mask=n_words.to_numpy() == 0)

    return with_means_df.select(
        "doc_id",
        "source",
        "lang",
        "n_words",
        predict_topic("n_words", "profile", "usual").alias("topic"),
    )
