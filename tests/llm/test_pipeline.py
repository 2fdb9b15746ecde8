import pytest

import corpus_pipeline
from ironferry.llm.tables import SCHEMAS
from tests.llm import brute_force
from tests.llm.support import corpus, generate_text, read_sample_rows, table, words
from tests.support import assert_same_rows, collect_rows


def read_stage_outputs(spark, data_dir: str, out_dir) -> list:
    corpus_pipeline.run(spark, data_dir, str(out_dir))
    return [
        spark.read.parquet(f"{out_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    outputs = read_stage_outputs(spark, sample_dir, tmp_path)
    assert all(
        ", ".join(map(" ".join, output.dtypes)) == SCHEMAS["documents"]
        for output in outputs
    )
    high_quality, deduplicated, decontaminated, redacted, mixed = (
        dict(collect_rows(output.select("doc_id", "text"))) for output in outputs
    )

    label_matches = [
        (row["doc_id"] in high_quality) == row["quality"]
        for row in read_sample_rows(sample_dir, "labels")
    ]
    assert sum(label_matches) / len(label_matches) > 0.99
    assert deduplicated.keys() == {
        doc_id
        for doc_id, _, _, is_kept in brute_force.duplicate_groups(high_quality)
        if is_kept
    }
    benchmark_items = [
        row["text"].lower() for row in read_sample_rows(sample_dir, "benchmark")
    ]
    assert decontaminated == {
        n: text
        for n, text in deduplicated.items()
        if not any(item in text.lower() for item in benchmark_items)
    }
    pii_doc_ids = {
        n
        for n, text in decontaminated.items()
        if brute_force.base_spans(text) or "token = " in text
    }
    assert {
        n for n in decontaminated if redacted[n] != decontaminated[n]
    } == pii_doc_ids
    assert not any(map(brute_force.base_spans, redacted.values()))
    assert outputs[3].where("n_chars != length(text)").isEmpty()
    assert mixed.items() < redacted.items()
    assert sum(map(len, mixed.values())) == pytest.approx(
        sum(map(len, redacted.values())) / 2, rel=0.15
    )


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    benchmark_text = generate_text(30, 1)
    duplicate_text = generate_text(50, 2)
    long_text = generate_text(100_000, 3)
    rows = [(n, generate_text(60, n)) for n in range(10, 40)]
    rows += [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, duplicate_text),
        (5, f"{generate_text(90, 4)} {benchmark_text}"),
        (None, generate_text(40, 5)),
    ]
    # The email address and all-caps text are synthetic test data.
    rows += [
        (6, f"{long_text} Mail jo@example.com."),
        (7, "!! ".join(words(60, 6)).upper()),
    ]
    documents_df = corpus(spark, rows).replace({"en": None, "web": None})
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    table(
        spark, [(1, benchmark_text), (None, None)], SCHEMAS["benchmark"]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    outputs = read_stage_outputs(spark, str(tmp_path), tmp_path / "out")
    assert all(output.dtypes == documents_df.dtypes for output in outputs)
    expected = [
        *rows[:30],
        (3, duplicate_text),
        (None, generate_text(40, 5)),
        (6, f"{long_text} Mail [EMAIL]."),
    ]
    assert_same_rows(collect_rows(outputs[3].select("doc_id", "text")), expected)
    assert 0 < outputs[4].count() < len(expected)


def test_all_stages_handle_empty_tables(spark, tmp_path):
    for name in ("documents", "benchmark"):
        table(spark, [], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
