import os
from functools import partial
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer

from ironferry.llm import jobs
from ironferry.llm.pre_tokens import load_tokenizer
from ironferry.llm.token_counts import token_counts
from tests.llm.support import corpus, generate_text, read_sample_texts
from tests.support import assert_same_rows, collect_rows


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_path(jobs.TOKENIZER_FILE)


def expected_token_counts(model_path: str, rows) -> list[tuple]:
    if model_path.endswith(".json"):
        encode = partial(
            Tokenizer.from_file(model_path).encode, add_special_tokens=False
        )
    else:
        encode = SentencePieceProcessor(model_file=model_path).encode
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]


def test_sample_counts_match_full_text_tokenization(spark, sample_dir, model_path):
    expected = [
        (*row, row[2] > 4096)
        for row in expected_token_counts(
            model_path, read_sample_texts(sample_dir).items()
        )
    ]
    assert any(row[3] for row in expected)
    assert_same_rows(collect_rows(jobs.count_tokens(spark, sample_dir)), expected)


@pytest.mark.parametrize("common_pre_tokens", [0, 20, 100_000])
def test_edge_case_counts_are_independent_of_common_pre_token_limit(
    spark, model_path, common_pre_tokens
):
    rng = Random(1)
    fragments = [
        " ",
        " ",
        "  ",
        "▁",
        "\n",
        "\r",
        "\t",
        "\0",
        "a",
        "the",
        "<s>",
        "</s>",
        "語",
        "😀",
        "ﬁ",
        "7",
    ]
    texts = [
        None,
        "",
        " ",
        "▁",
        "a ",
        " " * 40,
        "x" * 30_000,
        generate_text(60_000, 1),
        None,
    ]
    texts += ["".join(rng.choices(fragments, k=n % 30)) for n in range(600)]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, "none either"),
        (-1, "a twin row"),
        (-1, "a twin row"),
    ]
    counts_df = token_counts(corpus(spark, rows), model_path, common_pre_tokens)
    assert_same_rows(collect_rows(counts_df), expected_token_counts(model_path, rows))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_json_tokenizer_counts_match_full_text_without_truncation_or_padding(
    spark, tmp_path, name
):
    rng = Random(2)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.enable_truncation(4)
    tokenizer.enable_padding(length=50)
    tokenizer.save(str(tmp_path / name))
    fragments = [
        " ",
        "  ",
        "\n",
        "\0",
        "The",
        "'s",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
    ]
    fragments += ["語", "😀", "e\u0301", "İ", "7"]
    texts = [None, "", " ", "<|endoftext|>", "x" * 30_000, generate_text(20_000, 1)]
    texts += ["".join(rng.choices(fragments, k=n % 30)) for n in range(600)]
    rows = [*enumerate(texts), (None, "no id"), (-1, "a twin row"), (-1, "a twin row")]
    counts_df = token_counts(
        corpus(spark, rows), str(tmp_path / name), common_pre_tokens=20
    )
    assert_same_rows(
        collect_rows(counts_df), expected_token_counts(tokenizer_path(name), rows)
    )


@pytest.mark.parametrize(
    "spoil",
    [
        lambda tokenizer: tokenizer.add_tokens([AddedToken("<mask>", lstrip=True)]),
        lambda tokenizer: setattr(tokenizer, "pre_tokenizer", None),
        lambda tokenizer: setattr(tokenizer.model, "dropout", 0.1),
    ],
)
def test_rejects_tokenizer_with_non_additive_counts(tmp_path, spoil):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    spoil(tokenizer)
    tokenizer.save(str(tmp_path / "spoilt.json"))
    with pytest.raises(ValueError, match="independently"):
        load_tokenizer(str(tmp_path / "spoilt.json"))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, model_path, rows):
    assert collect_rows(
        token_counts(corpus(spark, rows), model_path)
    ) == expected_token_counts(model_path, rows)
