"""Tokenizer wrappers that expose two separate steps: pre-tokenization, and encoding each pre-token independently."""

import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ironferry.llm.batches import TokenizedBatch

SPACE_MARK = "▁"
# Placeholder for any added token, each of which encodes to one piece. No other pre-token is empty.
ADDED_TOKEN_PLACEHOLDER = ""
PROBE_TEXT = "Two  words,\nthen 3 more "


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """Wrapper for a SentencePiece model. Each pre-token is a run of spaces plus the following word."""

    processor: SentencePieceProcessor

    @staticmethod
    def pre_tokens(texts: pa.Array) -> TokenizedBatch:
        """Split before each run of spaces. As the model does, prepend a space and treat ``SPACE_MARK`` as a space."""
        prefixed = pc.binary_join_element_wise(
            " ", pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " "), ""
        )
        prefixed = pc.if_else(pc.equal(texts, ""), "", prefixed).cast(pa.binary())
        data = b"".join(prefixed.to_pylist())
        text_ends = np.cumsum(pc.binary_length(prefixed).to_numpy())
        is_space = np.frombuffer(data + b" ", np.uint8) == ord(" ")
        is_boundary = is_space & ~np.roll(is_space, 1)
        is_boundary[0] = is_boundary[text_ends] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        encoded = pc.dictionary_encode(
            pa.StringArray.from_buffers(
                len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
            )
        )
        row_indices = np.arange(len(texts)).repeat(
            np.diff(np.searchsorted(offsets, text_ends), prepend=0)
        )
        return TokenizedBatch(
            encoded.dictionary, encoded.indices.to_numpy(), row_indices, len(texts)
        )

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the pieces in each pre-token, prefixing a letter so the model adds no leading space to it."""
        encoded = self.processor.encode(
            ["a" + pre_token for pre_token in pre_tokens.to_pylist()], num_threads=1
        )
        return np.fromiter(map(len, encoded), np.int64) - len(
            self.processor.encode("a")
        )

    def is_separable(self) -> bool:
        pieces = self.processor.id_to_piece(
            list(range(self.processor.get_piece_size()))
        )
        spans_words = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)
        return not spans_words and _count_via_pre_tokens(self, PROBE_TEXT) == len(
            self.processor.encode(PROBE_TEXT)
        )


@dataclass(frozen=True)
class JsonTokenizer:
    """Wrapper for a ``tokenizers`` JSON tokenizer. Pre-tokens are its added tokens and its pre-tokenizer's output."""

    tokenizer: Tokenizer

    def _added(self) -> list[str]:
        """Return the added tokens, longest first, since longer matches take precedence."""
        return sorted(
            (
                token.content
                for token in self.tokenizer.get_added_tokens_decoder().values()
            ),
            key=len,
        )[::-1]

    def _cut(self, segment: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = (
            segment if normalizer is None else normalizer.normalize_str(segment)
        )
        return [
            pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def pre_tokens(self, texts: pa.Array) -> TokenizedBatch:
        added_token_pattern = re.compile(
            "|".join(map(re.escape, self._added())) or "(?!)"
        )
        token_lists = []
        for segments in map(added_token_pattern.split, texts.to_pylist()):
            segment_tokens = chain.from_iterable(map(self._cut, filter(None, segments)))
            token_lists.append(
                [*segment_tokens, *[ADDED_TOKEN_PLACEHOLDER] * (len(segments) - 1)]
            )
        token_lists = pa.array(token_lists, pa.list_(pa.string()))
        encoded = pc.dictionary_encode(token_lists.flatten())
        return TokenizedBatch(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            pc.list_parent_indices(token_lists).to_numpy(),
            len(texts),
        )

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        tokenize = self.tokenizer.model.tokenize
        return np.array(
            [
                1 if token == ADDED_TOKEN_PLACEHOLDER else len(tokenize(token))
                for token in pre_tokens.to_pylist()
            ],
            np.int64,
        )

    def is_separable(self) -> bool:
        tokenizer = self.tokenizer
        probe = PROBE_TEXT.join(["", *self._added()[:1], ""])
        is_context_dependent = any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or (token.normalized and tokenizer.normalizer is not None)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        if (
            is_context_dependent
            or tokenizer.pre_tokenizer is None
            or getattr(tokenizer.model, "dropout", None)
        ):
            return False
        return _count_via_pre_tokens(self, probe) == len(
            tokenizer.encode(probe, add_special_tokens=False)
        )


TwoStepTokenizer = SentencePieceTokenizer | JsonTokenizer


def _count_via_pre_tokens(tokenizer: TwoStepTokenizer, text: str) -> int:
    batch = tokenizer.pre_tokens(pa.array([text]))
    return int(tokenizer.count_pieces(batch.vocabulary)[batch.ids].sum())


def load_tokenizer(path: str) -> TwoStepTokenizer:
    """Load a ``.json`` tokenizer with truncation and padding disabled, or any other file as a SentencePiece model.

    Raise ``ValueError`` if it does not encode pre-tokens independently, since their counts would not sum to the total.
    """
    if Path(path).suffix == ".json":
        wrapper = JsonTokenizer(Tokenizer.from_file(path))
        wrapper.tokenizer.no_truncation()
        wrapper.tokenizer.no_padding()
    else:
        wrapper = SentencePieceTokenizer(
            SentencePieceProcessor(model_proto=Path(path).read_bytes())
        )
    if not wrapper.is_separable():
        raise ValueError(
            f"{path} does not encode pre-tokens independently of each other"
        )
    return wrapper
