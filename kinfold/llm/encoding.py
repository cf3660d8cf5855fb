"""Texts to token ids inside a task, with a vocabulary file of the `tokenizers` library."""

import functools
import itertools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from kinfold.llm import arrays
from kinfold.llm.columns import text_or_empty

DEFAULT_TOKENIZER = "word_bpe_49k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 4 << 20
MEMO_BYTES = 64 << 20


def read_tokenizer(path: str | None = None) -> str:
    """The content of a vocabulary file, by default the one in the folder `TOKENIZER_DIR`.

    It travels with the tasks, so the executors need no copy of the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


def encodable_text() -> Column:
    """The text as a tokenizer needs it: never null, and with broken UTF-8 replaced."""
    return make_valid_utf8(text_or_empty()).alias("text")


def encode(
    definition: str, texts: pa.Array
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For one range of rows after another: the range, all its ids, and how many each text has."""
    encoder = _build_encoder(definition)
    for rows in arrays.iter_batch_slices(texts, SLICE_BYTES):
        yield rows, *encoder.encode(texts[rows])


class _TextEncoder:
    """Hands whole texts to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        ids = np.fromiter(itertools.chain.from_iterable(lists), TOKEN_ID_DTYPE)
        return ids, np.fromiter(map(len, lists), np.int64)


class _WordEncoder:
    """For tokenizers that drop white space: each word is encoded once and then remembered."""

    WORDS_PER_CALL = 512

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, words_per_text = arrays.split_words(texts)
        entries = self._entries(words.dictionary)
        order = words.indices.to_numpy()
        starts = self.bounds[entries]
        lengths = (self.bounds[entries + 1] - starts)[order]
        ids = self.ids[arrays.expand_ranges(starts[order], lengths)]
        return ids, np.diff(arrays.offsets(lengths)[arrays.offsets(words_per_text)])

    def _entries(self, words: pa.Array) -> np.ndarray:
        """The place of each of these distinct words in the memo, after adding the new ones."""
        if self.words.nbytes + self.ids.nbytes + self.bounds.nbytes > MEMO_BYTES:
            self._forget()
        words = words.cast(self.words.type)
        matches = pc.index_in(self.words, value_set=words)
        entries = np.full(len(words), -1)
        entries[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new = np.flatnonzero(entries < 0)
        entries[new] = len(self.words) + np.arange(len(new))
        self._remember(words.take(new))
        return entries

    def _remember(self, words: pa.Array) -> None:
        ids, lengths = [self.ids], [np.diff(self.bounds)]
        for some in itertools.batched(
            words.to_numpy(zero_copy_only=False), self.WORDS_PER_CALL
        ):
            encoded = self.tokenizer.encode(
                some, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, TOKEN_ID_DTYPE))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(some))
            )
        self.words = pa.concat_arrays([self.words, words])
        self.ids, self.bounds = np.concatenate(ids), arrays.offsets(
            np.concatenate(lengths)
        )

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.bounds = np.empty(0, TOKEN_ID_DTYPE), np.zeros(1, np.int64)


@functools.lru_cache(maxsize=1)
def _build_encoder(definition: str) -> _TextEncoder | _WordEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    whole = _TextEncoder(tokenizer)
    by_word = _WordEncoder(tokenizer)
    probe = pa.array([" It's one  of the\t2 3\n\nwords ,\v.\fend\r\n"])
    return (
        by_word
        if np.array_equal(whole.encode(probe)[0], by_word.encode(probe)[0])
        else whole
    )
