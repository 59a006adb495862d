"""Encode text as token ids using a `tokenizers` vocabulary."""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plangap.llm.tasks import concat_ranges

SLICE_BYTES = 4 * 2**20

_REMEMBERED_BYTES = 48 * 2**20
_TEXTS_PER_CALL = 2048
_WORDS_AT_ONCE = 2**20
_WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_PROBE_TEXT = "One  two,\tThree.\r\nIt's 3.14, e.g. U.S.A... Été\v(Größe), 世界 a,b\f"


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition. A bare file name is resolved against `TOKENIZER_DIR`."""
    folder = "" if os.path.dirname(path) else os.environ["TOKENIZER_DIR"]
    return Path(folder, path).read_text("utf-8")


def serialise_token_ids(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split `ids` into sequences of lengths `counts`, each serialised as little-endian uint32."""
    offsets = np.concatenate([[0], 4 * np.cumsum(counts)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return this Python worker's encoder, reused so that its tasks share the word cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Encoder:
    """Produces the same ids as the tokenizer, without special tokens, truncation or padding.

    A tokenizer that lowercases and drops whitespace encodes each word independently. In that case
    only uncached words are tokenized, which is several times faster than tokenizing whole texts.
    A probe text checks for this property; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" ".join([_PROBE_TEXT, *added])])
        self.by_words = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with `end_id` after each text, and the count per text."""
        ids, counts = (
            self._encode_words(texts) if self.by_words else self._encode_whole(texts)
        )
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.empty(0, "<u4")], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts.slice(start, _TEXTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), "<u4"))
            counts.extend(map(len, id_lists))
        return np.concatenate(ids), np.array(counts, np.int64)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = _split_words(texts)
        ids, counts = [np.empty(0, "<u4")], [[0]]
        for start in range(0, len(words), _WORDS_AT_ONCE):
            batch = words.slice(start, _WORDS_AT_ONCE).dictionary_encode()
            cache_indexes = self._remember(batch.dictionary)
            dict_indexes = batch.indices.to_numpy()
            id_offsets = self._bounds[cache_indexes]
            counts.append(
                (self._bounds[cache_indexes + 1] - id_offsets).take(dict_indexes)
            )
            ids.append(
                self._ids.take(concat_ranges(id_offsets.take(dict_indexes), counts[-1]))
            )
        return np.concatenate(ids), np.diff(
            np.concatenate(counts).cumsum()[text_offsets]
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indexes of the distinct `words`, encoding and caching any misses."""
        if (
            self._words.nbytes + self._ids.nbytes + self._bounds.nbytes
            > _REMEMBERED_BYTES
        ):
            self._forget()
        input_indexes = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indexes >= 0)
        cache_indexes = np.full(len(words), -1)
        cache_indexes[input_indexes[cache_hits]] = cache_hits

        is_new = cache_indexes < 0
        new_words = words.filter(is_new)
        cache_indexes[is_new] = len(self._words) + np.arange(len(new_words))
        ids, counts = self._encode_whole(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._bounds = np.concatenate(
            [self._bounds, len(self._ids) + np.cumsum(counts)]
        )
        self._ids = np.concatenate([self._ids, ids])
        return cache_indexes

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = np.empty(0, "<u4")
        self._bounds = np.zeros(1, np.int64)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before whitespace and before a full stop or comma that ends a word.

    Returns the words and their offsets: the index of each text's first word, then the total count.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    padded = bytearray(content[bounds[0] : bounds[-1]]) + b" "
    data = np.frombuffer(padded.translate(_WHITESPACE_TABLE), np.uint8)
    bounds = bounds - bounds[0]

    # Lowercase initial capitals, except before a non-ASCII character (possibly a combining accent).
    capitals = np.flatnonzero(data - ord("A") < 26)
    data[capitals[(data[capitals - 1] == ord(" ")) & (data[capitals + 1] < 128)]] += 32

    is_boundary = data == ord(" ")
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation[data[punctuation - 1] - ord("a") < 26]] = True
    is_boundary[bounds] = True
    splits = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return words, np.searchsorted(splits, bounds)
