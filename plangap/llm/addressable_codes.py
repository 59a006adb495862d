"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit values.

Level 0 stores the low-order bits of every value. A continuation bitmap flags the values that have
more bits, and the next level stores the next chunk of only those values. A value's index in the
next level is the rank of its continuation bit.

Everything is stored as little-endian 64-bit words:

    header: the number of levels, then the chunk width and chunk count of each level
    for each level:
        chunks, packed 64 // width per word, least significant first
        except on the last level, 9-word blocks: the cumulative rank, then 512 continuation bits
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

WORD = np.dtype("<u8")

_BLOCK_BITS = 512
_BLOCK_WORDS = 1 + _BLOCK_BITS // 64

# Each extra level slows down access, so it must save at least this many bits per value.
_LEVEL_PENALTY = 0.1


def choose_widths(values: np.ndarray) -> list[int]:
    """Choose the chunk widths that minimise the encoded size, using dynamic programming."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {}
    for start_bit in reversed(range(n_bits)):
        n_chunks = (
            np.count_nonzero(values >= 1 << start_bit) if start_bit else len(values)
        )
        candidates = [
            (n_chunks * 64 / (64 // (n_bits - start_bit)), [n_bits - start_bit])
        ]
        for width in range(1, n_bits - start_bit):
            remaining_cost, remaining_widths = best[start_bit + width]
            level_cost = n_chunks * (
                64 / (64 // width) + 64 * _BLOCK_WORDS / _BLOCK_BITS
            )
            penalty = _LEVEL_PENALTY * len(values)
            candidates.append(
                (level_cost + remaining_cost + penalty, [width, *remaining_widths])
            )
        best[start_bit] = min(candidates)
    return best[0][1]


def encode(values: np.ndarray) -> np.ndarray:
    """Encode `values` as an array of 64-bit words."""
    widths = choose_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack(values & (2**width - 1), width))
        if level < len(widths):
            continuation_bits = values >= 2**width
            sections.append(_build_rank_bitmap(continuation_bits))
            values = values.compress(continuation_bits) >> width
    return np.concatenate([np.array(header, WORD), *sections])


class _Level(NamedTuple):
    width: int
    n_chunks: int
    chunks_at: int
    marks_at: int


class AddressableCodes:
    """Random-access decoder that fetches words from storage with `read(first_word, n_words)`."""

    def __init__(self, read: Callable[[int, int], np.ndarray]):
        self._read, self._levels = read, []
        n_levels = int(read(0, 1)[0])
        offset = 1 + 2 * n_levels
        for width, n_chunks in read(1, 2 * n_levels).reshape(-1, 2).tolist():
            bitmap_offset = offset + _ceil_div(n_chunks, 64 // width)
            self._levels.append(_Level(width, n_chunks, offset, bitmap_offset))
            offset = bitmap_offset + _ceil_div(n_chunks, _BLOCK_BITS) * _BLOCK_WORDS

    def __len__(self) -> int:
        return self._levels[0].n_chunks

    def __getitem__(self, index: int) -> int:
        """Decode only the value at `index`, reading one word and one bitmap block per level."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        value = shift = 0
        for level in self._levels:
            word_index, slot = divmod(index, 64 // level.width)
            chunks = int(self._read(level.chunks_at + word_index, 1)[0])
            value |= (chunks >> slot * level.width) % 2**level.width << shift
            shift += level.width
            if level is self._levels[-1]:
                break
            block_index, bit_index = divmod(index, _BLOCK_BITS)
            words = self._read(
                level.marks_at + block_index * _BLOCK_WORDS, _BLOCK_WORDS
            )
            continuation_bits = int.from_bytes(words[1:].tobytes(), "little")
            if not continuation_bits >> bit_index & 1:
                break
            index = int(words[0]) + (continuation_bits % 2**bit_index).bit_count()
        return value

    def decode(self) -> np.ndarray:
        """Decode all values in order."""
        high_bits = None
        for level in reversed(self._levels):
            words = self._read(level.chunks_at, level.marks_at - level.chunks_at)
            values = _unpack(words, level.width)[: level.n_chunks]
            if high_bits is not None:
                n_words = _ceil_div(level.n_chunks, _BLOCK_BITS) * _BLOCK_WORDS
                bitmap = self._read(level.marks_at, n_words).reshape(-1, _BLOCK_WORDS)[
                    :, 1:
                ]
                continuation_bits = np.unpackbits(
                    bitmap.ravel().view(np.uint8), bitorder="little"
                )
                values[np.flatnonzero(continuation_bits.view(bool))] |= (
                    high_bits << level.width
                )
            high_bits = values
        return high_bits


def _ceil_div(n: int, divisor: int) -> int:
    return -(-n // divisor)


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_word = 64 // width
    words = np.zeros(_ceil_div(len(chunks), chunks_per_word), WORD)
    for slot in range(chunks_per_word):
        slot_chunks = chunks[slot::chunks_per_word].astype(WORD)
        words[: len(slot_chunks)] |= slot_chunks << slot * width
    return words


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    chunks = np.empty((len(words), 64 // width), "<u4")
    for slot in range(64 // width):
        chunks[:, slot] = words >> slot * width & (2**width - 1)
    return chunks.ravel()


def _build_rank_bitmap(bits: np.ndarray) -> np.ndarray:
    padded = np.pad(bits, (0, -len(bits) % _BLOCK_BITS))
    bitmap = (
        np.packbits(padded, bitorder="little").view(WORD).reshape(-1, _BLOCK_WORDS - 1)
    )
    popcounts = np.bitwise_count(bitmap).sum(axis=1, dtype=WORD)
    return np.column_stack([np.cumsum(popcounts) - popcounts, bitmap]).ravel()
