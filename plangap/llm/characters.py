"""Convert text to arrays of lowercase code points, the input format of both classifiers."""

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np

_PASSAGE_CHARS = 2**16


def to_letter_codes(text: str) -> np.ndarray:
    """Return lowercase code points, with non-letters set to 0 and a padding 0 at each end."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    return code_points * _letter_lookup_table().take(code_points)


def split_passages(text: str) -> Iterator[str]:
    """Split the full text into chunks of bounded length, breaking at a space where possible."""
    start = 0
    while len(text) - start > _PASSAGE_CHARS:
        end = (
            text.rfind(" ", start, start + _PASSAGE_CHARS) + 1 or start + _PASSAGE_CHARS
        )
        yield text[start:end]
        start = end
    yield text[start:]


@cache
def _letter_lookup_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))
