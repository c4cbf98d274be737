"""Vectorized pre-tokenization: split batches of texts into pieces that no token can cross.

The pieces are the matches of ``SPLIT_PATTERN``: contractions, words, numbers, punctuation and
whitespace. Whether a piece starts at a character depends only on the neighbouring characters, so
all boundaries are found with a few array comparisons instead of one regex match per piece.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from opstally.llm.texts import code_points

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
SPLIT_PATTERN = (
    "|".join(CONTRACTIONS) + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_LETTER, _NUMBER, _BLANK = 1, 2, 3
# Control characters that Arrow treats as whitespace but Unicode does not.
_SEPARATOR_CONTROLS = slice(0x1C, 0x20)


def _classify_code_points(codes: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, or 0 for punctuation and other characters."""
    lookup = np.zeros(codes.max(initial=0) + 1, np.uint8)
    lookup[codes] = True
    unique_codes = np.flatnonzero(lookup.view(bool))
    chars = pa.array(map(chr, unique_codes.tolist()), pa.string())
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _BLANK: pc.utf8_is_space,
    }
    lookup[unique_codes] = sum(
        kind * np.asarray(pred(chars)) for kind, pred in predicates.items()
    )
    lookup[_SEPARATOR_CONTROLS] = 0
    return lookup[codes]


def _piece_start_mask(texts: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the characters that start a piece in the concatenated texts."""
    codes = code_points("".join(texts))
    classes = _classify_code_points(codes)
    is_space = classes == _BLANK
    is_text_boundary = np.zeros(len(codes) + 1, bool)
    is_text_boundary[np.cumsum([0, *map(len, texts)])] = True

    # The last whitespace character before non-whitespace starts a new piece. If it is a literal
    # space, that piece also includes the following run.
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    is_start = is_text_boundary.copy()
    is_start[:-2] |= is_last_space
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & ~(
        is_last_space & (codes[:-1] == ord(" "))
    )

    apostrophes = np.flatnonzero(is_start[:-1] & (codes == ord("'")))
    for contraction in CONTRACTIONS if len(apostrophes) else ():
        positions = apostrophes
        for offset, char in enumerate(contraction[1:], 1):
            positions = positions[~is_text_boundary[positions + offset]]
            positions = positions[codes[positions + offset] == ord(char)]
        is_start[positions + 1], is_start[positions + len(contraction)] = False, True
    return is_start[:-1]


def split(text: str) -> list[str]:
    offsets = [*np.flatnonzero(_piece_start_mask([text])).tolist(), len(text)]
    return [text[start:end] for start, end in pairwise(offsets)]


def pretokenize(texts: Sequence[str]) -> pa.LargeListArray:
    """Split each text into a list of UTF-8 encoded pieces."""
    encoded = [text.encode() for text in texts]
    data = b"".join(encoded)
    is_start = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
    is_start[is_start.copy()] = _piece_start_mask(texts)
    byte_offsets = np.append(np.flatnonzero(is_start), len(data))
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)
    list_offsets = byte_offsets.searchsorted(np.cumsum([0, *map(len, encoded)]))
    return pa.LargeListArray.from_arrays(list_offsets, pieces)
