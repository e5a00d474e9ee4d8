"""Vectorized byte-level BPE pre-tokenization of Arrow columns, equivalent to `SPLIT_PATTERN`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import tiktoken

from textlens.llm.common.arrays import run_start_mask
from textlens.llm.common.texts import to_binary_array, bytes_and_offsets

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, SPACE = range(4)
N_CODE_POINTS = 0x110000


def _code_points(data: bytes) -> np.ndarray:
    return np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)


def character_classes() -> np.ndarray:
    """Return the class of every code point, using tiktoken to match its Unicode version."""
    scalars = (
        np.r_[:0xD800, 0xE000:N_CODE_POINTS].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    classes = np.full(N_CODE_POINTS, OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[_code_points(bytes(matcher.encode_ordinary(scalars)))] = char_class
    return classes


def split_pretokens(
    texts: pa.Array, classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens in order and the pre-token count per text. Texts must be UTF-8."""
    data, byte_offsets = bytes_and_offsets(texts)
    byte_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    characters = _code_points(data.tobytes())
    char_classes = classes[characters]
    is_text_boundary = np.zeros(len(characters) + 1, bool)
    is_text_boundary[np.searchsorted(byte_starts, byte_offsets)] = True
    is_token_start = np.append(run_start_mask(char_classes), True) | is_text_boundary

    # Split off the last whitespace character before a word; a plain space attaches to the word.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_token_start[last_spaces] = True
    is_token_start[last_spaces[characters[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((characters == ord("'")) & is_token_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[characters[matches + i] == ord(letter)]
        is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    offsets = byte_starts[is_token_start]
    return to_binary_array(data, offsets), np.diff(
        np.searchsorted(offsets, byte_offsets)
    )
