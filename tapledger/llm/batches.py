"""Array helpers for the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

# The first bytes of UTF-8 characters that cannot be white space.
_IS_WORD_START = np.arange(256) > 0x20
_IS_WORD_START[[0xC2, 0xE1, 0xE2, 0xE3]] = False

# Marks that are cut off a word when they follow an ASCII letter: all but those that special tokens are made of.
TRAILING_PUNCTUATION = "".join(sorted(set(string.punctuation) - set("<|>[]_/")))
_IS_TRAILING_PUNCTUATION = np.isin(np.arange(256), list(TRAILING_PUNCTUATION.encode()))
_IS_WORD_END = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.LargeStringArray]:
    """The texts in runs of about so many bytes, which bounds the working memory. No text is cut."""
    texts = texts.cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    cuts = np.flatnonzero(np.diff(ends // chunk_bytes)) + 1
    for start, stop in pairwise([0, *cuts, len(texts)]):
        yield texts[start:stop]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in all the runs that have these starts and lengths, run after run."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the whole numbers in each run; runs may be empty."""
    return np.diff(lengths_to_offsets(values)[bounds])


@dataclass(frozen=True)
class RaggedArray:
    """Lists of numbers laid end to end. List i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_arrow(cls, lists: pa.Array) -> RaggedArray:
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    @classmethod
    def of_rows(cls, matrix: np.ndarray) -> RaggedArray:
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def gathered(cls, parts: list[tuple[np.ndarray, RaggedArray]]) -> RaggedArray:
        """Lists in the order of their numbers, from parts that each give some of the numbers and their lists."""
        sizes = np.concatenate([part.sizes for _, part in parts])
        places = np.empty(len(sizes), np.intp)
        places[np.concatenate([numbers for numbers, _ in parts])] = np.arange(
            len(sizes)
        )
        return cls(
            np.concatenate([part.values for _, part in parts]),
            lengths_to_offsets(sizes),
        ).take(places)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """For each value, the list that it is in."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, numbers: np.ndarray) -> RaggedArray:
        content, bounds = get_text_buffers(self.as_binary().take(numbers))
        return RaggedArray(
            content.view(self.values.dtype), bounds // self.values.itemsize
        )

    def as_binary(self) -> pa.LargeBinaryArray:
        """Each list's bytes."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class EncodedPieces:
    """Texts as lists of pieces, each different piece held once. Text i has ``codes[bounds[i]:bounds[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, pieces: pa.Array, bounds: np.ndarray) -> EncodedPieces:
        encoded = pc.dictionary_encode(pieces)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @classmethod
    def of_lists(cls, lists: pa.Array) -> EncodedPieces:
        """From one list of pieces per text. Empty pieces are left out."""
        flat = pc.list_flatten(lists)
        is_filled = pc.binary_length(flat).to_numpy() > 0
        bounds = lengths_to_offsets(is_filled)[
            lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        ]
        return cls.of(flat.filter(is_filled), bounds)

    @property
    def owners(self) -> np.ndarray:
        """For each code, the text that it belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def get_text_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, without copying them, and the bounds of the texts in them."""
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def split_into_pieces(texts: pa.LargeStringArray) -> EncodedPieces:
    """Cut texts into words, each with the one space before it, and what lies between them. Nothing is left out."""
    content, edges = get_text_buffers(texts)
    is_cut = np.zeros(len(content) + 1, bool)
    is_cut[edges] = True

    blanks = np.flatnonzero((content[:-1] == ord(" ")) | (content[:-1] == ord("\n")))
    blanks = blanks[_IS_WORD_START[content[blanks + 1]] & ~is_cut[blanks + 1]]
    is_cut[blanks] = True
    is_cut[blanks[content[blanks] == ord("\n")] + 1] = True
    marks = np.flatnonzero(_IS_TRAILING_PUNCTUATION.take(content))
    is_cut[marks[_IS_WORD_END[content[marks - 1]]]] = True

    cuts = np.flatnonzero(is_cut)
    pieces = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(content)
    )
    return EncodedPieces.of(pieces, np.searchsorted(cuts, edges))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit numbers: the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
