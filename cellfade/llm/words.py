"""The words of many texts at once, as positions in one byte buffer, for use inside a task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# For each byte, whether it belongs to a word: all but ASCII white space, or ASCII letters, digits and all non-ASCII.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

_SLICE_BYTES = 1 << 18
_SLICE_ROWS = 1024
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """Map 64-bit values one to one, so that every bit of a result depends on every bit of the value and the seed."""
    mixed = values + np.atleast_1d(seed).astype(np.uint64) * _GOLDEN
    mixed = (mixed ^ mixed >> 30) * _MIX_1
    mixed = (mixed ^ mixed >> 27) * _MIX_2
    return mixed ^ mixed >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of each range, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Cut values into lists at the given bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of whole texts whose working arrays stay in cache. A very long text is a run of its own."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = np.searchsorted(offsets, offsets[start] + _SLICE_BYTES, "right") - 1
        end = int(np.clip(fitting, start + 1, start + _SLICE_ROWS))
        yield slice(start, end)
        start = end


def make_text_udf(
    work: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """A column function that hands ``work`` small Arrow slices of a text column and of any further columns."""

    def over_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                work(*(column[rows] for column in columns))
                for rows in iter_text_slices(columns[0])
            ]
        )

    return F.arrow_udf(over_slices, result_type)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``offsets[t]`` and word ``bounds[t]``."""

    data: bytes
    offsets: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes = NON_SPACE, lower: bool = False
    ) -> "Words":
        """Split texts at the bytes that are not ``word_bytes``. ``lower`` folds A-Z. Null has no words."""
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join(raw) + b" " * 8
        data = data.lower() if lower else data
        offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in raw], np.int64)
        )
        inside = np.frombuffer(data.translate(word_bytes), bool)
        starts, ends = (
            np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, offsets, inside, starts, ends, np.searchsorted(starts, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def to_arrow(self) -> pa.Array:
        """All words as binary values."""
        content = np.frombuffer(self.data, np.uint8)[self.inside]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.ends - self.starts)),
            pa.py_buffer(content),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Up to eight bytes from each start, as one number."""
        octets = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.read(self.starts, lengths), lengths)
        long = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long] - 1) // 8
        word = np.repeat(long, n_chunks)
        place = 8 * concat_ranges(1, n_chunks)
        np.add.at(
            hashes,
            word,
            mix64(self.read(self.starts[word] + place, lengths[word] - place), -place),
        )
        return hashes

    def window_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and a 64-bit hash of every run of ``size`` words that lies inside one text."""
        firsts = concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))
        of_word = self.hashes()
        rolled = np.zeros(max(len(of_word) - size + 1, 0), np.uint64)
        for place in range(size):
            rolled *= _GOLDEN
            rolled += of_word[place : place + len(rolled)]
        return firsts, mix64(rolled[firsts])

    def phrases(self, firsts: np.ndarray, sizes: np.ndarray | int) -> Iterator[bytes]:
        """The words from each of ``firsts`` on, joined by single spaces."""
        content = np.frombuffer(self.data, np.uint8).copy()
        kept = self.inside.copy()
        content[self.ends], kept[self.ends] = ord(" "), True
        joined = content[kept].tobytes()
        at = lengths_to_offsets(self.ends - self.starts + 1)
        return (
            joined[start:end]
            for start, end in zip(at[firsts].data, (at[firsts + sizes] - 1).data)
        )

    def covered_runs(
        self, firsts: np.ndarray, sizes: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge windows that overlap or touch inside a text. Gives each run's first word and the word after it."""
        slots = len(self.starts) + 1
        depth = np.cumsum(
            np.bincount(firsts, minlength=slots)
            - np.bincount(firsts + sizes, minlength=slots)
        )
        covered = depth > 0
        after_covered = np.roll(depth > 0, 1)
        continues = covered & after_covered
        continues[self.bounds] = False
        return np.flatnonzero(covered & ~continues), np.flatnonzero(
            after_covered & ~continues
        )
