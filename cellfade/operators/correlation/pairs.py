"""Variable pairs and the series needed for pairwise deletion of missing values.

Within a task, values have shape (variable, row), with leading axes for stacked vehicles, and NaN marks
a missing value. Each pair uses only the rows where both variables are present.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Number of elements above which a task's intermediate arrays are split into chunks.
WORK_SIZE = 1 << 20

# A full matrix product is faster than per-pair indexing up to this many matrix entries per pair.
_ENTRIES_PER_PAIR = 16


@dataclass(frozen=True)
class Pairs:
    """Indices of the left and right variable of each pair."""

    left: np.ndarray
    right: np.ndarray

    @classmethod
    def upper(cls, width: int) -> "Pairs":
        """Return the pairs in the upper triangle, including the diagonal, in row-major order."""
        return cls(*np.triu_indices(width))

    def __len__(self) -> int:
        return len(self.left)

    def __getitem__(self, index: slice | np.ndarray) -> "Pairs":
        return Pairs(self.left[index], self.right[index])

    def parts(self, size: int) -> Iterator["Pairs"]:
        """Iterate over the pairs in order, in chunks of at most ``size``."""
        size = max(size, 1)
        return (self[start : start + size] for start in range(0, len(self), size))


@dataclass(frozen=True)
class Sides:
    """The deduplicated series needed by a list of pairs. ``pairs`` indexes the two series of each pair.

    A side is a variable filtered to the rows where its partner (the pair's other variable) is present.
    Partners with the same missingness pattern share a side, so it is ranked only once.
    """

    variable: np.ndarray
    partner_pattern: np.ndarray
    pairs: Pairs

    @classmethod
    def of(cls, pairs: Pairs, pattern: np.ndarray) -> "Sides":
        """Build the sides of ``pairs`` from each variable's missingness pattern index."""
        n_patterns = pattern.max() + 1
        left = pairs.left * n_patterns + pattern[pairs.right]
        right = pairs.right * n_patterns + pattern[pairs.left]
        needed = np.zeros(len(pattern) * n_patterns, dtype=bool)
        needed[left] = needed[right] = True
        side_index = needed.cumsum() - 1
        return cls(
            *np.divmod(np.flatnonzero(needed), n_patterns),
            Pairs(side_index[left], side_index[right])
        )

    def __len__(self) -> int:
        return len(self.variable)


def chunk_pairs(
    pairs: Pairs, pattern: np.ndarray, max_sides: int
) -> Iterator[tuple[np.ndarray, Sides]]:
    """Split the pairs into chunks of at most ``max_sides`` sides, yielding each chunk's pair indices and sides."""
    patterns = np.sort([pattern[pairs.left], pattern[pairs.right]], axis=0)
    pending = [np.lexsort(patterns)]
    while pending:
        pair_indices = pending.pop()
        sides = Sides.of(pairs[pair_indices], pattern)
        if len(sides) <= max(max_sides, 2):
            yield pair_indices, sides
        else:
            pending += np.array_split(pair_indices, 2)


def missing_patterns(missing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each variable's missingness pattern index and one representative variable per pattern."""
    first_by_mask: dict[bytes, int] = {}
    first_indices = [
        first_by_mask.setdefault(mask.tobytes(), k) for k, mask in enumerate(missing)
    ]
    representatives, pattern = np.unique(first_indices, return_inverse=True)
    return pattern, representatives


def pair_products(series: np.ndarray, pairs: Pairs) -> np.ndarray:
    """Return the inner product of the two series in each pair."""
    n_series = series.shape[-2]
    if n_series * n_series <= _ENTRIES_PER_PAIR * len(pairs):
        return (series @ series.mT)[..., pairs.left, pairs.right]
    products = [
        np.vecdot(series[..., chunk.left, :], series[..., chunk.right, :])
        for chunk in pairs.parts(WORK_SIZE * n_series // (16 * series.size))
    ]
    return np.concatenate(products, axis=-1)


def pair_counts(values: np.ndarray, pairs: Pairs) -> np.ndarray:
    """Count the rows where both variables of each pair are present."""
    return pair_products(np.isfinite(values).astype(float), pairs).astype(np.int64)


def pair_sums(
    centred: np.ndarray, pairs: Pairs
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sum of products (xy) and sums of squares (xx, yy) for each pair of centred series."""
    sum_squares = np.vecdot(centred, centred)
    xx = sum_squares[..., pairs.left]
    yy = sum_squares[..., pairs.right]
    return (
        np.where(pairs.left == pairs.right, xx, pair_products(centred, pairs)),
        xx,
        yy,
    )
