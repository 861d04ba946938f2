"""Vectorized correlation kernels for batches of vehicles that fit in a single task."""

from collections.abc import Sequence

import numpy as np

from cellfade.operators.correlation.pairs import (
    WORK_SIZE,
    Pairs,
    Sides,
    missing_patterns,
    pair_sums,
)
from cellfade.operators.correlation.ranks import Ranking, kendall_counts, rank_sums
from cellfade.operators.moments import Moments, centre

METHODS = ("pearson", "spearman", "kendall")

# If centring shrinks a sum of squares below this fraction, cancellation has cost too much precision.
_CANCELLATION_TOLERANCE = 1e-4


def correlate(method: str, stack: np.ndarray, pairs: Pairs) -> np.ndarray:
    """Return the correlation of each pair for each stacked vehicle, or NaN where it is undefined."""
    if method == "kendall":
        return _correlation_from_sums(*kendall_counts(stack, pairs))
    r = np.empty((len(stack), len(pairs)))
    has_missing = _has_gaps(stack).any(axis=1)
    if not has_missing.all():
        r[~has_missing] = _correlation_from_sums(
            *pair_sums(_centre(method, stack[~has_missing]), pairs)
        )
    for vehicle in np.flatnonzero(has_missing):
        r[vehicle] = _correlate_with_missing(method, stack[vehicle], pairs)
    return r


class MatrixTotals:
    """Accumulator for the sums and counts of non-NaN correlations across vehicles.

    Variables without missing values need no per-vehicle matrix: once each vehicle's series are scaled to
    unit norm and concatenated, one matrix product sums the correlations of all vehicles. Pairs whose
    indices are in ``masked`` apply to only some vehicles, so they are accumulated per vehicle instead.
    """

    def __init__(self, method: str, width: int, masked: Sequence[int] = ()):
        self._method = method
        self._sums = np.zeros((width, width))
        self._counts = np.zeros((width, width))
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._masked = Pairs.upper(width)[np.array(masked, dtype=int)]
        self._masked_totals = np.zeros((2, len(masked)))

    def add(self, stack: np.ndarray) -> None:
        """Add the correlations of stacked vehicles to the totals."""
        if self._method == "kendall":
            for chunk in Pairs.upper(stack.shape[1]).parts(WORK_SIZE // len(stack)):
                self._add_pairs(chunk, correlate(self._method, stack, chunk))
            return
        varies = np.fmin.reduce(stack, axis=-1) < np.fmax.reduce(stack, axis=-1)
        has_missing = _has_gaps(stack)
        self._add_whole(stack, varies & ~has_missing)
        for vehicle in np.flatnonzero((varies & has_missing).any(axis=1)):
            self._add_patchy(
                stack[vehicle], np.flatnonzero(varies[vehicle]), has_missing[vehicle]
            )

    def add_masked(self, stack: np.ndarray, valid: np.ndarray) -> None:
        """Add the masked pairs' correlations for each stacked vehicle where ``valid`` is true."""
        r = np.where(valid, correlate(self._method, stack, self._masked), np.nan)
        self._masked_totals += np.nansum(r, axis=0), (~np.isnan(r)).sum(axis=0)

    def upper(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sums and counts in ``Pairs.upper`` order."""
        self._multiply()
        masked = (self._masked.left, self._masked.right)
        cells = np.triu_indices(len(self._sums))
        self._sums[masked], self._counts[masked] = self._masked_totals
        return self._sums[cells], self._counts[cells].astype(np.int64)

    def _add_whole(self, stack: np.ndarray, selected: np.ndarray) -> None:
        """Add all pairs of the selected series, which must be non-constant and have no missing values."""
        centred = _centre(self._method, stack[selected])
        norms = np.sqrt(np.vecdot(centred, centred))
        scaled = np.zeros(stack.mT.shape)
        defined = np.zeros(selected.shape)
        scaled.mT[selected], defined[selected] = (
            centred / np.where(norms > 0, norms, np.inf)[:, None],
            norms > 0,
        )
        self._waiting.append((scaled.reshape(-1, len(self._sums)), defined))
        if sum(series.size for series, _ in self._waiting) > WORK_SIZE // 4:
            self._multiply()

    def _multiply(self) -> None:
        for total, chunks in zip((self._sums, self._counts), zip(*self._waiting)):
            concatenated = np.concatenate(chunks)
            total += concatenated.T @ concatenated
        self._waiting = []

    def _add_patchy(
        self, values: np.ndarray, varying: np.ndarray, has_missing: np.ndarray
    ) -> None:
        """Add one vehicle's pairs of non-constant variables where at least one has missing values."""
        pairs = Pairs(
            *np.nonzero(np.triu(has_missing[varying, None] | has_missing[varying]))
        )
        r = _correlate_with_missing(self._method, values[varying], pairs)
        self._add_pairs(Pairs(varying[pairs.left], varying[pairs.right]), r[None])

    def _add_pairs(self, pairs: Pairs, r: np.ndarray) -> None:
        cells = pairs.left * len(self._sums) + pairs.right
        defined = ~np.isnan(r)
        self._sums.ravel()[cells] += np.where(defined, r, 0).sum(axis=0)
        self._counts.ravel()[cells] += defined.sum(axis=0)


def pair_moments(values: np.ndarray, pairs: Pairs) -> Moments:
    """Compute each pair's moments over the rows where both variables are present.

    Four matrix products cover all pairs at once. Pairs with a near-constant variable lose precision,
    so they are recomputed on their own rows, which gives a constant variable exactly zero variance.
    """
    present = ~np.isnan(values)
    variable_means, deviations = centre(values, present)
    mask = present.astype(float)
    side = np.column_stack([pairs.left, pairs.right])
    partner = side[:, ::-1]

    n = (mask @ mask.T)[pairs.left, pairs.right].astype(np.int64)
    shift = (deviations @ mask.T)[side, partner] / np.maximum(n, 1)[:, None]
    sum_squares = (deviations**2 @ mask.T)[side, partner]
    scatter = (deviations @ deviations.T)[side[:, :, None], side[:, None, :]]
    scatter[:, [0, 1], [0, 1]] = sum_squares
    scatter -= n[:, None, None] * shift[:, :, None] * shift[:, None, :]
    moments = Moments(n, values.shape[1] - n, variable_means[side] + shift, scatter)

    unstable = (
        scatter[:, [0, 1], [0, 1]] <= _CANCELLATION_TOLERANCE * sum_squares
    ) & deviations.any(axis=1)[side]
    unstable_pairs = np.flatnonzero(unstable.any(axis=1) & (n > 0))
    for chunk in np.array_split(
        unstable_pairs, len(unstable_pairs) * values.shape[1] // WORK_SIZE + 1
    ):
        exact = Moments.of(values[side[chunk]])
        moments.mean[chunk], moments.scatter[chunk] = exact.mean, exact.scatter
    return moments


def _has_gaps(stack: np.ndarray) -> np.ndarray:
    """Return whether each variable of each vehicle is missing in some, but not all, rows."""
    missing = np.isnan(stack)
    return (missing != missing[..., :1]).any(axis=-1)


def _centre(method: str, stack: np.ndarray) -> np.ndarray:
    """Return centred values or ranks of complete variables. An entirely missing variable gives zeros."""
    return (
        centre(stack, ~np.isnan(stack))[1]
        if method == "pearson"
        else Ranking(stack).centred()
    )


def _correlate_with_missing(
    method: str, values: np.ndarray, pairs: Pairs
) -> np.ndarray:
    if method == "pearson":
        scatter = pair_moments(values, pairs).scatter
        xx, yy = scatter[:, 0, 0], scatter[:, 1, 1]
        return _correlation_from_sums(
            np.where(pairs.left == pairs.right, xx, scatter[:, 0, 1]), xx, yy
        )

    ranking = Ranking(values)
    present = ~np.isnan(values)
    pattern, representatives = missing_patterns(~present)
    sides = Sides.of(pairs, pattern)
    if len(sides) * ranking.n <= WORK_SIZE:
        both_present = (
            present[sides.variable] & present[representatives[sides.partner_pattern]]
        )
        return _correlation_from_sums(
            *pair_sums(ranking.centred_among(sides.variable, both_present), sides.pairs)
        )
    ranks = np.where(
        present, ranking.centred_among(np.arange(len(values)), present), np.nan
    )
    incomplete_rows = ~present[present.any(axis=1)].all(axis=0)
    return _correlation_from_sums(*rank_sums(ranks, ranks[:, incomplete_rows], pairs))


def _correlation_from_sums(
    xy: np.ndarray, xx: np.ndarray, yy: np.ndarray
) -> np.ndarray:
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.clip(xy / np.sqrt(xx * yy), -1, 1)
