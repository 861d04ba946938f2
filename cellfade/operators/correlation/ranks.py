"""In-memory ranking and sorting of the rows within a single task.

Centred ranks are stored doubled, as (count of smaller values) - (count of larger values). This keeps
them integers when ties get their average rank, and lets counts from disjoint sets of rows be added or subtracted.
"""

import numpy as np

from cellfade.operators.correlation.pairs import (
    WORK_SIZE,
    Pairs,
    missing_patterns,
    pair_sums,
    chunk_pairs,
)


class Ranking:
    """Ranks along the last axis: ``below`` counts smaller values and ``up_to`` counts smaller or equal values."""

    def __init__(self, values: np.ndarray):
        # Replace NaN with infinity: both sort last, but NumPy's fast sort does not support NaN.
        values = np.fmin(values, np.inf)
        self.n = values.shape[-1]
        self.order = np.argsort(values)
        series_offsets = np.arange(0, values.size, self.n).reshape(
            *values.shape[:-1], 1
        )
        flat_indices = self.order + series_offsets
        self.ordered = values.take(flat_indices)
        self.below, self.up_to = np.empty((2, *values.shape), dtype=np.int64)
        self.below.reshape(-1)[flat_indices] = _run_starts(self.ordered)
        self.up_to.reshape(-1)[flat_indices] = (
            self.n - _run_starts(self.ordered[..., ::-1])[..., ::-1]
        )

    def centred(self) -> np.ndarray:
        """Return centred ranks, assuming there are no missing values."""
        return (self.below + self.up_to - self.n).astype(float)

    def centred_among(
        self, variable_indices: np.ndarray, row_mask: np.ndarray
    ) -> np.ndarray:
        """Return each given variable's centred ranks within the rows selected by ``row_mask``, and 0 elsewhere."""
        series_indices = np.arange(len(row_mask))[:, None]
        prefix_counts = np.zeros((len(row_mask), self.n + 1), dtype=np.int32)
        np.cumsum(
            row_mask.take(self.order[variable_indices] + series_indices * self.n),
            axis=-1,
            out=prefix_counts[:, 1:],
        )
        below, up_to = (
            prefix_counts.take(count[variable_indices] + series_indices * (self.n + 1))
            for count in (self.below, self.up_to)
        )
        return np.where(row_mask, below + up_to - prefix_counts[:, -1:], 0.0)


def rank_sums(
    ranks: np.ndarray, incomplete_ranks: np.ndarray, pairs: Pairs
) -> np.ndarray:
    """Return these rows' partial sums xy, xx and yy for each pair, using pairwise-complete ranks.

    ``ranks`` holds each variable's centred ranks over the whole group, and ``incomplete_ranks`` holds
    those of all the group's rows with a missing value. A variable's pairwise ranks differ only by the
    rows where the other variable is missing, so their contribution is subtracted to avoid re-ranking.
    """
    if incomplete_ranks.size == 0:
        present = ~np.isnan(ranks[:, 0])
        return np.array(pair_sums(np.nan_to_num(ranks), pairs)) * (
            present[pairs.left] & present[pairs.right]
        )

    ranking = Ranking(ranks)
    base_ranks = np.nan_to_num(ranks)
    pattern_ids, representatives = missing_patterns(
        np.hstack([np.isnan(ranks), np.isnan(incomplete_ranks)])
    )
    missing_by_variable = [np.flatnonzero(np.isnan(series)) for series in ranks]
    missing_by_pattern = [
        np.flatnonzero(np.isnan(incomplete_ranks[representative]))
        for representative in representatives
    ]
    tie_spans = [
        _tied_span(*series_pair)
        for series_pair in zip(ranking.ordered, incomplete_ranks)
    ]

    sums = np.empty((3, len(pairs)))
    for pair_indices, chunk in chunk_pairs(
        pairs, pattern_ids, WORK_SIZE // (4 * ranking.n)
    ):
        centred = base_ranks[chunk.variable]
        for series, variable, partner_pattern in zip(
            centred, chunk.variable, chunk.partner_pattern
        ):
            excluded_spans = tie_spans[variable].take(
                missing_by_pattern[partner_pattern], axis=0
            )
            rank_deltas = np.bincount(excluded_spans.ravel(), minlength=ranking.n)
            rank_deltas[0] -= len(excluded_spans)
            series -= rank_deltas.cumsum().take(ranking.below[variable])
            series[missing_by_variable[variable]] = series[
                missing_by_variable[representatives[partner_pattern]]
            ] = 0
        sums[:, pair_indices] = pair_sums(centred, chunk.pairs)
    return sums


def _tied_span(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the [start, end) range of each value's ties in ``sorted_values``. NaN spans the whole array."""
    spans = np.column_stack(
        [np.searchsorted(sorted_values, values, side) for side in ("left", "right")]
    )
    spans[np.isnan(values)] = 0, len(sorted_values)
    return spans.astype(np.int32)


def kendall_counts(values: np.ndarray, pairs: Pairs) -> np.ndarray:
    """Count row pairs per variable pair: concordant minus discordant, untied on the left and untied on the right.

    After sorting by both variables, discordant row pairs are inversions of the second variable, which
    a merge sort counts without enumerating them (Knight, 1966).
    """
    n = values.shape[-1]
    ranks = Ranking(values).below
    present = ~np.isnan(values)
    rank_bits = n.bit_length()
    chunk_counts = []
    for chunk in pairs.parts(WORK_SIZE * values.shape[-2] // (8 * values.size)):
        complete_mask = present[..., chunk.left, :] & present[..., chunk.right, :]
        packed_ranks = (
            ranks[..., chunk.left, :] << rank_bits | ranks[..., chunk.right, :]
        )
        # Incomplete rows get the sentinel rank n on both sides, so they sort last and add no inversions.
        sorted_packed = np.sort(
            np.where(complete_mask, packed_ranks, n << rank_bits | n)
        )
        discordant, sorted_right = _sort_counting_inversions(
            sorted_packed & ((1 << rank_bits) - 1)
        )
        n_complete = complete_mask.sum(-1)
        untied_left, untied_right, untied_either = (
            _run_starts(sorted_ranks).sum(-1) - n_complete * (n - n_complete)
            for sorted_ranks in (
                sorted_packed >> rank_bits,
                sorted_right,
                sorted_packed,
            )
        )
        untied_both = untied_left + untied_right - untied_either
        chunk_counts.append(
            np.stack([untied_both - 2 * discordant, untied_left, untied_right])
        )
    return np.concatenate(chunk_counts, axis=-1).astype(float)


def _sort_counting_inversions(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    *batch_shape, n = ranks.shape
    merged = np.full((*batch_shape, 1 << (n - 1).bit_length()), 2 * n, dtype=np.int32)
    merged[..., :n] = 2 * ranks
    inversions = np.zeros(batch_shape, dtype=np.int64)
    indices = np.arange(merged.shape[-1])
    for level in range((n - 1).bit_length()):
        # The lowest bit flags the second half of each run. Merging moves each flagged value left
        # by the number of greater values in the first half.
        second_half = (indices >> level & 1).astype(np.int32)
        merged |= second_half
        merged.reshape(-1, 2 << level).sort()
        inversions += second_half @ indices - (merged & 1) @ indices
        merged &= ~1
    return inversions, merged[..., :n]


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each sorted value."""
    starts = np.zeros(sorted_values.shape, dtype=np.int32)
    starts[..., 1:] = (sorted_values[..., 1:] != sorted_values[..., :-1]) * np.arange(
        1, sorted_values.shape[-1], dtype=np.int32
    )
    return np.maximum.accumulate(starts, axis=-1)
