"""Build feature tables with one score column per group, using linear models fitted per vehicle.

Rows are partitioned by vehicle, and one task fits and scores all of a vehicle's groups, which takes
one shuffle and no join. Skewed vehicles with more rows than ``group_row_limit`` are instead fitted by
merging partial moments, and their rows are scored without being moved to a single partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellfade.errors import require_numeric
from cellfade.functions.sql import double_array, quote_identifiers, texts
from cellfade.operators.batches import (
    Batches,
    keyed_schema,
    nan_to_null,
    run_bounds,
    slice_batches,
    to_lists,
    to_matrix,
    align_batches_to_keys,
    with_columns,
)
from cellfade.operators.moments import Moments, keyed_moments
from cellfade.operators.skew import HeavyKeys, repartition_and_sort
from cellfade.operators.variables import Variables, numeric_columns
from cellfade.schema import READOUT_ID, TARGET, VEHICLE

# Tolerance for treating entries of a direction vector as equal in magnitude.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Score:
    """A score column, defined as the sum of factor * (value - centre) over ``columns``.

    ``fit`` computes each vehicle's centres and factors from the stacked column moments. Columns with
    a NaN factor are ignored; a missing value in any other column makes the row's score null.
    """

    name: str
    columns: tuple[str, ...]
    fit: Callable[[Moments], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _Scorer:
    """Executor-side fitting and scoring of rows with ``labels`` columns and a ``values`` array (target first).

    ``positions`` maps each score to its column indices in ``values``. A score's moments, and later
    its model (centres followed by factors), are stored in a column named after the score.
    """

    scores: Sequence[Score]
    positions: dict[str, list[int]]
    keys: Sequence[str]
    labels: Sequence[str]
    target: str

    def fit_and_apply(self, sorted_batches: Batches) -> Batches:
        for batch in align_batches_to_keys(slice_batches(sorted_batches), self.keys):
            values, bounds = to_matrix(batch["values"]), run_bounds(batch, self.keys)
            moments = {
                name: Moments.of_runs(values.take(indices, 1), bounds)
                for name, indices in self.positions.items()
            }
            models = {
                name: model.repeat(np.diff(bounds), axis=0)
                for name, model in self._models(moments).items()
            }
            yield self._scored(batch, values, models)

    def fit(self, moment_batches: Batches) -> Batches:
        for batch in moment_batches:
            models = self._models(
                {name: Moments.from_arrow(batch[name]) for name in self.positions}
            )
            yield with_columns(
                batch,
                self.keys,
                {name: to_lists(model) for name, model in models.items()},
            )

    def apply(self, batches_with_models: Batches) -> Batches:
        for batch in slice_batches(batches_with_models):
            models = {name: to_matrix(batch[name]) for name in self.positions}
            yield self._scored(batch, to_matrix(batch["values"]), models)

    def _models(self, moments: dict[str, Moments]) -> dict[str, np.ndarray]:
        return {
            score.name: np.hstack(score.fit(moments[score.name]))
            for score in self.scores
        }

    def _scored(
        self, batch: pa.RecordBatch, values: np.ndarray, models: dict[str, np.ndarray]
    ) -> pa.RecordBatch:
        results = {self.target: nan_to_null(values[:, 0])}
        for name, indices in self.positions.items():
            centres, factors = np.hsplit(models[name], 2)
            terms = factors * (values.take(indices, 1) - centres)
            results[name] = nan_to_null(
                np.where(np.isnan(factors), 0, terms).sum(axis=1)
            )
        return with_columns(batch, self.labels, results)


def vehicle_scores(
    df: DataFrame,
    scores: Sequence[Score],
    target: str = TARGET,
    keys: Sequence[str] = (VEHICLE,),
) -> DataFrame:
    """Build a feature table with the readout id, vehicle, target and scores, using null for missing values.

    Rows with a null id are used for fitting but excluded from the output.
    """
    columns = list(
        dict.fromkeys(
            [target, *(column for score in scores for column in score.columns)]
        )
    )
    require_numeric(df, columns, "the readout table")
    variables = Variables.of(df, columns)
    heavy_keys = HeavyKeys.find(df, keys)
    label_columns = list(
        dict.fromkeys([*(key for key in keys if key != VEHICLE), READOUT_ID, *keys])
    )
    positions = {score.name: variables.positions(score.columns) for score in scores}
    scorer = _Scorer(scores, positions, keys, label_columns, target)

    schema = keyed_schema(
        df,
        label_columns,
        ", ".join(f"{name} double" for name in quote_identifiers([target, *positions])),
    )
    regular_df, skewed_df = heavy_keys.split(variables.pack(df, label_columns))
    features = repartition_and_sort(regular_df, keys).mapInArrow(
        scorer.fit_and_apply, schema
    )
    if skewed_df is not None:
        if scores:
            model_schema = ", ".join(
                f"{name} array<double>" for name in quote_identifiers(positions)
            )
            models = keyed_moments(
                skewed_df, positions, heavy_keys, scorer.fit, model_schema
            )
            skewed_df = heavy_keys.join_heavy(skewed_df, models, "left")
        features = features.union(skewed_df.mapInArrow(scorer.apply, schema))
    return features.filter(f"{READOUT_ID} IS NOT NULL")


def normalise_signs(directions: np.ndarray) -> np.ndarray:
    """Flip each unit vector's sign so that its largest-magnitude entry is positive, breaking ties by lowest index."""
    magnitudes = np.abs(directions)
    max_indices = (
        magnitudes >= magnitudes.max(-1, keepdims=True) - _TIE_TOLERANCE
    ).argmax(-1)
    return np.where(
        np.take_along_axis(directions, max_indices[..., None], -1) < 0,
        0 - directions,
        directions,
    )


def score_columns(features: DataFrame, target: str = TARGET) -> list[str]:
    """Return the names of a feature table's score columns."""
    return numeric_columns(features, exclude=[target])


def unpivot_scores(features: DataFrame, target: str = TARGET) -> DataFrame:
    """Unpivot the score columns into ``feature`` and ``score``, with one row per readout and group."""
    score_names = score_columns(features, target)
    label_columns = quote_identifiers(
        column for column in features.columns if column not in score_names
    )
    exploded = features.selectExpr(
        *label_columns,
        f"posexplode({double_array(quote_identifiers(score_names))}) AS (group_no, score)",
    )
    return exploded.selectExpr(
        *label_columns, f"{texts(score_names)}[group_no] AS feature", "score"
    )
