"""Naive pandas/NumPy reference implementations that process one vehicle or histogram at a time."""

from functools import cache
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd

from cellfade.schema import BIN_COLUMNS, FAMILIES, READOUT_ID, TARGET, VEHICLE

BINS = list(BIN_COLUMNS)
HEALTH_AND_BINS = [TARGET, *BINS]


def group_by_vehicle(pdf: pd.DataFrame):
    return [
        (None if pd.isna(vehicle) else vehicle, rows)
        for vehicle, rows in pdf.groupby(VEHICLE, dropna=False)
    ]


def tau_b(x: np.ndarray, y: np.ndarray) -> float:
    is_complete = ~np.isnan(x + y)
    dx, dy = (
        np.sign(values[is_complete, None] - values[is_complete]) for values in (x, y)
    )
    untied_product = np.abs(dx).sum() * np.abs(dy).sum()
    return (dx * dy).sum() / np.sqrt(untied_product) if untied_product else np.nan


def wide_spearman(values: np.ndarray) -> np.ndarray:
    """Compute Spearman from pairwise row comparisons, batching columns by null pattern; pandas takes minutes."""
    masks, mask_ids = np.unique(~np.isnan(values.T), axis=0, return_inverse=True)
    r = np.empty((len(mask_ids), len(mask_ids)))
    for a, b in combinations_with_replacement(range(len(masks)), 2):
        rows = values[masks[a] & masks[b]]
        x, y = (
            np.sign(cols[:, None] - cols).sum(axis=1)
            for cols in (rows[:, mask_ids == a], rows[:, mask_ids == b])
        )
        scale = np.sqrt(np.outer((x**2).sum(axis=0), (y**2).sum(axis=0)))
        block_index = np.ix_(mask_ids == a, mask_ids == b)
        r[block_index] = r.T[block_index] = x.T @ y / np.where(scale > 0, scale, np.nan)
    return r


def matrix(rows: pd.DataFrame, method: str) -> np.ndarray:
    if method == "spearman" and rows.shape[1] > 2 * len(BINS):
        return wide_spearman(rows.to_numpy(float))
    if method == "kendall":
        return np.array(
            [
                [tau_b(x, y) for y in rows.to_numpy(float).T]
                for x in rows.to_numpy(float).T
            ]
        )
    return _pandas_matrix(rows.to_numpy(float).tobytes(), rows.shape, method).copy()


@cache
def _pandas_matrix(content: bytes, shape: tuple[int, int], method: str) -> np.ndarray:
    """Compute a correlation matrix with pandas. Cached because many tests use the same vehicles."""
    return pd.DataFrame(np.frombuffer(content).reshape(shape)).corr(method).to_numpy()


def correlation(x, y, method: str = "pearson") -> float:
    return matrix(
        pd.DataFrame({"x": np.asarray(x, float), "y": np.asarray(y, float)}), method
    )[0, 1]


def vehicle_matrices(pdf: pd.DataFrame, variables, method: str) -> np.ndarray:
    matrices = [
        matrix(rows[list(variables)], method) for _, rows in group_by_vehicle(pdf)
    ]
    return np.array(matrices).reshape(len(matrices), len(variables), len(variables))


def mean_and_count(matrices: np.ndarray):
    counts = (~np.isnan(matrices)).sum(axis=0)
    return np.nansum(matrices, axis=0) / np.where(counts > 0, counts, np.nan), counts


def cells(variables, *matrices) -> list[tuple]:
    return [
        (a, b, *(m[i, j] for m in matrices))
        for i, a in enumerate(variables)
        for j, b in enumerate(variables)
    ]


def drop_empty_variables(rows: list[tuple]) -> list[tuple]:
    non_empty_variables = {a for a, b, r, *_ in rows if a != b and not np.isnan(r)}
    return [
        row
        for row in rows
        if row[0] in non_empty_variables and row[1] in non_empty_variables
    ]


def mean_cells(pdf: pd.DataFrame, variables, method: str) -> list[tuple]:
    return cells(variables, *mean_and_count(vehicle_matrices(pdf, variables, method)))


def fleet_cells(pdf: pd.DataFrame, variables=None) -> list[tuple]:
    variables = variables or list(pdf.select_dtypes("float").columns)
    return drop_empty_variables(mean_cells(pdf, variables, "spearman"))


def to_square_matrix(rows: list[tuple]) -> pd.DataFrame:
    """Reshape long-format cells into a square matrix, with the rounding applied before feature grouping."""
    names = list(dict.fromkeys(row[0] for row in rows))
    return pd.DataFrame(
        np.array([row[2] for row in rows]).reshape(len(names), len(names)), names, names
    ).round(9)


def health_correlations(pdf: pd.DataFrame) -> pd.DataFrame:
    """Return each bin column's Spearman correlation with state of health, one row per vehicle."""
    return pd.DataFrame(
        vehicle_matrices(pdf, HEALTH_AND_BINS, "spearman")[:, 0, 1:], columns=BINS
    )


def is_relevant(r):
    return np.abs(np.round(r, 9)) >= 0.8


def groups(
    field: pd.DataFrame, lab: pd.DataFrame, corr_lim=0.8, colin_lim=0.9
) -> dict[str, list[str]]:
    if TARGET not in lab.columns:
        return {}
    ungrouped = [
        col
        for col in lab.columns
        if col != TARGET and all(col in m.index and col in m for m in (field, lab))
    ]
    relevant = [col for col in ungrouped if abs(lab.at[col, TARGET]) >= corr_lim]
    seed_groups = {}
    for seed in sorted(relevant, key=lambda col: lab.at[col, TARGET]):
        if seed in ungrouped:
            seed_groups[seed] = sorted(
                col
                for col in ungrouped
                if col == seed or abs(field.at[seed, col]) > colin_lim
            )
            ungrouped = [col for col in ungrouped if col not in seed_groups[seed]]
    return seed_groups


def supplied_matrices(folder, suffix: str = ""):
    return [
        folder.table(f"{source}_corr{suffix}").set_index("col_names")
        for source in ("field", "lab")
    ]


@cache
def supplied_groups(folder, suffix: str = "") -> dict[str, list[str]]:
    return groups(*supplied_matrices(folder, suffix))


def normalise_sign(direction: np.ndarray) -> np.ndarray:
    max_abs_index = np.flatnonzero(np.abs(direction) >= np.abs(direction).max() - 1e-9)[
        0
    ]
    return direction * np.sign(direction[max_abs_index])


def fit_pls_model(rows: pd.DataFrame, members: list[str]):
    """Return the fit status and, if it is 'fitted', the members' means, standard deviations and weights."""
    x = rows[members].to_numpy()
    y = rows[TARGET].to_numpy()
    if len(rows) < 2:
        return "too_few_rows", None
    if np.isnan(x).any() or np.isnan(y).any():
        return "missing_values", None
    if np.ptp(y) == 0:
        return "constant_target", None
    weights = np.array(
        [np.corrcoef(column, y)[0, 1] if np.ptp(column) else 0 for column in x.T]
    )
    if np.abs(weights).max() <= 1e-9:
        return "no_signal", None
    stddevs = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0, ddof=1), 0)
    return "fitted", (
        x.mean(axis=0),
        stddevs,
        normalise_sign(weights / np.linalg.norm(weights)),
    )


def apply_pls(model, x: np.ndarray):
    means, stddevs, weights = model
    return (x - means) / np.where(stddevs > 0, stddevs, 1) @ weights


def pls_score(rows: pd.DataFrame, seed: str, members: list[str]) -> np.ndarray:
    status, model = fit_pls_model(rows, members)
    if model:
        return apply_pls(model, rows[members].to_numpy())
    return np.zeros(len(rows)) if status == "constant_target" else rows[seed].to_numpy()


def first_principal_component(x: np.ndarray) -> np.ndarray:
    return normalise_sign(np.linalg.svd(x - x.mean(axis=0), full_matrices=False)[2][0])


def pca_score(rows: pd.DataFrame, seed: str, members: list[str]) -> np.ndarray:
    x_train = rows[members].dropna().to_numpy()
    if not len(x_train):
        return np.full(len(rows), np.nan)
    return (
        (rows[members].to_numpy() - x_train.mean(axis=0))
        * first_principal_component(x_train)
    ).sum(axis=1)


def build_feature_table(
    pdf: pd.DataFrame, seed_groups: dict[str, list[str]], method: str = "pls"
) -> pd.DataFrame:
    score_fn = {"pls": pls_score, "pca": pca_score}[method]
    base_pdf = pdf[[READOUT_ID, VEHICLE, TARGET]]
    vehicle_groups = group_by_vehicle(pdf)
    scores = {}
    for seed, members in seed_groups.items():
        column = scores[f"{method}_n{len(members)}_{seed}"] = pd.Series(
            np.nan, pdf.index
        )
        for _, rows in vehicle_groups:
            column[rows.index] = score_fn(rows, seed, members)
    return base_pdf.join(pd.DataFrame(scores)).dropna(subset=READOUT_ID)


def to_long_format(table: pd.DataFrame) -> pd.DataFrame:
    id_columns = [
        column for column in table.columns if not column.startswith(("pls_n", "pca_n"))
    ]
    return table.melt(id_columns, var_name="feature", value_name="score")


def parse_stored_array(array, family):
    """Cast a stored array to doubles with NaN for missing values. Return None if it is null or the wrong length."""
    if array is None or len(array) != len(family.parameters):
        return None
    values = np.asarray(array, dtype=float)
    return np.where(np.isfinite(values), values, np.nan)


def unpack_shapes(shapes: pd.DataFrame) -> pd.DataFrame:
    parts = [shapes[[READOUT_ID, VEHICLE, TARGET]]]
    for family in FAMILIES:
        arrays = [parse_stored_array(array, family) for array in shapes[family.name]]
        rows = [
            np.full(len(family.parameters), np.nan) if array is None else array
            for array in arrays
        ]
        parts.append(pd.DataFrame(rows, shapes.index, family.parameters, dtype=float))
    return pd.concat(parts, axis=1)


def get_latest_changes(change_feed: pd.DataFrame) -> pd.DataFrame:
    return (
        change_feed.dropna(subset=READOUT_ID)
        .sort_values("update_id")
        .drop_duplicates(READOUT_ID, keep="last")
    )


def apply_upserts(readouts: pd.DataFrame, change_feed: pd.DataFrame) -> pd.DataFrame:
    latest_changes = get_latest_changes(change_feed)
    unchanged_rows = readouts[~readouts[READOUT_ID].isin(latest_changes[READOUT_ID])]
    return pd.concat(
        [unchanged_rows, latest_changes[latest_changes.change_type != "delete"]],
        ignore_index=True,
    )


def expected_upsert_rows(folder) -> pd.DataFrame:
    rows = apply_upserts(folder.table("readouts"), folder.table("readout_updates"))
    rows = rows.assign(soc_seconds=rows[BINS[:10]].sum(axis=1, min_count=1))
    return rows[
        [READOUT_ID, VEHICLE, "readout_time", TARGET, "soc_seconds", "update_id"]
    ]


def add_vehicle_labels(pdf: pd.DataFrame, folder) -> pd.DataFrame:
    vehicles = folder.table("vehicles").set_index(VEHICLE)
    lookups = {
        name: vehicles[name].dropna().to_dict()
        for name in ("pack_type", "climate_zone")
    }
    return pdf.assign(
        **{
            name: [lookup.get(v, "unknown") for v in pdf[VEHICLE]]
            for name, lookup in lookups.items()
        }
    )


def extract_histograms(
    pdf: pd.DataFrame, families=FAMILIES, keep=(READOUT_ID, VEHICLE)
):
    """Return a (row labels, family, bin values) tuple for each row and histogram family."""
    labels = list(pdf[list(keep)].itertuples(index=False))
    return [
        (row, family, y)
        for family in families
        for row, y in zip(labels, pdf[list(family.columns)].to_numpy())
    ]


def status(y: np.ndarray) -> str:
    return "unusable" if not (y >= 0).all() else "usable" if y.any() else "empty"


def peak_bins(y: np.ndarray, grid) -> list[int]:
    x, padded = grid.padded_centres, [0, *y, 0]
    slopes = [
        round((padded[k + 1] - padded[k]) / (x[k + 1] - x[k]) / max(y) * 10000)
        for k in range(len(y) + 1)
    ]
    return [k for k in grid.bins if slopes[k - 1] > slopes[k]]


def initial_peak_params(y: np.ndarray, grid) -> np.ndarray:
    return np.array(
        [(y[k - 1], grid.centres[k - 1], 1, 0.5) for k in peak_bins(y, grid)]
    )


def evaluate_pseudo_voigt(peaks: np.ndarray, x) -> np.ndarray:
    amp, mean, sigma, alpha = np.reshape(peaks, (-1, 4)).T[..., None]
    gauss = (
        (1 - alpha)
        * amp
        / (1.772 * sigma)
        * np.exp(-((x - mean) ** 2) / (2.773 * sigma**2))
    )
    return (gauss + alpha * amp / 3.141 * sigma / ((x - mean) ** 2 + sigma**2)).sum(
        axis=0
    )


def compute_fit_errors(peaks: np.ndarray, y: np.ndarray, grid) -> tuple[float, float]:
    residuals = evaluate_pseudo_voigt(peaks, np.array(grid.centres)) - y
    return np.round(np.mean(residuals**2), 2), np.round(
        np.mean(np.abs(residuals[y > 0] / y[y > 0])), 2
    )


def interpolate_histogram(y: np.ndarray, grid) -> tuple[np.ndarray, np.ndarray]:
    steps = np.r_[
        np.linspace(0, 0.001, 10),
        np.linspace(0.101, 19.899, 10),
        np.linspace(19.999, 20, 10)[:8],
    ]
    return tuple(
        np.concatenate([a + (b - a) * steps / 20 for a, b in zip(knots, knots[1:])])
        for knots in (grid.padded_centres, [0, *y, 0])
    )


def is_quantile(
    estimate: float, values: pd.Series, probability: float, slack: float
) -> bool:
    if values.empty:
        return np.isnan(estimate)
    cdf_lower = (values < estimate).mean()
    cdf_upper = (values <= estimate).mean()
    return (
        values == estimate
    ).any() and cdf_lower - slack <= probability <= cdf_upper + slack


def compute_fade_forecasts(readouts: pd.DataFrame, soh_threshold: float) -> list[tuple]:
    forecasts = []
    for vehicle, rows in (
        readouts[readouts[TARGET].between(0, 100)]
        .dropna(subset="readout_time")
        .groupby(VEHICLE)
    ):
        years = (rows.readout_time - rows.readout_time.max()) / pd.Timedelta(
            days=365.25
        )
        slope, intercept = (
            np.polyfit(years, rows[TARGET], 1)
            if years.nunique() > 1
            else (np.nan, np.nan)
        )
        years_remaining = (
            (intercept - soh_threshold) / -slope if -slope > 0.001 else None
        )
        forecasts.append(
            (
                vehicle,
                len(rows),
                rows.readout_time.max(),
                -slope,
                intercept,
                years_remaining,
            )
        )
    return forecasts
