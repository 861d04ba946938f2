"""Helpers for reading Parquet test datasets into pandas and writing corrupted or empty copies of them."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from cellfade.schema import BIN_COLUMNS, FAMILIES, READOUT_ID, TARGET, VEHICLE

FACT_TABLES = (
    "readouts",
    "readout_updates",
    "lab_readouts",
    "shape_readouts",
    "mask_readouts",
)
REFERENCE_TABLES = (
    "vehicles",
    "field_corr",
    "lab_corr",
    "field_corr_pvfit",
    "lab_corr_pvfit",
)


@dataclass(frozen=True)
class Folder:
    root: Path

    def __str__(self) -> str:
        return str(self.root)

    def path(self, name: str) -> str:
        return str(self.root / f"{name}.parquet")

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(self.path(name))

    def table(self, name: str) -> pd.DataFrame:
        """Read a table into pandas, replacing null and infinite floats with NaN."""
        df = self.arrow(name).to_pandas()
        float_columns = df.select_dtypes("float").columns
        return df.assign(
            **df[float_columns].where(np.isfinite(df[float_columns]))
        ).copy()


def write_corrupted_copy(source: Folder, target: Path) -> Folder:
    """Copy a dataset with synthetic faults: null, malformed and skewed keys, invalid numbers and duplicate rows."""
    rng = np.random.default_rng(7)
    for name in REFERENCE_TABLES:
        pq.write_table(source.arrow(name), target / f"{name}.parquet")
    hot_key = source.table("readouts")[READOUT_ID].dropna().iloc[0]
    for name in FACT_TABLES:
        table = source.arrow(name)
        rows = table.to_pylist()
        if name == "readout_updates":
            rows = list({row["update_id"]: row for row in rows}.values())
        for row in rows:
            _corrupt_row(row, rng, hot_key)
        rows += [rows[k] for k in rng.integers(len(rows), size=len(rows) // 20)] + [
            rows[5]
        ] * 40
        if name == "readouts":
            rows += _edge_case_vehicles(rows[0])
        rows = [rows[k] for k in rng.permutation(len(rows))]
        (target / f"{name}.parquet").mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(part_table, target / f"{name}.parquet" / f"{part}.parquet")
    return Folder(target)


def write_empty_copy(source: Folder, target: Path) -> Folder:
    """Copy a dataset with empty fact tables and unchanged reference tables."""
    for name in (*FACT_TABLES, *REFERENCE_TABLES):
        table = source.arrow(name)
        pq.write_table(
            table.slice(0, 0) if name in FACT_TABLES else table,
            target / f"{name}.parquet",
        )
    return Folder(target)


def _corrupt_row(row: dict, rng: np.random.Generator, hot_key: str) -> None:
    def choose_random(choices):
        return choices[rng.integers(len(choices))]

    invalid_numbers = [None, float("nan"), float("inf"), float("-inf"), -1.0]
    replacements = {
        READOUT_ID: [None, "", hot_key, hot_key],
        VEHICLE: [None, None, "", "it's `odd`", "wägen-🔋"],
        "readout_time": [
            None,
            pd.Timestamp("2022-07-31 23:30", tz="UTC"),
            pd.Timestamp("1969-12-28 12:00", tz="UTC"),
        ],
        TARGET: [*invalid_numbers, 0.0, 100.0],
    }
    for column, choices in replacements.items():
        if column in row and rng.random() < (0.01 if column == TARGET else 0.06):
            row[column] = choose_random(choices)
    float_columns = [
        column
        for column, value in row.items()
        if isinstance(value, float) and column != TARGET
    ]
    if float_columns and rng.random() < 0.15:
        row[choose_random(float_columns)] = choose_random(invalid_numbers)
    array_columns = [family.name for family in FAMILIES if row.get(family.name)]
    if array_columns and rng.random() < 0.3:
        array = row[choose_random(array_columns)]
        array[rng.integers(len(array))] = choose_random([*invalid_numbers, 0.0])


def _edge_case_vehicles(template: dict) -> list[dict]:
    """Build readouts for vehicles with uncorrelated, constant, zero or null counters, or constant health."""
    histories = {
        "uncorrelated": [(99.0, 1.0), (98.0, 5.0), (97.0, 1.0)],
        "frozen": [(99.0 - k, 0.1) for k in range(30)],
        "stuck": [(90.1, 10.0 * k) for k in range(30)],
        "unused": [(100.0, 0.0)],
        "blank": [(None, None)] * 30,
    }
    return [
        template
        | {READOUT_ID: f"{vehicle_id}-{k}", VEHICLE: vehicle_id, TARGET: health}
        | dict.fromkeys(BIN_COLUMNS, counter)
        for vehicle_id, history in histories.items()
        for k, (health, counter) in enumerate(history)
    ]
