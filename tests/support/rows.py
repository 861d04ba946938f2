"""Builders for small test DataFrames."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cellfade import CorrelationMatrix
from cellfade.operators.batches import create_local_df
from cellfade.schema import BIN_COLUMNS, READOUT_ID, TARGET, VEHICLE

NAN, INF = float("nan"), float("inf")


def make_fleet(
    spark: SparkSession, columns: list[str], rows_by_vehicle: dict
) -> DataFrame:
    """Build readouts from a list of value tuples per vehicle. Each readout ID is the vehicle ID plus the row index."""
    rows = [
        (f"{key}{i}", key, *values)
        for key, records in rows_by_vehicle.items()
        for i, values in enumerate(records)
    ]
    columns_ddl = ", ".join(f"`{name}` double" for name in columns)
    return create_local_df(
        spark, rows, f"{READOUT_ID} string, {VEHICLE} string, {columns_ddl}"
    )


def make_histogram_readouts(spark: SparkSession, family, histograms: dict) -> DataFrame:
    """Build one readout per named histogram of the family, with all other bins set to zero."""
    rows_by_vehicle = {
        name: [
            [
                99.0,
                *(
                    dict.fromkeys(BIN_COLUMNS, 0.0) | dict(zip(family.columns, bins))
                ).values(),
            ]
        ]
        for name, bins in histograms.items()
    }
    return make_fleet(spark, [TARGET, *BIN_COLUMNS], rows_by_vehicle)


def matrix(
    spark: SparkSession, variables: list[str], correlations: dict
) -> CorrelationMatrix:
    """Build a symmetric matrix from pairwise correlations, defaulting to 1 on the diagonal and 0 elsewhere."""
    correlations = correlations | {(b, a): r for (a, b), r in correlations.items()}
    rows = [
        (a, *(correlations.get((a, b), float(a == b)) for b in variables))
        for a in variables
    ]
    columns_ddl = ", ".join(f"`{name}` double" for name in variables)
    return CorrelationMatrix.from_square(
        create_local_df(spark, rows, f"col_names string, {columns_ddl}")
    )


def make_sparse_fleet(row_counts: dict, seed: int = 0) -> pd.DataFrame:
    """Generate synthetic readouts with ties, random nulls, and mostly-zero, constant and all-null columns."""
    rng = np.random.default_rng(seed)
    n = sum(row_counts.values())
    age = rng.random(n)
    pdf = pd.DataFrame(
        {
            TARGET: np.round(100 - 20 * age + rng.normal(size=n)),
            "smooth": 1e9 + 1e3 * age + rng.normal(size=n),
            "coarse": np.floor(4 * age + rng.random(n)),
            "rare": (rng.random(n) < 0.1) * rng.random(n),
            "constant": 0.1,
            "absent": np.nan,
        }
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.08).assign(whole=np.sin(9 * age))
    vehicle_ids = np.array(list(row_counts), dtype=object).repeat(
        list(row_counts.values())
    )
    return pdf.assign(
        **{READOUT_ID: np.arange(n).astype(str), VEHICLE: vehicle_ids}
    ).sample(frac=1, random_state=seed)


def to_spark(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
