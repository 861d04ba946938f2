"""Declared schemas for the input tables, and readers that validate files against them."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cellfade.errors import InputError
from cellfade.schema import (
    BIN_COLUMNS,
    FAMILIES,
    READOUT_ID,
    ROW_LABEL,
    TARGET,
    VEHICLE,
)
from cellfade.sources.files import join
from cellfade.sources.tables import Table, read_table

STRING = StringType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True)
class Source:
    """An input table with required columns, and optional columns that are type-checked when present.

    Undeclared columns pass through unchanged. Any numeric type is accepted for a double, and timestamps
    without a time zone are interpreted as UTC.
    """

    name: str
    required: dict[str, DataType]
    optional: dict[str, DataType]

    def path_in(self, data_dir: str) -> str:
        """Return the table's default path under ``data_dir``."""
        return join(data_dir, f"{self.name}.parquet")

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path under ``data_dir``."""
        return self.read(spark, self.path_in(data_dir))

    def read(
        self, spark: SparkSession, path: str, needs: Iterable[str] = ()
    ) -> DataFrame:
        """Read and validate the table. ``needs`` lists extra required columns, numeric unless declared otherwise."""
        df = read_table(spark, path)
        schema = self.declared_schema(df.schema, path, needs)
        if not Table(spark, path).is_versioned():
            df = spark.read.schema(schema).parquet(join(path))
        return self.in_utc(df)

    def declared_schema(
        self, file_schema: StructType, path: str, needs: Iterable[str] = ()
    ) -> StructType:
        """Validate the merged file schema and return the read schema.

        The result includes every column in the files, declared or not. Declared columns keep their type
        from the files, which must be compatible with the declared type.
        """
        self.check(file_schema, path, needs)
        return StructType(
            [StructField(field.name, field.dataType) for field in file_schema]
        )

    def in_utc(self, df: DataFrame) -> DataFrame:
        """Interpret declared timestamp columns without a time zone as UTC."""
        ntz_columns = [
            f.name
            for f in df.schema
            if f.name in self.optional and isinstance(f.dataType, TimestampNTZType)
        ]
        return (
            df.withColumns({name: _as_utc(name) for name in ntz_columns})
            if ntz_columns
            else df
        )

    def check(self, schema: StructType, path: str, needs: Iterable[str] = ()) -> None:
        """Validate ``schema``, raising an ``InputError`` that lists all missing columns and type mismatches."""
        actual_types = {field.name: field.dataType for field in schema}
        required = {
            name: self.optional.get(name, DOUBLE) for name in needs
        } | self.required
        errors = [f"{name} is absent" for name in required if name not in actual_types]
        errors += [
            f"{name} is {actual_types[name].simpleString()}, not {declared.simpleString()}"
            for name, declared in (self.optional | required).items()
            if name in actual_types
            and not _is_compatible_type(actual_types[name], declared)
        ]
        if errors:
            raise InputError(
                f"{path} cannot be read as {self.name}: {'; '.join(errors)}"
            )


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    if isinstance(declared, ArrayType):
        return isinstance(actual, ArrayType) and _is_compatible_type(
            actual.elementType, declared.elementType
        )
    compatible_types = {
        DoubleType: NumericType,
        LongType: IntegralType,
        TimestampType: (TimestampType, TimestampNTZType),
    }
    return isinstance(actual, compatible_types.get(type(declared), type(declared)))


def _as_utc(name: str) -> Column:
    return F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01'"), name)
    )


_KEY_TYPES = {READOUT_ID: STRING, VEHICLE: STRING}
_BIN_TYPES = dict.fromkeys(BIN_COLUMNS, DOUBLE)
_SNAPSHOT_TYPES = {"readout_time": TIMESTAMP, TARGET: DOUBLE}

READOUTS = Source(
    "readouts",
    _KEY_TYPES,
    {"received_at": TIMESTAMP}
    | _SNAPSHOT_TYPES
    | _BIN_TYPES
    | {"service_note": STRING},
)
READOUT_UPDATES = Source(
    "readout_updates",
    {"update_id": LongType(), "change_type": STRING} | _KEY_TYPES,
    READOUTS.optional,
)
LAB_READOUTS = Source(
    "lab_readouts",
    _KEY_TYPES,
    {"test_protocol": STRING}
    | _SNAPSHOT_TYPES
    | _BIN_TYPES
    | {"innenwiderstand_mohm": DOUBLE},
)
SHAPE_READOUTS = Source(
    "shape_readouts",
    _KEY_TYPES | {family.name: ArrayType(DOUBLE) for family in FAMILIES},
    _SNAPSHOT_TYPES,
)
MASK_READOUTS = Source("mask_readouts", {VEHICLE: STRING}, {})
VEHICLES = Source(
    "vehicles",
    {VEHICLE: STRING, "pack_type": STRING, "climate_zone": STRING},
    {"in_service_since": DateType()},
)
FIELD_MATRIX = Source("field_corr", {ROW_LABEL: STRING}, {})
LAB_MATRIX = Source("lab_corr", {ROW_LABEL: STRING}, {})
FIELD_SHAPE_MATRIX = Source("field_corr_pvfit", {ROW_LABEL: STRING}, {})
LAB_SHAPE_MATRIX = Source("lab_corr_pvfit", {ROW_LABEL: STRING}, {})
