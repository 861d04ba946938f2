"""Streaming source for incoming Parquet files, validated against a declared schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from cellfade.errors import InputError
from cellfade.schema import TARGET
from cellfade.sources.files import Location, join
from cellfade.sources.inputs import DOUBLE, Source
from cellfade.sources.tables import read_files


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a stream.

    If ``poll_seconds`` is set, the stream keeps polling for new files. Otherwise it stops after
    processing the available files.
    """

    files_per_batch: int = 1_000
    poll_seconds: int | None = None


DEFAULT_STREAM_OPTIONS = Pace()


class FileStreamSource:
    """A single file or a directory of incoming files, exposed as the streaming DataFrame ``rows``.

    The schema combines the declared columns with any extra columns in the files present at startup. The default
    target column is not added for files that use a different target name. See ``Source.read`` for ``needs``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        path: str,
        needs: Sequence[str],
        options: Pace,
    ):
        self.pace = options
        self._spark = spark
        self._source = source
        self._path = join(path)
        self._needs = needs
        self._checked = self._files()
        fields, declared_types = (
            {},
            dict.fromkeys(needs, DOUBLE) | source.required | source.optional,
        )
        if self._checked:
            file_schema = source.declared_schema(
                read_files(spark, [self._path]).schema, path, needs
            )
            fields = {field.name: field for field in file_schema}
        if self._checked or not set(needs) <= set(source.optional):
            del declared_types[TARGET]
        missing_fields = [
            StructField(name, dtype)
            for name, dtype in declared_types.items()
            if name not in fields
        ]
        self._schema = StructType([*fields.values(), *missing_fields])
        reader = spark.readStream.schema(self._schema).option(
            "maxFilesPerTrigger", options.files_per_batch
        )
        # By default Spark skips files more than a week older than the newest one.
        self.rows = source.in_utc(
            reader.option("maxFileAge", "36500d").parquet(self._pattern())
        )

    def check_new_files(self) -> None:
        """Raise an ``InputError`` if files added since the last check fail validation or have unknown columns.

        Columns that are not in the stream's schema would otherwise be silently dropped.
        """
        new_files = self._files() - self._checked
        if not new_files:
            return
        file_schema = read_files(self._spark, sorted(new_files)).schema
        self._source.check(file_schema, self._path, self._needs)
        unknown_columns = [
            name for name in file_schema.names if name not in self._schema.names
        ]
        if unknown_columns:
            raise InputError(
                f"new files at {self._path} have {', '.join(unknown_columns)}; restart the stream to take them in"
            )
        self._checked |= new_files

    def _files(self) -> set[str]:
        placeholder_schema = StructType(
            [StructField(name, dtype) for name, dtype in self._source.required.items()]
        )
        try:
            return set(
                self._spark.read.schema(placeholder_schema)
                .parquet(self._path)
                .inputFiles()
            )
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise InputError(
                    f"there is no file or folder at {self._path}"
                ) from error
            raise

    def _pattern(self) -> str:
        """Return the source path, as a glob for a single file, since file streams require a directory or glob."""
        parent, separator, name = self._path.rpartition("/")
        return (
            f"{parent}{separator}{{{name}}}"
            if Location(self._spark, self._path).is_file()
            else self._path
        )
