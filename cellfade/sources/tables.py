"""Versioned output tables with atomic commits.

Each write goes to a new version directory of plain Parquet files (``v000001``, ``v000002``, ...) and
becomes visible once its commit file exists. Readers therefore see a consistent snapshot, a job can
read the version it is overwriting, and uncommitted output from an interrupted job is never read.
"""

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from cellfade.errors import InputError
from cellfade.functions.sql import quote_identifiers
from cellfade.operators.skew import build_key_prefilter
from cellfade.sources.files import Location, join

# Above this many data and patch directories, the newest are compacted to bound read cost.
MAX_FOLDERS = 16

_COMMIT_FILE = "_COMMIT.json"
_VERSION_PATTERN = "v[0-9]*"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """A committed table snapshot, with its data directories (``folders``) and writer metadata (``notes``).

    ``patches`` lists additional directories, oldest first, whose rows supersede earlier ones with the same ``keys``.
    """

    folders: Sequence[str]
    schema: dict[str, Any]
    partition_by: Sequence[str]
    notes: dict[str, Any]
    keys: Sequence[str] = ()
    patches: Sequence[str] = ()

    @property
    def used(self) -> list[str]:
        """All directories in this snapshot, in write order. The last contains the commit file."""
        return [*self.folders, *self.patches]


class Table:
    """A versioned, single-writer Parquet table. Files are never deleted; see ``unused_folders``."""

    def __init__(self, spark: SparkSession, folder: str, *names: str):
        self.spark = spark
        self.path = join(folder, *names)

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if nothing has been committed."""
        for folder in reversed(self._folders()):
            commit_file = Location(self.spark, join(self.path, folder, _COMMIT_FILE))
            if commit_file.is_file():
                return Commit(**json.loads(commit_file.read_text()))
        return None

    def note(self, name: str, default: Any = None) -> Any:
        """Return the latest commit's metadata value for ``name``, or ``default`` if there is none."""
        commit = self.latest()
        return commit.notes.get(name, default) if commit else default

    def read(
        self, near: DataFrame | None = None, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Read the latest committed snapshot.

        If ``near`` is given, prefilter to rows whose ``keys`` occur in it; false positives are possible. The filter
        runs before patches are applied, so shuffle size scales with ``near`` rather than with the table.
        """
        return self._load(
            self._finished(),
            (lambda df: df) if near is None else build_key_prefilter(near, keys),
        )

    def write(
        self, df: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Overwrite the table and return the newly committed snapshot."""
        commit = Commit(
            [self.store(df, partition_by)], df.schema.jsonValue(), partition_by, notes
        )
        self.publish(commit)
        return self._load(commit)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append rows to an existing table, adding any new columns to its schema."""
        commit = self._finished()
        if commit.patches:
            raise ValueError(f"{self.path} must be compacted before rows are appended")
        fields = {
            field["name"]: field
            for field in [*commit.schema["fields"], *df.schema.jsonValue()["fields"]]
        }
        schema = commit.schema | {"fields": list(fields.values())}
        folders = [*commit.folders, self.store(df, commit.partition_by)]
        commit = replace(commit, folders=folders, schema=schema, notes=notes)
        self.publish(commit)
        if len(folders) > MAX_FOLDERS:
            start = self._first_to_merge(commit)
            merged_folder = self.store(
                self._load(replace(commit, folders=folders[start:])),
                commit.partition_by,
            )
            self.publish(replace(commit, folders=[*folders[:start], merged_folder]))

    def patch(
        self,
        df: DataFrame,
        keys: Sequence[str],
        cleared: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Upsert ``df`` by ``keys`` and delete keys found only in ``cleared``, without rewriting other keys."""
        commit = self._finished()
        patch_df = df.withColumn("_is_row", F.lit(True))
        if cleared is not None:
            patch_df = patch_df.unionByName(cleared, allowMissingColumns=True)
        commit = replace(
            commit,
            notes=notes,
            keys=keys,
            patches=[*commit.patches, self.store(patch_df)],
        )
        self.publish(commit)
        if len(commit.used) <= MAX_FOLDERS:
            return
        start = self._first_to_merge(commit) - len(commit.folders)
        if start < 0:
            self.compact()
        else:
            patches = self._patch_rows(commit.patches[start:])
            merged_folder = self.store(_drop_superseded_rows(patches, patches, keys))
            self.publish(
                replace(commit, patches=[*commit.patches[:start], merged_folder])
            )

    def store(
        self, df: DataFrame, partition_by: Sequence[str] = (), folder: str | None = None
    ) -> str:
        """Stage rows in a directory from ``next_folders`` and return its name. They are visible once published."""
        folder = folder or self.next_folders(1)[0]
        df.write.options(**_plain_encoding_options(df.schema)).partitionBy(
            *partition_by
        ).parquet(join(self.path, folder))
        return folder

    def next_folders(self, count: int) -> list[str]:
        """Return the next version directory names. They can be written concurrently but must be published in order."""
        last_version = max(map(_parse_version, self._folders()), default=0)
        return [f"v{last_version + offset:06d}" for offset in range(1, count + 1)]

    def publish(self, commit: Commit) -> None:
        """Write the commit file, making the staged directories visible to readers."""
        folder = join(self.path, commit.used[-1])
        Location(self.spark, join(folder, _COMMIT_FILE)).create_text(
            json.dumps(asdict(commit))
        )
        log.info("wrote %s", folder)

    def compact(self) -> None:
        """Rewrite the table into a single directory that any Parquet reader can read directly."""
        commit = self._finished()
        self.write(self._load(commit), commit.partition_by, **commit.notes)

    def ensure(self, made_from: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Reuse the table if its committed ``fingerprint`` matches ``made_from``; otherwise rebuild it."""
        if self.note("made_from") == made_from:
            log.info("%s is up to date", self.path)
            return self.read()
        return self.write(build(), made_from=made_from)

    def is_versioned(self) -> bool:
        """Return whether any version directory exists, committed or not."""
        return bool(self._folders())

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories, which can be deleted once their readers have finished."""
        referenced = self._finished().used
        folders = self._folders()
        return [
            join(self.path, folder)
            for folder in folders[: folders.index(referenced[-1])]
            if folder not in referenced
        ]

    def _finished(self) -> Commit:
        commit = self.latest()
        if commit is None:
            raise InputError(f"there is no finished table at {self.path}")
        return commit

    def _folders(self) -> list[str]:
        names = Location(self.spark, self.path).children(_VERSION_PATTERN)
        return sorted(
            (name for name in names if name[1:].isdigit()), key=_parse_version
        )

    def _first_to_merge(self, commit: Commit) -> int:
        """Return the index of the first directory to compact. The two newest are always included.

        Compaction starts at the oldest directory that is no larger than all newer ones combined, so a row
        is rewritten only a logarithmic number of times and small batches never rewrite a large table.
        """
        sizes = [
            Location(self.spark, join(self.path, folder)).size()
            for folder in commit.used
        ]
        return next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )

    def _load(
        self,
        commit: Commit,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        # ignoreInvalidPartitionPaths allows partition discovery across multiple root directories.
        reader = self.spark.read.schema(StructType.fromJson(commit.schema)).option(
            "ignoreInvalidPartitionPaths", True
        )
        base_df = prefilter(
            reader.parquet(*(join(self.path, folder) for folder in commit.folders))
        )
        if not commit.patches:
            return base_df
        patches = prefilter(self._patch_rows(commit.patches))
        return _drop_superseded_rows(
            _union(base_df, patches.filter("_is_row")), patches, commit.keys
        ).drop("_is_row")

    def _patch_rows(self, folders: Sequence[str]) -> DataFrame:
        """Union the patches, reading each with its own schema, which may be wider than the table's."""
        patches = (
            self.spark.read.parquet(join(self.path, folder)) for folder in folders
        )
        return reduce(
            _union,
            (
                patch_df.withColumn("_patch_no", F.lit(i))
                for i, patch_df in enumerate(patches)
            ),
        )


_union = partial(DataFrame.unionByName, allowMissingColumns=True)


def _drop_superseded_rows(
    df: DataFrame, patches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key appears in a later patch. Relies on Spark's skew join for hot keys, with no upfront count."""
    key_aliases = [f"_later_{i}" for i in range(len(keys))]
    patch_keys_df = (
        patches.select(*quote_identifiers(keys), "_patch_no")
        .distinct()
        .toDF(*key_aliases, "_later_no")
    )
    keys_match = " AND ".join(
        f"{key} <=> {alias}" for key, alias in zip(quote_identifiers(keys), key_aliases)
    )
    is_superseded = F.expr(f"{keys_match} AND _later_no > coalesce(_patch_no, -1)")
    return df.join(patch_keys_df, is_superseded, "left_anti").drop("_patch_no")


def _plain_encoding_options(schema: StructType) -> dict[str, bool]:
    """Return writer options that disable dictionary encoding for double arrays, where it is slow and saves no space."""
    array_fields = (field for field in schema if isinstance(field.dataType, ArrayType))
    names = (
        field.name
        for field in array_fields
        if field.dataType.elementType == DoubleType()
    )
    return {f"parquet.enable.dictionary#{name}.list.element": False for name in names}


def _parse_version(folder: str) -> int:
    return int(folder[1:])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as a ``Table`` if it is versioned, otherwise as a plain Parquet file or directory."""
    table = Table(spark, path)
    return table.read() if table.is_versioned() else read_files(spark, [table.path])


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read plain Parquet with schema merging. By default Spark infers the schema from one arbitrary file."""
    try:
        return spark.read.option("mergeSchema", True).parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise InputError(f"there are no Parquet files at {paths[0]}") from error
        raise
    except Py4JJavaError as error:
        if "CANNOT_MERGE" in str(error):
            raise InputError(
                f"the files at {paths[0]} hold a column with different types"
            ) from error
        raise


def fingerprint(spark: SparkSession, inputs: Sequence[str], *settings: object) -> str:
    """Hash the current state of the input files together with the settings that a result depends on."""
    parts = [_signature(spark, path) for path in inputs] + [
        repr(setting) for setting in settings
    ]
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()


def _signature(spark: SparkSession, path: str) -> str:
    """Return the path's signature. A ``Table`` uses its commit file, so uncommitted and unused data is ignored."""
    commit = Table(spark, path).latest()
    return Location(
        spark, join(path, commit.used[-1], _COMMIT_FILE) if commit else join(path)
    ).signature()
