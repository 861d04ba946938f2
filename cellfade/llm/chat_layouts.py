"""Normalise JSON records in various chat and instruction layouts to canonical turns, using schema fingerprinting.

A record's fingerprint is a hash of its nested field paths. The matching declarative ``Layout`` is cached by
fingerprint. Supporting another dataset only requires a layout definition, with no new parsing code.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cellfade.llm.columns import literal_col, expand_struct
from cellfade.llm.words import make_text_udf

_RESULT_SCHEMA = "schema_fingerprint string, layout string, turns array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role. Its text is the non-empty values at ``paths``, joined by blank lines."""

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    @property
    def required(self) -> set[str]:
        """The field paths a record must contain."""
        return set() if self.optional else {self.paths[0]}

    def read(self, record: dict) -> list[tuple[str, str]]:
        """Extract the turn, or return an empty list if it is optional and has no text."""
        text = "\n\n".join(
            filter(None, (_text_at(record, path) for path in self.paths))
        )
        return [(self.role, text)] if text or not self.optional else []


@dataclass(frozen=True)
class Messages:
    """One turn per object at ``path`` (the record itself if empty), read from the ``role`` and ``text`` fields."""

    path: str
    role: str
    text: str
    aliases: tuple[tuple[str, str], ...] = ()

    @property
    def required(self) -> set[str]:
        """The field paths a record must contain."""
        return {f"{self.path}.{name}".lstrip(".") for name in (self.role, self.text)}

    def read(self, record: dict) -> list[tuple[str, str]]:
        """Extract the turns, mapping role aliases to their canonical names."""
        turns = [
            (_text_at(msg, self.role), _text_at(msg, self.text))
            for msg in _values_at(record, self.path)
        ]
        return [(dict(self.aliases).get(role, role), text) for role, text in turns]


@dataclass(frozen=True)
class Layout:
    """An ordered mapping of record fields to turns. In paths, ``.`` selects a field and ``[]`` expands a list."""

    name: str
    parts: tuple[Turn | Messages, ...]

    @property
    def required(self) -> set[str]:
        """The field paths a record must contain."""
        return set().union(*(part.required for part in self.parts))


_SYSTEM_TURN = Turn("system", ("system",), optional=True)
_ROLE_ALIASES = (
    ("human", "user"),
    ("gpt", "assistant"),
    ("bot", "assistant"),
    ("model", "assistant"),
)

LAYOUTS = (
    Layout("messages", (_SYSTEM_TURN, Messages("messages[]", "role", "content"))),
    Layout(
        "conversations",
        (_SYSTEM_TURN, Messages("conversations[]", "from", "value", _ROLE_ALIASES)),
    ),
    Layout(
        "contents",
        (_SYSTEM_TURN, Messages("contents[]", "role", "parts", _ROLE_ALIASES)),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
    ),
    Layout(
        "context",
        (
            _SYSTEM_TURN,
            Turn("user", ("instruction", "context")),
            Turn("assistant", ("response",)),
        ),
    ),
    Layout(
        "completion",
        (_SYSTEM_TURN, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
    ),
    Layout(
        "response",
        (_SYSTEM_TURN, Turn("user", ("prompt",)), Turn("assistant", ("response",))),
    ),
    Layout(
        "question",
        (_SYSTEM_TURN, Turn("user", ("question",)), Turn("assistant", ("answer",))),
    ),
    Layout("turn", (Messages("", "role", "text"),)),
)


def normalize_turns(
    records: DataFrame, *, record: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add each record's ``schema_fingerprint``, matching ``layout`` name and ``turns`` as (role, text) structs.

    ``record`` names a JSON string or struct column. The first layout whose required paths are present is used,
    regardless of extra fields or field order. A null role or text is treated as empty, and multi-part text is
    concatenated. If no layout matches, ``layout`` and ``turns`` are null; count those rows by fingerprint to find
    missing layouts. Nulls and anything other than a JSON object also get a null fingerprint.

    Rows are processed independently, and empty input produces empty output. Other columns are preserved unless an
    output column has the same name.
    """
    result_type = to_arrow_type(StructType.fromDDL(_RESULT_SCHEMA))

    def convert_batch(batch: pa.Array) -> pa.Array:
        layout_cache: dict[str, Layout | None] = {}
        return pa.array(
            [
                _convert_record(raw_json, layouts, layout_cache)
                for raw_json in batch.to_pylist()
            ],
            result_type,
        )

    is_struct = isinstance(records.schema[record].dataType, StructType)
    json_col = (
        F.to_json(literal_col(record), {"ignoreNullFields": "false"})
        if is_struct
        else literal_col(record).cast("string")
    )
    return expand_struct(
        records,
        make_text_udf(convert_batch, _RESULT_SCHEMA)(F.make_valid_utf8(json_col)),
    )


def _convert_record(
    raw_json: str | None,
    layouts: Sequence[Layout],
    layout_cache: dict[str, Layout | None],
) -> tuple:
    try:
        record = json.loads(raw_json or "null")
        paths = set(_iter_field_paths(record, "")) if isinstance(record, dict) else None
    except (ValueError, RecursionError):
        paths = None
    if paths is None:
        return None, None, None
    fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)))
    if fingerprint not in layout_cache:
        layout_cache[fingerprint] = next(
            (layout for layout in layouts if layout.required <= paths), None
        )
    layout = layout_cache[fingerprint]
    if layout is None:
        return fingerprint, None, None
    return (
        fingerprint,
        layout.name,
        [turn for part in layout.parts for turn in part.read(record)],
    )


def _iter_field_paths(value: object, path: str) -> Iterator[str]:
    """Recursively yield the path of every field in a JSON value."""
    if isinstance(value, dict):
        for name, child in value.items():
            child_path = f"{path}.{name}" if path else name
            yield child_path
            yield from _iter_field_paths(child, child_path)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_field_paths(child, f"{path}[]")


def _values_at(record: object, path: str) -> list:
    values = [record]
    for segment in filter(None, path.split(".")):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return [value for value in values if value is not None]


def _text_at(record: object, path: str) -> str:
    """Return the text at a path. Unpaired surrogates, which JSON allows but UTF-8 cannot encode, become ``?``."""
    return _as_text(_values_at(record, path)).encode(errors="replace").decode()


def _as_text(value: object) -> str:
    if isinstance(value, list):
        return "".join(map(_as_text, value))
    if isinstance(value, dict):
        return _as_text(value.get("text"))
    return (
        value if isinstance(value, str) else "" if value is None else json.dumps(value)
    )
