"""Format canonical chat turns as training text with a loss mask, using a reversible template."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfade.llm.columns import literal_col, text_of


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``begin``, the role, a newline, the text, ``end`` and another newline.

    Markers and backslashes in a role or text are escaped as a backslash and a letter, so content cannot inject
    another turn. Markers must be enclosed in angle brackets, which prevents them from overlapping.
    """

    begin: str = "<turn>"
    end: str = "</turn>"

    def __post_init__(self):
        if self.begin == self.end or not all(
            re.fullmatch(r"<[^<>\\\n]+>", tag) for tag in (self.begin, self.end)
        ):
            raise ValueError(
                "the markers must differ, and each be one <...> without a backslash or line break"
            )

    @property
    def _escapes(self) -> list[tuple[str, str]]:
        return [("\\", "\\s"), (self.begin, "\\b"), (self.end, "\\e"), ("\n", "\\n")]

    def escape(self, text: Column, keep_lines: bool = True) -> Column:
        """Escape backslashes and turn markers, and also newlines if ``keep_lines`` is false."""
        for raw, escaped in self._escapes[: -1 if keep_lines else None]:
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore text that was encoded by ``escape``."""
        for raw, escaped in reversed(self._escapes):
            text = F.replace(text, F.lit(escaped), F.lit(raw))
        return text

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (role, text) structs."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(turn, "\n", 1)
            text = F.substr(
                turn,
                F.length(role) + 2,
                F.length(turn) - F.length(role) - len(self.end) - 2,
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, f"\\Q{self.begin}\\E"), ""), parse_turn
        )

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate and unescape the text covered by ``loss_spans``."""
        segments = F.transform(
            loss_spans,
            lambda span: F.substr(formatted, span.start + 1, span.end - span.start),
        )
        return self.unescape(F.array_join(segments, ""))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    conv_id: str = "conv_id",
    order: Sequence[str] = ("turn",),
    role: str = "role",
    text: str = "text",
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Aggregate turn rows into the conversation id, ``part``, ``n_turns``, ``formatted`` text and ``loss_spans``.

    Loss spans cover the escaped text of ``trained_roles``, as 0-based code point offsets ``[start, end)``. To bound
    row size, a conversation is split wherever the first ``order`` column, an integer, crosses a multiple of
    ``turns_per_part``, and again every ``turns_per_part`` turns within a bucket. Sort by ``part`` to restore the order.

    Turns are sorted by ``order`` with nulls last, breaking ties by role and text. Duplicate rows are kept. A null role
    or text is treated as empty, null ids form a single conversation, and other columns are ignored. Text is never
    truncated, and empty input produces empty output.
    """
    sort_keys = [f"order_{index}" for index in range(len(order))]
    bucketed_df = turns.select(
        literal_col(conv_id).alias("id"),
        F.coalesce(
            F.floor(literal_col(order[0]) / turns_per_part), F.lit((1 << 63) - 1)
        ).alias("stretch"),
        *(literal_col(name).alias(key) for name, key in zip(order, sort_keys)),
        text_of(role).alias("role"),
        text_of(text).alias("text"),
    )
    turn_window = Window.partitionBy("id", "stretch").orderBy(
        *map(F.asc_nulls_last, sort_keys), "role", "text"
    )
    header = F.concat(
        F.lit(template.begin),
        template.escape(F.col("role"), keep_lines=False),
        F.lit("\n"),
    )
    body = template.escape(F.col("text"))
    is_trained = F.col("role").isin(list(trained_roles))
    turn_struct = F.struct(
        "place", header.alias("head"), body.alias("body"), is_trained.alias("trained")
    )
    parts_df = (
        bucketed_df.withColumn("place", F.row_number().over(turn_window) - 1)
        .groupBy(
            "id", "stretch", F.floor(F.col("place") / turns_per_part).alias("piece")
        )
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
    )
    suffix = f"{template.end}\n"
    formatted = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat(turn.head, turn.body, F.lit(suffix))
        ),
        "",
    )
    return parts_df.select(
        F.col("id").alias(conv_id),
        F.struct("stretch", "piece").alias("part"),
        F.size("turns").cast("long").alias("n_turns"),
        formatted.alias("formatted"),
        _loss_spans(F.col("turns"), len(suffix)).alias("loss_spans"),
    )


def _loss_spans(turns: Column, suffix_length: int) -> Column:
    """Compute the start and end offsets of each trained turn's body in the concatenated text."""

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.position + F.length(turn.head)
        end = start + F.length(turn.body)
        spans = F.when(
            turn.trained,
            F.array_append(acc.spans, F.struct(start.alias("start"), end.alias("end"))),
        )
        return F.struct(
            (end + suffix_length).alias("position"),
            spans.otherwise(acc.spans).alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        turns,
        F.struct(F.lit(0).alias("position"), empty_spans.alias("spans")),
        accumulate_spans,
    ).spans
