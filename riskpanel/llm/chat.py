"""Format conversations for supervised training using a declarative chat template.

A finite-state machine over the roles validates turn order. Its state is just the previous role,
so a long conversation can be split into chunks of turns that are formatted in parallel; each chunk
only needs the final state of the previous one. The text column is shuffled once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    lag,
    lit,
    make_valid_utf8,
    replace,
    row_number,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskpanel.checks import require
from riskpanel.sources.workspace import lookup_table

START_STATE = None
_TURN_ORDER = ("turn", "role", "text")
_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, n_out_of_order bigint, is_complete boolean"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers, allowed role transitions and loss masking rules for a chat format.

    A turn is rendered as ``turn_start``, role, ``role_end``, text and ``turn_end``. In roles and
    texts, the ``escape`` character and the first character of each marker are escaped. This
    prevents a text from injecting a turn and keeps the formatting reversible.
    """

    turn_start: str = "<turn>"
    role_end: str = "<text>"
    turn_end: str = "</turn>\n"
    escape: str = "\\"
    next_roles: Mapping[str | None, tuple[str, ...]] = field(
        default_factory=lambda: {
            START_STATE: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    final_roles: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False

    def __post_init__(self) -> None:
        require(len(self.escape) == 1, "the escape must be one character")
        marker_checks = (
            marker and marker[0] != self.escape for marker in self._markers
        )
        require(
            all(marker_checks), "a marker must not be empty or begin with the escape"
        )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end

    @property
    def _controls(self) -> str:
        return "".join(
            dict.fromkeys([self.escape, *(marker[0] for marker in self._markers)])
        )

    def escaped(self, text: Column) -> Column:
        """Prefix each control character in ``text`` with the escape character."""
        for control_char in self._controls:
            text = replace(text, lit(control_char), lit(self.escape + control_char))
        return text

    def unescaped(self, text: str) -> str:
        """Remove the escaping added by :meth:`escaped`."""
        return re.sub(f"{re.escape(self.escape)}(.)", r"\1", text, flags=re.DOTALL)

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether ``role`` is a valid transition from ``state`` (null for the first turn)."""
        is_allowed = lit(False)
        for from_state, roles in self.next_roles.items():
            is_allowed |= state.eqNullSafe(from_state) & role.isin(*roles)
        return is_allowed

    def parse(self, chunks: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Yield each turn's role and text from a formatted conversation split at arbitrary offsets."""
        start_pattern, role_end_pattern, end_pattern = map(re.escape, self._markers)
        plain_pattern = f"[^{re.escape(self._controls)}]*"
        content_pattern = (
            f"({plain_pattern}(?:{re.escape(self.escape)}.{plain_pattern})*)"
        )
        turn_regex = re.compile(
            start_pattern
            + content_pattern
            + role_end_pattern
            + content_pattern
            + end_pattern,
            re.DOTALL,
        )
        buffer = ""
        for chunk in chunks:
            buffer, position = buffer + chunk, 0
            while turn_match := turn_regex.match(buffer, position):
                yield self.unescaped(turn_match[1]), self.unescaped(turn_match[2])
                position = turn_match.end()
            buffer = buffer[position:]
        require(not buffer, f"this is not a whole turn: {buffer[:80]!r}")


def _add_turn_states(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` and preceding ``state``, partitioning by conversation."""
    turn_window = Window.partitionBy("conv_id").orderBy(*_TURN_ORDER)
    position = row_number().over(turn_window) - 1
    state = lag("role").over(turn_window)
    return turns.withColumns({"position": position.cast("bigint"), "state": state})


def _add_turn_states_chunked(turns: DataFrame, stretch_turns: int) -> DataFrame:
    """Add the same columns as :func:`_add_turn_states`, partitioning by chunk of turn numbers."""
    # The struct itself is never null, so the join also matches rows with a null conv_id.
    chunk_key = struct("conv_id", expr(f"turn div {stretch_turns}").alias("number"))
    turns = turns.withColumn("stretch", chunk_key)

    chunk_stats = turns.groupBy("stretch").agg(
        count("*").alias("size"),
        F.max(struct("turn", "role"))["role"].alias("exit_state"),
    )
    chunk_window = Window.partitionBy("stretch.conv_id").orderBy("stretch.number")
    entry_states = chunk_stats.select(
        "stretch",
        lag("exit_state").over(chunk_window).alias("entry_state"),
        (F.sum("size").over(chunk_window) - col("size")).alias("turns_before"),
    )

    turn_window = Window.partitionBy("stretch").orderBy(*_TURN_ORDER)
    position = col("turns_before") + row_number().over(turn_window) - 1
    state = coalesce(lag("role").over(turn_window), "entry_state")
    return turns.join(entry_states, "stretch").withColumns(
        {"position": position, "state": state}
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    is_loss_role = col("role").isin(*template.loss_roles)
    role, text = (template.escaped(make_valid_utf8(name)) for name in ("role", "text"))
    segments = [
        (concat(lit(template.turn_start), role, lit(template.role_end)), lit(False)),
        (text, is_loss_role),
        (lit(template.turn_end), is_loss_role & lit(template.loss_on_turn_end)),
    ]
    structs = (
        struct(content.alias("text"), loss.alias("loss")) for content, loss in segments
    )
    return turns.select(
        "conv_id",
        "position",
        template.allows(col("state"), col("role")).alias("in_order"),
        col("role").isin(*template.final_roles).alias("is_final"),
        array(*structs).alias("segments"),
    )


def _format_by_length(
    turns: DataFrame, template: ChatTemplate, stretch_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the formatted turns of short (up to ``stretch_turns`` turns) and long conversations."""
    role, text = (coalesce(col(name), lit("")).alias(name) for name in ("role", "text"))
    turn = coalesce(col("turn").cast("bigint"), lit(2**63 - 1)).alias("turn")
    normalized = turns.select(col("conv_id").cast("bigint"), turn, role, text)
    turn_counts = normalized.groupBy(col("conv_id").alias("long_id")).count()
    long_ids = lookup_table(
        turn_counts.where(col("count") > stretch_turns).select("long_id")
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    short_df = _add_turn_states(normalized.join(long_ids, join_condition, "anti"))
    long_df = _add_turn_states_chunked(
        normalized.join(long_ids, join_condition, "semi"), stretch_turns
    )
    return _render_turns(short_df, template), _render_turns(long_df, template)


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), stretch_turns: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per turn.

    ``position`` is the turn's zero-based index in its conversation. ``segments`` holds the turn's
    text segments and their ``loss`` flags; concatenating them in position order gives the formatted
    conversation. ``in_order`` indicates whether the role transition is valid, and ``is_final``
    whether a conversation may end on this turn. Out-of-order turns are flagged rather than dropped,
    and the state machine continues from their role.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, and rows with
    duplicate turn numbers are all kept, ordered by role and text. Rows with a null ID form a single
    conversation. Other columns are ignored, and empty input produces an empty result.
    """
    short_df, long_df = _format_by_length(turns, template, stretch_turns)
    return short_df.union(long_df)


def _audit_conversation(
    conv_id: int | None, rows: Iterable[dict], template: ChatTemplate
) -> dict:
    stats = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_out_of_order"), 0
    )
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()

    def iter_formatted_turns() -> Iterator[str]:
        for row in rows:
            loss_text = "".join(
                template.unescaped(s["text"]) for s in row["segments"] if s["loss"]
            )
            text = "".join(segment["text"] for segment in row["segments"])
            loss_hash.update(loss_text.encode())
            stats["loss_chars"] += len(loss_text)
            stats["formatted_chars"] += len(text)
            stats["n_out_of_order"] += not row["in_order"]
            stats["is_complete"] = row["is_final"]
            yield text

    for role, text in template.parse(iter_formatted_turns()):
        turns_hash.update(f"{role}\n{text}\n".encode())
        stats["n_turns"] += 1
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **stats, **digests}


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the formatted turns and return one row of checksums and counts per conversation.

    ``turns_sha256`` hashes each parsed role and text, each followed by a newline. ``loss_sha256``
    hashes the unescaped text included in the loss. SHA-256 must be computed sequentially, so each
    conversation is streamed through a single task, one turn at a time.
    """
    schema = StructType.fromDDL(_AUDIT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audits = (
            _audit_conversation(*group, template)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        while audit_batch := list(islice(audits, 10_000)):
            yield pa.RecordBatch.from_pylist(audit_batch, arrow_schema)

    sorted_df = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_df.mapInArrow(audit_partition, schema)


def format_and_audit(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), stretch_turns: int = 1024
) -> DataFrame:
    """Run :func:`format_turns` and :func:`audit_conversations`, saving a shuffle for most texts.

    Conversations that were not chunked are audited in the same task that formatted them.
    """
    short_df, long_df = _format_by_length(turns, template, stretch_turns)
    return audit_conversations(short_df, template).union(
        audit_conversations(long_df, template)
    )
