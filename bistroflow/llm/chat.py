"""Chat formatting: turns become marked text segments with loss flags, reversibly.

A declarative template names the strings that mark a turn, the roles that may
follow each other, and the roles a model is trained on.  The role before a turn
is the state of a finite-state machine; it only takes that one role to check a
turn, so long conversations need no task of their own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks must begin with ``<|``; this is what the escaping keeps out of texts."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    #: Roles allowed after each role; the empty role stands for the beginning.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    trained: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not (self.start.startswith("<|") and self.end.startswith("<|") and self.start != self.end):
            raise ValueError("marks must differ and begin with <|")


def escape(text: Column) -> Column:
    """Put a backslash between every ``<`` and ``|``, after those already there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Segments ``conv_id, position, part, text, loss, in_order`` from ``conv_id, turn, role, text``.

    The segments of a conversation, by position and part, make up its
    formatted text.  ``loss`` is set exactly on the texts of trained roles,
    ``in_order`` on turns whose role may follow the one before.  Turns out of
    order are formatted all the same.

    NULL texts and roles count as empty, NULL turn numbers come first, equal
    turn numbers are ordered by role and text, and repeated rows are repeated
    turns.  Rows with a NULL ``conv_id`` form one conversation.  Other columns
    are dropped.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.coalesce(F.lag("role").over(order), F.lit(""))
    steps = F.array(*[F.lit(f"{a}\n{b}") for a, allowed in template.follows.items() for b in allowed])
    rows = rows.select(
        "conv_id", "role", "text", F.row_number().over(order).alias("position"), F.concat_ws("\n", before, "role").alias("step")
    )
    name = F.replace(F.replace(escape("role"), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    opening, closing = F.concat(F.lit(template.start), name, F.lit("\n")), F.lit(template.end + "\n")

    def segment(part: int, text: Column, loss: bool) -> Column:
        return F.struct(F.lit(part).alias("part"), text.alias("text"), F.lit(loss).alias("loss"))

    trained = F.array(segment(0, opening, False), segment(1, escape(F.col("text")), True), segment(2, closing, False))
    others = F.array(segment(0, F.concat(opening, escape(F.col("text")), closing), False))
    segments = F.when(F.col("role").isin(*template.trained), trained).otherwise(others)
    return rows.select("conv_id", "position", F.array_contains(steps, F.col("step")).alias("in_order"), F.inline(segments)).select(
        "conv_id", "position", "part", "text", "loss", "in_order"
    )


def digest_conversations(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back and return one row of digests for each.

    Columns: ``conv_id, n_turns, turns_sha256`` (of role, newline, text and
    newline of each turn), ``loss_chars, loss_sha256`` (of all text under the
    loss flags), ``formatted_chars`` and ``in_order``.  A task streams its
    conversations in order and holds one turn at a time.
    """
    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "position", "part")
    return ordered.mapInArrow(
        _reader(template),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean",
    )


class _Digest:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars, self.in_order = conv_id, 0, 0, 0, True
        self.turns, self.loss, self.pending = hashlib.sha256(), hashlib.sha256(), []

    def add(self, text: str, loss: bool, in_order: bool, template: ChatTemplate) -> None:
        self.formatted_chars += len(text)
        self.in_order &= in_order
        if loss:
            plain = unescape(text)
            self.loss_chars += len(plain)
            self.loss.update(plain.encode())
        self.pending.append(text)
        if not loss and text.endswith(template.end + "\n"):
            role, body = "".join(self.pending)[len(template.start) : -len(template.end) - 1].split("\n", 1)
            role = unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))
            self.turns.update(f"{role}\n{unescape(body)}\n".encode())
            self.n_turns, self.pending = self.n_turns + 1, []

    def row(self) -> tuple:
        loss, turns = self.loss.hexdigest(), self.turns.hexdigest()
        return self.conv_id, self.n_turns, turns, self.loss_chars, loss, self.formatted_chars, self.in_order


def _reader(template: ChatTemplate):
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "text", "loss", "in_order"))
            for conv_id, text, loss, in_order in zip(*columns):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = _Digest(conv_id)
                now.add(text, loss, in_order, template)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names).cast(_SCHEMA)
        if now:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(now.row())], names).cast(_SCHEMA)

    return run


_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64())]
    + [("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_())]
)
