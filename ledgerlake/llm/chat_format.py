"""Chat conversations as training text with loss flags, from a declarative template.

The template names the markers around a turn, which roles may follow which, and
whose text is learned. A finite-state machine over the roles checks the order of
turns while segments are emitted. Control strings inside roles and texts are
broken up by a backslash, which the reader removes again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

SEGMENTS = "conv_id long, position long, part int, text string, loss boolean, in_order boolean"


@dataclass(frozen=True)
class Template:
    """``before`` role ``between`` text ``after`` is one turn; ``follows`` gives the roles allowed after each (None: at the start)."""

    before: str = "### "
    between: str = ": "
    after: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict = field(
        default_factory=lambda: {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.before.strip(), self.after.strip()

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for control in self.controls:
            text = re.sub(f"{re.escape(control[0])}(?={re.escape(control[1:])})", lambda m: m[0] + "\\", text)
        return text

    def role_marker(self, role: str) -> str:
        return self.before + self.escape(role).replace(":", "\\:") + self.between

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.S)

    def role_of(self, marker: str) -> str:
        return self.unescape(marker[len(self.before) : len(marker) - len(self.between)])


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format all turns (conv_id, turn, role, text) as segments of text with a loss flag.

    Returns three rows per turn, in order of position and part: the marker with
    the role, the text and the closing marker. ``in_order`` is false from the
    first turn on whose role may not follow the one before. Every turn is
    formatted all the same. Turns of one number are ordered by role and text;
    repeated rows are repeated turns; null roles and texts are empty; turns
    without a conversation belong to one of their own. Other columns are ignored.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, position, in_order = object(), None, 0, True
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != conversation:
                    conversation, state, position, in_order = conv_id, None, 0, True
                in_order = in_order and role in template.follows.get(state, ())
                state = role
                parts = (template.role_marker(role), False), (template.escape(text), role in template.learned), (template.after, False)
                rows += [(conv_id, position, k, part, loss, in_order) for k, (part, loss) in enumerate(parts)]
                position += 1
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_())
            columns = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [x.split()[0] for x in SEGMENTS.split(", ")])

    text = turns.select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    )
    ordered = text.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(segments, SEGMENTS)


SUMMARY = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
)


def read_conversations(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Undo the formatting and summarise every conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed
    of every turn), loss_chars and loss_sha256 (of the text under the loss flags),
    formatted_chars and in_order. Digests are built turn by turn, so a
    conversation of any length takes constant memory.
    """

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in SUMMARY.split(", ")]
        now, turns, learned = None, hashlib.sha256(), hashlib.sha256()

        def closed() -> list[dict]:
            return [] if now is None else [now | {"turns_sha256": turns.hexdigest(), "loss_sha256": learned.hexdigest()}]

        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
        schema = pa.schema(list(zip(names, kinds)))
        for batch in batches:
            done = []
            for conv_id, part, text, loss, in_order in zip(
                *(batch.column(c).to_pylist() for c in ("conv_id", "part", "text", "loss", "in_order"))
            ):
                if now is None or conv_id != now["conv_id"]:
                    done += closed()
                    now = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "in_order": True}
                    turns, learned = hashlib.sha256(), hashlib.sha256()
                now["formatted_chars"] += len(text)
                if part == 0:
                    now["n_turns"] += 1
                    now["in_order"] = in_order
                    turns.update(f"{template.role_of(text)}\n".encode())
                elif part == 1:
                    plain = template.unescape(text)
                    turns.update(f"{plain}\n".encode())
                    if loss:
                        now["loss_chars"] += len(plain)
                        learned.update(plain.encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        yield pa.RecordBatch.from_pylist(closed(), schema)

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "position", "part")
    return ordered.mapInArrow(summaries, SUMMARY)


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format all conversations, write the segments to shared storage and summarise them as read back."""
    return read_conversations(stored(format_conversations(turns, template), "chat"), template)
