"""Chat conversations as training text, with a loss flag for every segment.

A template declares the control strings that mark turns, the roles whose texts
are learnt, and a finite-state machine over roles that says which turn may
follow. Conversations pass through it turn by turn, sorted in their partition,
so even a very long one needs the memory of a single turn.

Control strings inside texts and roles are escaped, so the segments can be read
back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which are learnt, and in which order roles may speak."""

    turn: str = "<turn>"
    text: str = "<text>"
    end_turn: str = "</turn>"
    end: str = "<end>"
    learnt: frozenset[str] = frozenset({"assistant"})
    start: str = "start"
    #: For each state, the state that a role's turn leads to. A role that isn't listed may not speak.
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "instructed", "user": "asked"},
            "instructed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )
    accepting: frozenset[str] = frozenset({"answered"})

    def __post_init__(self) -> None:
        first = self.turn[:1]
        for control in self.controls:
            # So no text can end in the beginning of a control string that the next one completes.
            if len(control) < 2 or control[0] != first or first in control[1:] or "\\" in control:
                raise ValueError(f"control strings share a first character that they have nowhere else: {control!r}")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn, self.text, self.end_turn, self.end)

    def escape(self, text: str) -> str:
        """Double backslashes, and put one after the first character of each control string."""
        rests = "|".join(re.escape(c[1:]) for c in self.controls)
        return re.sub(rf"{re.escape(self.turn[0])}(?={rests})", r"\g<0>\\", text.replace("\\", "\\\\"))

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _together(df: DataFrame, key: str, *order: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key, *order)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Write every conversation as segments: conv_id, position, text, loss, valid.

    The texts of a conversation's segments, joined by position, are its training
    text; ``loss`` marks those to learn. ``valid`` says whether the turns so far
    follow the template's order, and in the last segment whether the whole
    conversation does. Invalid conversations are formatted too.

    Turns are ordered by turn (null first), then role and text; rows that repeat
    are turns of their own. A null role or text counts as empty. Rows with a null
    conv_id form one conversation.
    """
    key = turns.schema[conv_id]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def segments() -> Iterator[tuple]:
            current, state, at = None, None, 0
            for conv, _, who, said in _rows(batches):
                if at == 0 or conv != current:
                    if at:
                        yield current, at, template.end, False, state in template.accepting
                    current, state, at = conv, template.start, 0
                who, said = who or "", said or ""
                state = template.transitions.get(state, {}).get(who)
                parts = (
                    (f"{template.turn}{template.escape(who)}{template.text}", False),
                    (template.escape(said), who in template.learnt),
                    (template.end_turn, False),
                )
                for part, loss in parts:
                    yield current, at, part, loss, state is not None
                    at += 1
            if at:
                yield current, at, template.end, False, state in template.accepting

        first = next(batches, None)
        if first is not None:
            kind, rest = first.schema.field(0).type, batches

            def again() -> Iterator[pa.RecordBatch]:
                yield first
                yield from rest

            batches = again()
            names = [key.name, "position", "text", "loss", "valid"]
            yield from _batches(segments(), names, [kind, pa.int64(), pa.string(), pa.bool_(), pa.bool_()])

    rows = turns.select(conv_id, turn, role, text)
    schema = f"`{key.name}` {key.dataType.simpleString()}, position bigint, text string, loss boolean, valid boolean"
    return _together(rows, conv_id, turn, role, text).mapInArrow(write, schema)


def read_conversations(
    segments: DataFrame, template: ChatTemplate = ChatTemplate(), conv_id: str = "conv_id"
) -> DataFrame:
    """Read formatted conversations back and sum up what they hold.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text and newline
    for each turn), loss_chars and loss_sha256 (of the text under the loss flags),
    formatted_chars and valid. Texts are unescaped before they are counted,
    except in formatted_chars.
    """
    key = segments.schema[conv_id]
    marks = re.compile(
        f"{re.escape(template.turn)}(.*?){re.escape(template.text)}(.*?){re.escape(template.end_turn)}", re.DOTALL
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = []

        def typed() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kinds[:] = [batch.schema.field(0).type]
                yield batch

        def conversations() -> Iterator[tuple]:
            held: list[str] = []
            turns, learnt = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for conv, _, part, loss, valid in _rows(typed()):
                chars += len(part)
                if loss:
                    said = template.unescape(part)
                    loss_chars += len(said)
                    learnt.update(said.encode())
                if part == template.end:
                    yield conv, n_turns, turns.hexdigest(), loss_chars, learnt.hexdigest(), chars, valid
                    turns, learnt = hashlib.sha256(), hashlib.sha256()
                    n_turns = loss_chars = chars = 0
                    continue
                held.append(part)
                if part.endswith(template.end_turn):
                    who, said = map(template.unescape, marks.fullmatch("".join(held)).groups())
                    turns.update(f"{who}\n{said}\n".encode())
                    n_turns += 1
                    held = []

        names = [key.name, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
        rest = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        found = conversations()
        first = next(found, None)
        if first is not None:

            def again() -> Iterator[tuple]:
                yield first
                yield from found

            yield from _batches(again(), names, [kinds[0], *rest])

    schema = (
        f"`{key.name}` {key.dataType.simpleString()}, n_turns bigint, turns_sha256 string, loss_chars bigint,"
        " loss_sha256 string, formatted_chars bigint, valid boolean"
    )
    rows = segments.select(conv_id, "position", "text", "loss", "valid")
    return _together(rows, conv_id, "position").mapInArrow(read, schema)
