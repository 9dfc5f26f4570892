"""Chat transcripts from event logs.

A log records how each message came about: its start, streamed deltas, edits and regenerations.
The log is partitioned by conversation and sorted by turn and sequence, and one pass over the
sorted events folds each message's events and renders it.  The pass holds one message at a time, so
a conversation of any length streams through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<(\\*)\\\|")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*)" + re.escape(END) + r"\n", re.S)

RENDERED = "conv_id long, message long, formatted string, loss_start long, loss_length long"


def escape(text: str) -> str:
    """Put one more backslash into every ``<|``, so that no text can spell a control string."""
    return _CONTROL.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and start and length of the part that counts for the loss."""
    head, body = f"{START}{_escape_role(role)}\n", escape(text)
    return f"{head}{body}{END}\n", len(head), len(body) if role == "assistant" else 0


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    found = _TURN.fullmatch(formatted)
    if found is None:
        raise ValueError("not a formatted turn")
    return _unescape_role(found[1]), unescape(found[2])


def message_events(messages: DataFrame) -> DataFrame:
    """The event log of messages ``(conv_id, turn, role, text)`` that were sent whole."""
    return messages.select(
        "conv_id", "turn", F.lit(0).cast("long").alias("seq"), F.lit("start").alias("event"), "role", "text"
    )


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
    """Final messages, in order, of events sorted by conversation, turn and sequence."""
    conv = turn = role = None
    parts: list[str] | None = None
    for batch in batches:
        for conv_id, at, event, speaker, text in zip(*(c.to_pylist() for c in batch.columns)):
            text = text or ""
            if parts is None or event in (None, "start") or (conv_id, at) != (conv, turn):
                if parts is not None:
                    yield conv, role, "".join(parts)
                conv, turn, role, parts = conv_id, at, speaker or "", [text]
            elif event == "delta":
                parts.append(text)
            elif event in ("edit", "regenerate"):
                parts = [text]
            else:
                raise ValueError(f"unknown event {event!r}")
    if parts is not None:
        yield conv, role, "".join(parts)


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("message", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_length", pa.int64())])
    rows, held, last, number = [], 0, object(), 0
    for conv, role, text in _folded(batches):
        number = number + 1 if conv == last else 0
        last = conv
        formatted, start, length = render_turn(role, text)
        rows.append((conv, number, formatted, start, length))
        held += len(formatted)
        if held > 1 << 20 or len(rows) == 10_000:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, held = [], 0
    if rows:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def render_conversations(events: DataFrame) -> DataFrame:
    """Fold ``events(conv_id, turn, seq, event, role, text)`` into rendered turns.

    Events of a message share its ``turn`` and apply by ``seq``: ``start`` opens a message with a
    role and text, ``delta`` appends text, ``edit`` replaces it, ``regenerate`` discards it and
    starts over with its own.  A null event is a ``start``; a second ``start`` in a turn is a
    message of its own, so repeated rows are repeated messages.  Ties are broken by role and text.
    Null roles and texts are empty; null turns come first; null conversations form one.

    One row per message: ``conv_id``, its number in the conversation, the ``formatted`` turn, and
    where in it the text to learn lies (assistant texts only).  A conversation's transcript is its
    turns joined in order; the rows of one are adjacent and sorted within a partition.
    """
    events = events.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", "event", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"), "seq"
    )
    events = events.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq", "role", "text")
    return events.drop("seq").mapInArrow(_rendered, RENDERED)


class _Reading(NamedTuple):
    """Running digests of one conversation."""

    conv_id: int | None
    turns: object
    loss: object
    counts: list[int]

    def row(self) -> tuple:
        n_turns, loss_chars, chars = self.counts
        return self.conv_id, n_turns, self.turns.hexdigest(), loss_chars, self.loss.hexdigest(), chars


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    reading: _Reading | None = None
    for batch in batches:
        done = []
        for conv, _, formatted, start, length in zip(*(c.to_pylist() for c in batch.columns)):
            if reading is None or conv != reading.conv_id:
                if reading is not None:
                    done.append(reading.row())
                reading = _Reading(conv, sha256(), sha256(), [0, 0, 0])
            role, text = parse_turn(formatted)
            learnt = unescape(formatted[start : start + length])
            reading.turns.update(f"{role}\n{text}\n".encode())
            reading.loss.update(learnt.encode())
            for k, n in enumerate((1, len(learnt), len(formatted))):
                reading.counts[k] += n
        if done:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
    if reading is not None:
        yield pa.record_batch([pa.array([v], f.type) for v, f in zip(reading.row(), schema)], schema=schema)


def transcript_digests(rendered: DataFrame) -> DataFrame:
    """Read rendered turns back and sum up each conversation.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``: the digest of role,
    newline, text, newline of every turn, and size and digest of all text to learn, unescaped.
    ``rendered`` must come straight from ``render_conversations``, whose row order it relies on.
    """
    return rendered.mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
