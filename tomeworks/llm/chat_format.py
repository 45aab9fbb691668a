"""Training text from chat event logs.

A log tells how each message came about: it was begun, streamed in pieces,
perhaps edited or generated anew. The log is dealt out by message and sorted by
sequence number, so each message is folded as its events pass by and only one is
held at a time, and a long conversation is folded by many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

from tomeworks.session import stored

#: Characters that begin a control string of common chat templates.
OPENERS = re.compile(r"[\\<\[\]]")


def escape(text: str) -> str:
    """Break up every control string: a backslash follows each character that
    could begin or end one, and each backslash."""
    return OPENERS.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"([\\<\[\]])\\", r"\1", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn as training text, and where its own text begins and ends there."""
    head, body = f"[turn {escape(role)}]\n", escape(text)
    return f"{head}{body}</turn>", len(head), len(head) + len(body)


def format_chats(events: DataFrame) -> DataFrame:
    """Render the final state of every message in an event log.

    ``events``: conv_id long, turn long, message long (an id of its own for each
    message), seq long, kind, role, text. Kinds: ``delta`` appends its text,
    ``edit`` replaces all text so far, ``regenerate`` starts over with an empty one;
    any other, null included, only begins the message. The first role given is the
    message's. Null texts and roles are empty. A repeated event counts again.

    Columns: conv_id, turn, message, formatted, loss_start and loss_end (the
    characters of ``formatted`` to learn from; equal unless the role is
    ``assistant``). The rows of a conversation in order are its training text."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, role, parts = None, "", []

        def final() -> list:
            text, start, end = render(role, "".join(parts))
            return [*key, text, start, end if role == "assistant" else start]

        for batch in batches:
            rows = []
            for conv, turn, message, kind, said_by, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "message", "kind", "role", "text")), strict=True):
                if key != (conv, turn, message):
                    if key:
                        rows.append(final())
                    key, role, parts = (conv, turn, message), "", []
                role = role or said_by or ""
                if kind in ("edit", "regenerate"):
                    parts = []
                if kind in ("edit", "delta"):
                    parts.append(text or "")
            yield _batch(rows)
        if key:
            yield _batch([final()])

    dealt = events.repartition("conv_id", "turn", "message").sortWithinPartitions("conv_id", "turn", "message", "seq")
    return dealt.mapInArrow(fold, "conv_id long, turn long, message long, formatted string, loss_start int, loss_end int")


def _batch(rows: list[list]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "turn": pa.int64(), "message": pa.int64(), "formatted": pa.string(), "loss_start": pa.int32(), "loss_end": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())], names=list(kinds))


def read_chats(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, parsed back from their text: conv_id,
    n_turns, turns_sha256 (of role, line break, text, line break for each turn),
    loss_chars and loss_sha256 (of the text to learn from), formatted_chars."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, begun = None, False
        n = chars = loss_chars = 0
        turns = loss = sha256()
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for batch in batches:
            rows = []
            for own, text, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")), strict=True):
                if not begun or own != conv:
                    if begun:
                        rows.append([conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars])
                    conv, begun, n, chars, loss_chars, turns, loss = own, True, 0, 0, 0, sha256(), sha256()
                head, body = text.removesuffix("</turn>").removeprefix("[turn ").split("]\n", 1)
                turns.update(f"{unescape(head)}\n{unescape(body)}\n".encode())
                learned = unescape(text[start:end])
                loss.update(learned.encode())
                n, chars, loss_chars = n + 1, chars + len(text), loss_chars + len(learned)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)
        if begun:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)], names=names)

    dealt = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "message")
    return dealt.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def chat_digests(events: DataFrame) -> DataFrame:
    """Format the conversations of an event log, store them, and list what the
    stored text holds."""
    return read_chats(stored(format_chats(events), "chats"))
