"""Format conversations for training so that the text can be parsed back exactly.

The grammar: a conversation is a row of turns, and a turn is an opening mark, a space, its
text, a space and the closing mark. Control strings inside a text would break it. Each
rendered turn is therefore parsed again and compared with its source; where they differ, the
text's control strings are escaped with a backslash, which the parser takes away.

Turns are rendered one by one, so a conversation may be of any length; its formatted text is
its turns' texts in order.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Opening and closing marks by role; any other role is named after ``OTHER``'s opening mark.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("[ROLE]", "[/ROLE]")
LOSS_ROLE = "assistant"

_ALL = [mark for pair in [*MARKS.values(), OTHER] for mark in pair]
_CONTROL = re.compile(r"(?<!\\)(\\*+)(" + "|".join(map(re.escape, _ALL)) + ")")
_ROLES = {opening: role for role, (opening, _) in MARKS.items()} | {OTHER[0]: None}
_CLOSING = dict(MARKS.values()) | dict([OTHER])


def escape(text: str) -> str:
    """Put one more backslash before every control string."""
    return _CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    """Take one backslash from before every control string that has any."""
    return _CONTROL.sub(lambda m: m[1][1:] + m[2], text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of formatted turns; ``ValueError`` where the grammar is broken."""
    turns, at = [], 0
    marks = (m for m in _CONTROL.finditer(formatted) if not m[1])
    for opening in marks:
        closing = next(marks, None)
        if opening.start() != at or closing is None or closing[2] != _CLOSING.get(opening[2]):
            raise ValueError(f"no turn at character {at}")
        inner = unescape(formatted[opening.end() + 1 : closing.start() - 1])
        role = _ROLES[opening[2]]
        if role is None:
            role, end = json.JSONDecoder().raw_decode(inner)
            inner = inner[end + 1 :]
        turns.append((role, inner))
        at = closing.end()
    if at != len(formatted):
        raise ValueError(f"no turn at character {at}")
    return turns


def render(role: str, text: str) -> str:
    """One formatted turn that parses back to exactly ``role`` and ``text``."""
    opening, closing = MARKS.get(role, OTHER)
    inner = text if role in MARKS else f"{json.dumps(role)} {text}"
    for content in (inner, escape(inner)):
        formatted = f"{opening} {content} {closing}"
        try:
            if parse(formatted) == [(role, text)]:
                return formatted
        except ValueError:
            continue
    raise ValueError("a turn cannot be formatted reversibly")


def format_turns(turns: DataFrame) -> DataFrame:
    """Format every turn: ``conv_id``, ``turn`` and ``formatted``, one row per input row.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    A null role or text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["role"].to_pylist(), batch["text"].to_pylist())
            formatted = pa.array([render(role or "", text or "") for role, text in rows], pa.string())
            yield pa.record_batch({"conv_id": batch["conv_id"], "turn": batch["turn"], "formatted": formatted})

    columns = [F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text"]
    return turns.select(*columns).mapInArrow(run, "conv_id long, turn long, formatted string")


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted turns and describe each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline per
    turn), ``loss_chars`` and ``loss_sha256`` (of the assistant's texts, which are what a
    model learns from) and ``formatted_chars``. Turns are taken in order of ``turn``, nulls
    first, then by their text; turns without ``conv_id`` form one conversation. Each task reads
    its turns as a stream and keeps running digests only, however long a conversation is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        now = None
        done: list[list] = []

        def flush() -> pa.RecordBatch:
            rows = [[c, n, t.hexdigest(), k, s.hexdigest(), f] for c, n, t, k, s, f in done]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for conv, text in zip(batch["conv_id"].to_pylist(), batch["formatted"].to_pylist()):
                if now is None or now[0] != conv:
                    if now:
                        done.append(now)
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    now[1] += 1
                    now[2].update(f"{role}\n{said}\n".encode())
                    if role == LOSS_ROLE:
                        now[3] += len(said)
                        now[4].update(said.encode())
                now[5] += len(text)
            if done:
                yield flush()
        if now:
            done.append(now)
            yield flush()

    dealt = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return dealt.mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format all turns, and read every conversation back from the formatted text."""
    return read_back(format_turns(turns))
