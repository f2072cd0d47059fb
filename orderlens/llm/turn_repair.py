"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn,
or nothing. Turns can be kept, given the other role or deleted, and empty turns inserted, at the
costs below. The cheapest edits are an alignment between the turns and the states "start",
"after system", "after user" and "after assistant".

The alignment is found by divide and conquer (Hirschberg). Costs from the beginning and costs to
the end, one per state, meet in the middle; the best crossing fixes the state there, and both
halves are solved by themselves. Only two vectors of four costs are held at a time. Long
conversations are cut into chunks first. Each chunk's costs between all pairs of states are worked
out in its own task, small enough to join a whole conversation's chunks, and with the states at
its two ends settled, each task finishes its own chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import written
from orderlens.session import new_run_dir

REROLE, DELETE, INSERT, TRUNCATED_KEPT = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: Turns that one task aligns at a time, as a power of two.
CHUNK_BITS = 16
SPACE = " \t\n\x0b\f\r"

# How a turn is edited: K keeps it, D deletes it, U and A keep its text under the role user or
# assistant; u and a insert an empty turn. The audit names the kinds: Keep, Delete, Rerole, Insert.
_KINDS = ("uaUA", "IIRR")
_AUDIT = str.maketrans(*_KINDS)
# States: 0 start, 1 after system, 2 after user, 3 after assistant; the role that may be added to each.
_NEXT, _AFTER = "uuau", {"s": 1, "u": 2, "a": 3}
_END = ("", "ua", "a", "")  # what completes a conversation that ends in each state
_SOUND, _CUT, _LOST = range(3)  # faults: none, truncated, must be deleted
_INITIALS = "sua-"
_FOLLOWS = {"su", "ua", "au"}


@cache
def _moves(code: int) -> tuple[tuple[int, int, int, str, str], ...]:
    """The cheapest edits that lead over one turn, for each state before and after it.

    Each is (state before, state after, cost, audit, edits) and ends with the edit of the turn
    itself, so that no audit up to a turn is the beginning of another one up to the same turn.
    """
    role, fault = _INITIALS[code // 3], code % 3
    best: dict[tuple[int, int], tuple[int, str, str]] = {}
    for begin in range(4):
        state, cost, before = begin, 0, ""
        for _ in range(3):
            found = [("D", state, DELETE)]
            if fault != _LOST:
                extra = TRUNCATED_KEPT * (fault == _CUT)
                found.append((_NEXT[state].upper(), _AFTER[_NEXT[state]], REROLE + extra))
                if role == _NEXT[state] or (role == "s" and state == 0):
                    found.append(("K", _AFTER[role], extra))
            for edit, after, more in found:
                way = (cost + more, (before + edit).translate(_AUDIT), before + edit)
                best[begin, after] = min(best.get((begin, after), way), way)
            before, state, cost = before + _NEXT[state], _AFTER[_NEXT[state]], cost + INSERT
    return tuple((*ends, *way) for ends, way in best.items())


def _forward(codes: list[int], begin: int) -> tuple[list[float], list[int]]:
    """Costs from state ``begin`` over all turns to each state, and the order of their audits."""
    costs, order = [inf] * 4, [0] * 4
    costs[begin] = 0
    for code in codes:
        best: list = [None] * 4
        for before, after, cost, audit, _ in _moves(code):
            if costs[before] < inf:
                way = (costs[before] + cost, order[before], audit)
                if best[after] is None or way < best[after]:
                    best[after] = way
        costs = [inf if way is None else way[0] for way in best]
        ranked = sorted((way[1:], state) for state, way in enumerate(best) if way)
        order = [0] * 4
        for rank, (_, state) in enumerate(ranked):
            order[state] = rank
    return costs, order


def _backward(codes: list[int], costs: list[float]) -> list[float]:
    """Costs from each state over all turns to the end, where ``costs`` are still to come."""
    for code in reversed(codes):
        earlier = [inf] * 4
        for before, after, cost, _, _ in _moves(code):
            earlier[before] = min(earlier[before], cost + costs[after])
        costs = earlier
    return costs


def cheapest_edits(codes: list[int], begin: int, end: int) -> list[str]:
    """Each turn's edits on the cheapest way from state ``begin`` to state ``end``.

    Of equally cheap ways, that with the least audit. Audits up to the middle are never each
    other's beginnings, so the crossing with the least audit before it has the least one overall.
    """
    if len(codes) == 1:
        return [edits for before, after, _, _, edits in _moves(codes[0]) if (before, after) == (begin, end)]
    middle = len(codes) // 2
    costs, order = _forward(codes[:middle], begin)
    to_come = _backward(codes[middle:], [0 if state == end else inf for state in range(4)])
    crossing = min(range(4), key=lambda s: (costs[s] + to_come[s], order[s]))
    return cheapest_edits(codes[:middle], begin, crossing) + cheapest_edits(codes[middle:], crossing, end)


def _chunk_costs(chunks: DataFrame) -> DataFrame:
    """``costs`` and ``order`` between all pairs of states (16 numbers each), and the roles at both ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[_forward(codes, begin) for begin in range(4)] for codes in batch["codes"].to_pylist()]
            yield pa.record_batch({
                "conv_id": batch["conv_id"], "chunk": batch["chunk"],
                "costs": pa.array([[c for costs, _ in row for c in costs] for row in rows], pa.list_(pa.float64())),
                "order": pa.array([[o for _, order in row for o in order] for row in rows], pa.list_(pa.int32())),
            })

    return chunks.select("conv_id", "chunk", "codes").mapInArrow(run, "conv_id long, chunk long, costs array<double>, order array<int>")


def _settle(costs: DataFrame) -> DataFrame:
    """The states at which the cheapest way enters and leaves each chunk: ``enters``, ``leaves``, ``is_last``.

    A task reads the chunks of one conversation after the other, 32 numbers for up to 65,536 turns.
    """

    def settled(chunks: list[tuple]) -> Iterator[tuple]:
        to_come = [[INSERT * len(end) for end in _END]]
        for _, _, cost, _ in reversed(chunks):
            to_come.append([min(cost[4 * s + t] + to_come[-1][t] for t in range(4)) for s in range(4)])
        state = 0
        for i, (_, chunk, cost, order) in enumerate(chunks):
            after = to_come[len(chunks) - i - 1]
            leaves = min(range(4), key=lambda t: (cost[4 * state + t] + after[t], order[4 * state + t]))
            yield chunk, state, leaves, i == len(chunks) - 1
            state = leaves

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["chunk", "enters", "leaves", "is_last"]
        waiting: list[tuple] = []
        for batch in batches:
            done = []
            for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "chunk", "costs", "order"))):
                if waiting and waiting[0][0] != row[0]:
                    done += settled(waiting)
                    waiting = []
                waiting.append(row)
            if done:
                yield pa.record_batch([pa.array(v) for v in zip(*done)], names=names)
        if waiting:
            yield pa.record_batch([pa.array(v) for v in zip(*settled(waiting))], names=names)

    dealt = costs.repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
    return dealt.mapInArrow(run, "chunk long, enters long, leaves long, is_last boolean")


def _edited(chunks: DataFrame) -> DataFrame:
    """The edits of every turn: ``at`` and ``edits``, copies' deletions and closing insertions included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, codes, copies, enters, leaves, is_last in zip(*(c.to_pylist() for c in batch.columns)):
                edits = [e + "D" * n for e, n in zip(cheapest_edits(codes, enters, leaves), copies)]
                if is_last:
                    edits[-1] += _END[leaves]
                yield pa.record_batch({"at": pa.array(at, pa.int64()), "edits": pa.array(edits)})

    return chunks.select("at", "codes", "copies", "enters", "leaves", "is_last").mapInArrow(run, "at long, edits string")


def repair_turns(turns: DataFrame) -> DataFrame:
    """Find each turn's faults and the edits that repair its conversation most cheaply.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null
    role or text counts as one space; turns without ``conv_id`` are one conversation. Turns are
    taken in order of ``turn`` (nulls first), then role, then text; equal rows become one row with
    their number. Returns ``conv_id``, ``at`` (increasing in that order), ``turn``, ``role``,
    ``text``, ``times``, ``fault`` and ``edits``. The fault is the first that applies of
    ``blank``, ``duplicate`` (role and text seen earlier in the conversation) and ``truncated``
    (does not end in ``.``, ``!`` or ``?``), else null; all but the first of equal rows are
    duplicates or blank. An empty table gives no rows.
    """
    folder = new_run_dir(turns.sparkSession, "turn-repair")
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    number = lambda name: F.col(name).cast("long").alias(name)
    distinct = turns.select(number("conv_id"), number("turn"), text("role"), text("text")).groupBy("conv_id", "turn", "role", "text")
    # Long texts are dealt out by how they begin, so that the ranges' limits stay small.
    rows = written(
        distinct.agg(F.count("*").alias("times"))
        .repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(40)))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("at", F.monotonically_increasing_id()),
        f"{folder}/turns",
    )
    end = F.rtrim("text", F.lit(SPACE))
    firsts = (
        rows.where(end != "").groupBy("conv_id", F.sha2(F.to_json(F.struct("role", "text")), 256).alias("said"))
        .agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    )
    initial = F.left("role", F.lit(1))
    known = rows.select(
        "conv_id", "at", "times", (end == "").alias("blank"), F.right(end, F.lit(1)).isin(".", "!", "?").alias("ended"),
        F.when(initial.isin("s", "u", "a"), F.instr(F.lit(_INITIALS), initial) - 1).otherwise(3).alias("role"),
    ).join(firsts, "at", "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("is_first").isNull(), "duplicate").when(~F.col("ended"), "truncated")
    faults = written(known.select("conv_id", "at", "times", "role", fault.alias("fault")), f"{folder}/faults")
    code = 3 * F.col("role") + F.when(F.col("fault").isNull(), _SOUND).when(F.col("fault") == "truncated", _CUT).otherwise(_LOST)
    listed = F.sort_array(F.collect_list(F.struct("at", code.alias("code"), (F.col("times") - 1).alias("copies"))))
    chunks = written(
        faults.groupBy("conv_id", F.shiftright("at", CHUNK_BITS).alias("part")).agg(listed.alias("t")).select(
            "conv_id", F.col("t.at")[0].alias("chunk"), F.col("t.at").alias("at"), F.col("t.code").alias("codes"),
            F.col("t.copies").alias("copies"),
        ),
        f"{folder}/chunks",
    )
    edits = _edited(chunks.join(_settle(_chunk_costs(chunks)), "chunk"))
    return written(rows.join(faults.select("at", "fault"), "at").join(edits, "at"), f"{folder}/edited")


def _left_behind(edited: DataFrame) -> DataFrame:
    """Add ``said``, the turns (``role`` and ``text``) that each turn's edits leave behind."""
    turn = lambda role, text: F.struct(role.alias("role"), text.alias("text"))
    text, nothing = F.col("text"), F.lit("")
    user, assistant = F.lit(ROLES["u"]), F.lit(ROLES["a"])
    one = lambda e: (
        F.when(e == "K", turn(F.col("role"), text)).when(e == "U", turn(user, text)).when(e == "A", turn(assistant, text))
        .when(e == "u", turn(user, nothing)).when(e == "a", turn(assistant, nothing))
    )
    return edited.withColumn("said", F.array_compact(F.transform(F.split(F.translate("edits", "D", ""), ""), one)))


def repaired_turns(edited: DataFrame) -> DataFrame:
    """The repaired conversations, from what ``repair_turns`` returns.

    Gives ``conv_id``, ``role`` and ``text``, in order of ``at`` and then ``nth``.
    """
    turns = _left_behind(edited).select("conv_id", "at", F.posexplode("said").alias("nth", "one"))
    return turns.select("conv_id", "at", "nth", "one.role", "one.text")


def _digests(edited: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each conversation's repaired turns, for those with any.

    A digest is taken from the first byte to the last, so one task reads all texts of a
    conversation, as a stream and without holding them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: list = []
        digest = lambda: pa.record_batch({"conv_id": pa.array([now[0]], pa.int64()), "repaired_sha256": pa.array([now[1].hexdigest()])})
        for batch in batches:
            for conv, lines in zip(batch["conv_id"].to_pylist(), batch["lines"].to_pylist()):
                if now and now[0] == conv:
                    now[1].update(b"\n")
                else:
                    if now:
                        yield digest()
                    now = [conv, hashlib.sha256()]
                now[1].update(lines.encode())
        if now:
            yield digest()

    lines = F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    dealt = (
        _left_behind(edited).where(F.size("said") > 0).select("conv_id", "at", lines.alias("lines"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "at")
    )
    return dealt.mapInArrow(run, "conv_id long, repaired_sha256 string")


def describe_repairs(edited: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``, with counts and digests of its repair.

    ``edited`` is what ``repair_turns`` returns. Gives the turn numbers missing within its range
    (``gaps``), the faults (``blank``, ``duplicate``, ``truncated``), neighbouring turns whose roles
    may not follow each other (``illegal``), the ``cost`` of all edits, their kinds in order
    (``audit``) and the SHA-256 of the repaired turns, ``role:text`` in lines. A conversation
    without turns has zeros, no edits and the digest of nothing.
    """
    letters = lambda kinds: F.length("edits") - F.length(F.translate("edits", kinds, ""))
    stays = F.col("edits").rlike("[KUA]")
    cost = REROLE * letters("UA") + INSERT * letters("ua") + DELETE * letters("D")
    truncated = F.col("fault").eqNullSafe("truncated")
    repeated = F.when(F.col("fault") == "blank", 0).when(F.col("fault") == "duplicate", F.col("times")).otherwise(F.col("times") - 1)
    number = lambda c: F.sum(c.cast("long"))
    pairs = lambda items, test: F.size(F.filter(F.zip_with(
        F.slice(items, 1, F.size(items) - 1), F.slice(items, 2, F.size(items) - 1), test), lambda x: x))
    breaks = lambda before, after: ~F.concat(F.left(before, F.lit(1)), F.left(after, F.lit(1))).isin(*_FOLLOWS)

    # First per chunk, then per conversation, so that no task sorts a whole long conversation.
    t = F.col("t")
    chunks = edited.groupBy("conv_id", F.shiftright("at", CHUNK_BITS).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("at", "edits", F.left("role", F.lit(1)).alias("role"), "turn"))).alias("t"),
        number(F.when(F.col("fault") == "blank", F.col("times")).otherwise(0)).alias("blank"),
        number(repeated).alias("duplicate"), number(truncated).alias("truncated"),
        number(cost + F.when(truncated & stays, TRUNCATED_KEPT).otherwise(0)).alias("cost"),
        number(F.col("times") - 1).alias("again"), F.min("turn").alias("least"), F.max("turn").alias("most"),
    ).withColumns({
        "audit": F.translate(F.array_join("t.edits", ""), *_KINDS),
        "again": F.col("again") + pairs(t["role"], breaks),
        "turns": F.size(F.array_distinct(F.array_compact(t["turn"]))),
        "ends": F.struct(t["role"][0].alias("first"), F.element_at(t["role"], -1).alias("last")),
    })
    parts = F.sort_array(F.collect_list(F.struct("part", "audit", "ends", "least", "most")))
    whole = chunks.groupBy("conv_id").agg(
        parts.alias("p"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "cost", "again", "turns")),
        (F.max("most") - F.min("least") + 1).alias("range"),
    )
    p = F.col("p")
    # A turn number that ends one chunk and begins the next was counted in both.
    twice = pairs(p, lambda a, b: a["most"] == b["least"])
    numbers = whole.select(
        "conv_id", F.coalesce(F.col("range") - F.col("turns") + twice, F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated",
        (F.col("again") + pairs(p, lambda a, b: breaks(a["ends"]["last"], b["ends"]["first"]))).alias("illegal"),
        "cost", F.array_join("p.audit", "").alias("audit"),
    )
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    for found in (numbers, _digests(edited)):
        other = found.withColumnRenamed("conv_id", "_of")
        ids = ids.join(other, ids["conv_id"].eqNullSafe(other["_of"]), "left").drop("_of")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.fillna(0, counts).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
