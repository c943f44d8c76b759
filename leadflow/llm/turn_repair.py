"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Turns may be kept, given another role, deleted or inserted, each at a
cost. The cheapest edits are found by dynamic programming over four states: what may come
next depends only on whether nothing, a system, a user or an assistant turn came last.

Each conversation is walked forward to pick its edits, which needs the cost of the rest
from every turn on. These cost vectors are computed backwards but kept only at every
square root of the length; the walk recomputes one block of them at a time. So a
conversation needs memory for a byte per turn and a few blocks, and its texts never meet
in memory: they are streamed past the finished list of edits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.batches import map_batches
from leadflow.session import checkpoint_root

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLANKS = " \t\n\x0b\x0c\r"
_NEVER = 1 << 60

# States by the role that came last: nothing, system, user, assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # the state after a user or assistant turn, whichever may follow
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_INITIALS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_FOLLOWS = {"su", "ua", "au"}
# A turn's code: 3 * (state of its role, or 0) + its fault.
_SOUND, _CUT, _GONE = range(3)

_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _after(state: int, role: int) -> int:
    """The state that a kept turn of this role leads to, or 0 if it may not follow."""
    return role if role == _NEXT[state] or (role == _SYSTEM and state == _NONE) else 0


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs of the rest when turns may also be inserted first."""
    user, assistant = costs[_USER], costs[_ASSISTANT]
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(costs[_NONE], INSERT + user), min(costs[_SYSTEM], INSERT + user), user, assistant


_END = _with_inserts([0, _NEVER, _NEVER, 0])


def _before(code: int, rest: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from a turn on, by the state before it; ``rest`` are those from the next turn on."""
    role, fault = divmod(code, 3)
    costs = [DELETE + cost for cost in rest]
    if fault != _GONE:
        extra = TRUNCATED if fault == _CUT else 0
        for state in range(4):
            kept = _after(state, role)
            costs[state] = min(costs[state], extra + REROLE + rest[_NEXT[state]], extra + rest[kept] if kept else _NEVER)
    return _with_inserts(costs)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost for turns with these codes, and the ASCII-least list of edits that has it.

    The edits are D (delete), I (insert), K (keep) and R (give another role), in order.
    """
    n = len(codes)
    width = max(1, math.isqrt(n))
    marks = {n: _END}
    costs = _END
    for k in range(n - 1, -1, -1):
        costs = _before(codes[k], costs)
        if k % width == 0:
            marks[k] = costs
    total, state, edits = marks[0][_NONE], _NONE, []
    for start in range(0, n, width):
        end = min(n, start + width)
        block = [marks[end]]
        for k in range(end - 1, start - 1, -1):
            block.append(_before(codes[k], block[-1]))
        for k in range(start, end):
            now, rest = block[end - k], block[end - k - 1]
            role, fault = divmod(codes[k], 3)
            while True:
                if now[state] == DELETE + rest[state]:
                    edits.append("D")
                    break
                if now[state] == INSERT + now[_NEXT[state]]:
                    edits.append("I")
                    state = _NEXT[state]
                    continue
                kept, extra = _after(state, role), TRUNCATED if fault == _CUT else 0
                keeps = kept and now[state] == extra + rest[kept]
                edits.append("K" if keeps else "R")
                state = kept if keeps else _NEXT[state]
                break
    while state in (_SYSTEM, _USER):
        edits.append("I")
        state = _NEXT[state]
    return total, "".join(edits)


class _Conversation:
    """What is gathered of one conversation while its turns go by in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.codes = conv_id, bytearray()
        self.low = self.high = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.last = self.initial = None

    def add(self, turn: int | None, k0: int, k1: int, initial: str, is_blank: bool, is_cut: bool, is_first: bool) -> None:
        if turn is not None and turn != self.high:
            self.turns += 1
            self.low, self.high = turn if self.low is None else self.low, turn
        if self.codes and self.initial + initial not in _FOLLOWS:
            self.illegal += 1
        fault = _GONE
        if is_blank:
            self.blank += 1
        elif not is_first or (turn, k0, k1) == self.last:
            self.duplicate += 1
        else:
            self.truncated += is_cut
            fault = _CUT if is_cut else _SOUND
        self.last, self.initial = (turn, k0, k1), initial
        self.codes.append(3 * _INITIALS.get(initial, 0) + fault)

    def report(self) -> tuple:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *cheapest_edits(bytes(self.codes)))


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, done = None, []

    def flush() -> pa.RecordBatch:
        columns = zip(*done, strict=True)
        types = [pa.int64()] * 7 + [pa.string()]
        names = [part.split()[0] for part in _REPORT.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for batch in batches:
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    done.append(now.report())
                now = _Conversation(conv_id)
            now.add(*turn)
        if done:
            yield flush()
            done.clear()
    if now is not None:
        done.append(now.report())
        yield flush()


def _given(turns: DataFrame) -> DataFrame:
    """The turns with null roles and texts as one space, and the columns that order them."""
    filled = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    # Turns of one number are ordered by role and text; 32 characters and a hash stand for long texts.
    return filled.select("*", F.substring("text", 1, 32).alias("head"), F.xxhash64("role", "text").alias("k0"), F.xxhash64(F.lit(1), "role", "text").alias("k1"))


_ORDER = ["conv_id", "turn", "role", "head", "k0", "k1"]


def repair_reports(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and the cheapest edits that repair it.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are
    ignored. Turns are taken by number, null first, then by role and text. Each turn has
    at most one fault: ``blank`` (no text but blanks), ``duplicate`` (role and text were
    there before) or ``truncated`` (the last character that is no blank isn't ``.``,
    ``!`` or ``?``). Blank and duplicate turns must go; a truncated turn that stays costs
    extra.

    Returns one row per conversation: ``conv_id``, ``gaps`` (missing turn numbers), the
    three fault counts, ``illegal`` (neighbours whose roles may not follow one another),
    ``cost`` and ``audit`` (one letter per edit, see ``cheapest_edits``). Null roles and
    texts count as one space, rows without a ``conv_id`` as one conversation. An empty
    table gives no rows.
    """
    checkpoint_root(turns.sparkSession)
    text = F.rtrim(F.col("text"), F.lit(BLANKS))
    coded = _given(turns).select(
        *_ORDER, F.substring("role", 1, 1).alias("initial"), (text == "").alias("is_blank"), (~F.right(text, F.lit(1)).isin(".", "!", "?")).alias("is_cut")
    )
    # The earliest turn of each role and text, found without gathering its repetitions.
    firsts = coded.groupBy("conv_id", "k0", "k1").agg(F.min(F.struct("turn"))["turn"].alias("turn"))
    firsts = firsts.select(*(F.col(c).alias(f"first_{c}") for c in firsts.columns), F.lit(True).alias("is_first"))
    same = F.lit(True)
    for c in ("conv_id", "turn", "k0", "k1"):
        same &= F.col(c).eqNullSafe(F.col(f"first_{c}"))
    marked = coded.join(firsts, same, "left").withColumn("is_first", F.coalesce("is_first", F.lit(False)))
    ordered = marked.repartition("conv_id").sortWithinPartitions(*_ORDER)
    return ordered.select("conv_id", "turn", "k0", "k1", "initial", "is_blank", "is_cut", "is_first").transform(map_batches, _reports, _REPORT).checkpoint()


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream the turns of each conversation past its edits, which come first."""
    edits, at, place, state, conv = "", 0, 0, _NONE, None
    out: list[tuple] = []

    def put(role: str, text: str) -> None:
        nonlocal place, state
        out.append((conv, place, role, text))
        place += 1
        state = _INITIALS[role[0]]

    def insert() -> None:
        nonlocal at
        while at < len(edits) and edits[at] == "I":
            put(_ROLES[_NEXT[state]], "")
            at += 1

    for batch in batches:
        for audit, conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if audit is not None:
                edits, at, place, state, conv = audit, 0, 0, _NONE, conv_id
            else:
                edit, at = edits[at], at + 1
                if edit == "K":
                    put(role, text)
                elif edit == "R":
                    put(_ROLES[_NEXT[state]], text)
            insert()
        if out:
            columns = zip(*out, strict=True)
            types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "place", "role", "text"])
            out.clear()


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns after the edits that ``repair_reports(turns)`` chose.

    Returns ``conv_id``, ``place`` (from 0), ``role`` and ``text``. Inserted turns have an
    empty text. The turns of a conversation come one after another in one partition.
    """
    rows = _given(turns).withColumn("audit", F.lit(None).cast("string"))
    edits = reports.select("conv_id", "audit")
    both = edits.unionByName(rows, allowMissingColumns=True).withColumn("is_turn", F.col("audit").isNull())
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *_ORDER[1:])
    return ordered.select("audit", "conv_id", "role", "text").transform(map_batches, _apply, "conv_id long, place long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    conv, digest, done = None, None, []

    def flush() -> pa.RecordBatch:
        columns = list(zip(*done, strict=True))
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string())], ["conv_id", "sha256"])

    for batch in batches:
        for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if place == 0:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "replace"))
        if done:
            yield flush()
    if digest:
        done.append((conv, digest.hexdigest()))
        yield flush()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of every conversation's lines ``role:text``, joined by newlines.

    ``repaired`` is the direct result of ``repaired_turns``. Conversations without turns
    have no row.
    """
    return repaired.transform(map_batches, _digest, "conv_id long, sha256 string")
