"""Repairs the order of roles in conversations at the least cost.

A chat transcript is usable when an optional system message opens it and user and
assistant then take turns, the assistant last. Turns can be kept, given the other role or
deleted, and empty ones can be inserted, each at a price. Iterative deepening A* finds the
cheapest edits: a depth-first search tries them in alphabetical order within a cost bound,
remembers from where it failed, and starts again with a higher bound until it succeeds.

A task reads the conversations dealt to it in order and twice: first a few letters per
turn, to choose the edits, then the turns themselves, to apply them. It never holds the
texts of a conversation, however long.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What the edits cost. A turn that breaks off costs ``BROKEN_OFF`` more unless it is deleted.
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5
#: Turns searched at once; longer conversations are searched piece by piece.
PIECE = 64
WHITE_SPACE = " \t\n\v\f\r"
_START, _SYSTEM, _USER, _ASSISTANT = range(4)  # who spoke last
_COMPLETE = (_START, _ASSISTANT)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_REPORT = "gaps:bigint,blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string"
_FIELDS = [f.split(":")[0] for f in _REPORT.split(",")]
_REPORT_TYPE = pa.struct([(f, pa.string() if f == "audit" else pa.int64()) for f in _FIELDS])


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations of ``turns(conv_id, turn, role, text)``, one row per turn.

    Returns ``conv_id, position, edit, role, text, report``. Position 0 of every
    conversation holds its ``report`` and no turn: missing turn numbers (``gaps``), faulty
    turns by their first fault (``blank``, ``duplicate`` of an earlier one, ``truncated``,
    that is, without a closing mark), neighbours in an ``illegal`` order, the ``cost`` and
    the first letters of all edits (``audit``). Blank and duplicate turns are always
    deleted. Of equally cheap repairs the alphabetically first one is taken.

    Turns are taken by number, nulls first, then by role and text. A null text is blank, and
    a null or empty role fits nowhere. Null ids form one conversation. A conversation's
    rows stay together and in order. Other columns are ignored.
    """
    return _judged(turns).mapInArrow(
        _repair, f"conv_id {dict(turns.dtypes)['conv_id']}, position long, edit string, role string, text string, "
                 f"report struct<{_REPORT}>")


def repair_reports(turns: DataFrame) -> DataFrame:
    """``(conv_id, <report>, repaired_sha256)`` per conversation, for the same repair.

    The hash covers the repaired turns as ``role:text`` lines. The turns themselves are
    hashed as they are repaired and not kept.
    """
    return _judged(turns).mapInArrow(
        lambda batches: _digests(_repair(batches)),
        f"conv_id {dict(turns.dtypes)['conv_id']}, report struct<{_REPORT}>, repaired_sha256 string").select(
        "conv_id", "report.*", "repaired_sha256")


def _judged(turns: DataFrame) -> DataFrame:
    """Every turn twice, in order: its first letter and fault, then its role and text."""
    own = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    kept = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    fault = (F.when(kept == "", "b").when(F.col("copy") > 1, "d")
             .when(~F.right(kept, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-"))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    # Both windows and the sort find each conversation in one partition, so nothing moves again.
    twice = (own.withColumn("copy", F.row_number().over(same)).withColumn("place", F.row_number().over(order))
             .select("conv_id", "place", "turn", "role", "text", initial.alias("initial"), fault.alias("fault"),
                     F.explode(F.array(F.lit(False), F.lit(True))).alias("apply"))
             .sortWithinPartitions("conv_id", "apply", "place"))
    ready = F.col("apply")
    return twice.select("conv_id", "apply", "turn", "initial", "fault", F.when(ready, F.col("role")).alias("role"),
                        F.when(ready, F.col("text")).alias("text"))


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for turns with these initials and faults."""
    reached = {_START: (0, "")}
    last = max(len(initials) - 1, 0) // PIECE * PIECE
    for at in range(0, last, PIECE):
        piece = initials[at:at + PIECE], faults[at:at + PIECE]
        reached = {end: best for end in range(4) if (best := _best(reached, *piece, (end,)))}
    return _best(reached, initials[last:], faults[last:], _COMPLETE)


def _best(reached: dict, initials: str, faults: str, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """The cheapest, then alphabetically first way on from the states reached to one of ``ends``."""
    found = ((before, _search(initials, faults, start, ends)) for start, before in reached.items())
    return min(((cost + more[0], edits + more[1]) for (cost, edits), more in found if more), default=None)


@lru_cache(1 << 16)
def _search(initials: str, faults: str, start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """Iterative deepening A* over one piece; None where no edits lead to ``ends``."""
    n = len(initials)
    least = [0] * (n + 1)  # every faulty turn costs a deletion or more
    for i in reversed(range(n)):
        least[i] = least[i + 1] + (0 if faults[i] == "-" else min(DELETE, BROKEN_OFF) if faults[i] == "t" else DELETE)
    failed: dict[tuple[int, int], int] = {}

    def go(i: int, last: int, budget: int) -> str | None:
        if budget < max(least[i], failed.get((i, last), -1) + 1):
            return None
        if i == n and last in ends:
            return ""
        speaker = _ASSISTANT if last == _USER else _USER
        tries = [("D", DELETE, i + 1, last)] if i < n else []
        tries.append(("I", INSERT, i, speaker))
        if i < n and faults[i] in "-t":
            more = BROKEN_OFF if faults[i] == "t" else 0
            if initials[i] == _NAMES[speaker][0]:
                tries.append(("K", KEEP + more, i + 1, speaker))
            elif initials[i] == "s" and last == _START:
                tries.append(("K", KEEP + more, i + 1, _SYSTEM))
            tries.append(("R", REROLE + more, i + 1, speaker))
        for edit, cost, following, now in tries:
            rest = go(following, now, budget - cost)
            if rest is not None:
                return edit + rest
        failed[i, last] = budget
        return None

    # Deleting everything and inserting one exchange is always possible where anything is.
    for bound in range(least[0], DELETE * n + BROKEN_OFF + 2 * INSERT + 1):
        edits = go(0, start, bound)
        if edits is not None:
            return bound, edits
    return None


@lru_cache(1 << 12)
def _report(initials: str, faults: str) -> tuple:
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (*map(faults.count, "bdt"), illegal, *cheapest_edits(initials, faults))


class _Turns:
    """Applies the edits of the current conversation and collects the rows to return."""

    def __init__(self):
        self.rows: list[tuple] = []

    def begin(self, conv_id, report: tuple) -> None:
        self.conv_id, self.edits, self.at, self.position, self.last = conv_id, report[-1], 0, 0, ""
        self.rows.append((conv_id, 0, None, None, None, dict(zip(_FIELDS, report))))
        self._insert()

    def take(self, role, text) -> None:
        edit = self.edits[self.at]
        self.at += 1
        if edit != "D":
            self._add(edit, self._next() if edit == "R" else role, text)
        self._insert()

    def _insert(self) -> None:
        while self.edits[self.at:self.at + 1] == "I":
            self.at += 1
            self._add("I", self._next(), "")

    def _next(self) -> str:
        return "assistant" if self.last == "u" else "user"

    def _add(self, edit: str, role: str, text: str) -> None:
        self.position += 1
        self.last = role[0]
        self.rows.append((self.conv_id, self.position, edit, role, text, None))


def _repair(batches):
    """Turns arrive twice per conversation: to be judged, then to be edited."""
    out, judged, initials, faults = _Turns(), False, [], []
    for batch in batches:
        for conv_id, apply, turn, initial, fault, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not apply:
                if judged or not initials:
                    judged, initials, faults, first, before, distinct = False, [], [], turn, None, 0
                initials.append(initial)
                faults.append(fault)
                if turn is not None:
                    first = turn if first is None else first
                    distinct += turn != before
                    before = turn
                continue
            if not judged:
                judged = True
                gaps = 0 if before is None else before - first + 1 - distinct
                out.begin(conv_id, (gaps, *_report("".join(initials), "".join(faults))))
            out.take(role, text)
        if out.rows:
            columns = zip(*out.rows)
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string(), _REPORT_TYPE]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["conv_id", "position", "edit", "role", "text", "report"])
            out.rows = []


def _digests(batches):
    current, done = None, []
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv_id, position, _, role, text, report in zip(*(c.to_pylist() for c in batch.columns)):
            if position == 0:
                if current:
                    done.append(current)
                current = (conv_id, report, hashlib.sha256())
            else:
                current[2].update(f"{chr(10) if position > 1 else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        if done:
            yield _digest_batch(done, kind)
            done = []
    if current:
        yield _digest_batch([current], kind)


def _digest_batch(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, reports, hashes = zip(*done)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, kind), pa.array(reports, _REPORT_TYPE), pa.array([h.hexdigest() for h in hashes])],
        names=["conv_id", "report", "repaired_sha256"])
