"""Repair conversations whose turns do not alternate as a chat model expects.

A sound conversation is empty, or an optional system turn followed by one or more
pairs of a user and an assistant turn.  Turns may be kept, given the other role,
deleted or inserted, each at a price, and the cheapest list of edits is wanted; of
equally cheap ones, the first in the alphabet of their initials.

The cost of what is still to do depends on the rest of the conversation, so costs
are worked out backwards: for each turn, one number per state that the repaired
conversation may be in.  These numbers are kept only at every square root of n
turns.  Walking forward, one block of them at a time is worked out again, and each
turn takes the first edit that loses nothing.

A conversation is never held in memory.  Its turns arrive twice, in the same order:
first as one byte each, which is all that the costs depend on, then with their
texts, which pass by.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.words import text_slices

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
INITIALS = "uas"
NO_FAULT, IS_BLANK, IS_DUPLICATE, IS_TRUNCATED = range(4)
WHITE_SPACE = " \t\n\x0b\x0c\r"

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_NEXT_ROLE = ("user", "user", "assistant", "user")
_NEXT = (2, 2, 3, 2)
_KEPT = ({0: 2, 2: 1}, {0: 2}, {1: 3}, {0: 2})
_AT_END = (0, INSERT * 2, INSERT, 0)
REPORT_SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired_sha256 string"
)
REPAIRED_SCHEMA = "conv_id bigint, step bigint, edit string, turn bigint, role string, text string"

Costs = tuple[int, ...]


class _Before(dict):
    """Costs before a turn from its code and the costs after it, both less their
    smallest, and by how much the smallest has grown.  Few cases occur."""

    def __missing__(self, key: tuple[int, Costs]) -> tuple[Costs, int]:
        code, after = key
        initial, fault = divmod(code, 4)
        extra = TRUNCATED if fault == IS_TRUNCATED else 0
        costs = [DELETE + x for x in after]
        if fault in (NO_FAULT, IS_TRUNCATED):
            for state in range(4):
                costs[state] = min(costs[state], extra + REROLE + after[_NEXT[state]])
                if initial in _KEPT[state]:
                    costs[state] = min(costs[state], extra + after[_KEPT[state][initial]])
        for state in (2, 3, 2, 1, 0):
            costs[state] = min(costs[state], INSERT + costs[_NEXT[state]])
        least = min(costs)
        self[key] = found = tuple(x - least for x in costs), least
        return found


class _Edits(dict):
    """What to do at a turn, by its code, the costs after it and the state before
    it: edits with the role that they give, and the state after them."""

    def __init__(self, before: _Before):
        self.before = before

    def __missing__(self, key: tuple[int, Costs, int]) -> tuple[list[tuple[str, str | None]], int]:
        code, after, state = key
        costs, grown = self.before[code, after]
        initial, fault = divmod(code, 4)
        extra = TRUNCATED if fault == IS_TRUNCATED else 0
        edits: list[tuple[str, str | None]] = []
        while True:
            left, kept = costs[state] + grown, _KEPT[state].get(initial)
            if left == DELETE + after[state]:
                edits.append(("D", None))
            elif costs[state] == INSERT + costs[_NEXT[state]]:
                edits.append(("I", _NEXT_ROLE[state]))
                state = _NEXT[state]
                continue
            elif fault in (NO_FAULT, IS_TRUNCATED) and kept is not None and left == extra + after[kept]:
                edits.append(("K", None))
                state = kept
            else:
                edits.append(("R", _NEXT_ROLE[state]))
                state = _NEXT[state]
            self[key] = edits, state
            return self[key]


def cheapest_edits(codes: bytes) -> tuple[int, Iterator[list[tuple[str, str | None]]]]:
    """The least cost, and the edits of each turn in order: those inserted before
    it and its own.  A last list has what is inserted at the end.

    A code is four times the place of the role's initial in ``INITIALS`` (3: none of
    them) plus the fault.
    """
    before = _Before()
    edits, n = _Edits(before), len(codes)
    width = math.isqrt(n) + 1
    # costs[b] are those at turn b * width, or at the end.
    costs, total, at = {-(-n // width): _AT_END}, 0, _AT_END
    for i in range(n - 1, -1, -1):
        at, grown = before[codes[i], at]
        total += grown
        if i % width == 0:
            costs[i // width] = at

    def walk() -> Iterator[list[tuple[str, str | None]]]:
        state = 0
        for b in range(-(-n // width)):
            block = codes[b * width : (b + 1) * width]
            after = [costs[b + 1]]
            for code in reversed(block[1:]):
                after.append(before[code, after[-1]][0])
            for code in block:
                found, state = edits[code, after.pop(), state]
                yield found
        last = []
        while _AT_END[state]:
            last.append(("I", _NEXT_ROLE[state]))
            state = _NEXT[state]
        yield last

    return total + at[0], walk()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in text_slices(batches):
        yield from zip(*(x.to_pylist() for x in batch.columns), strict=True)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(x.split() for x in schema.split(", ")), strict=True)
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(x, kinds[t]) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=list(names))


def _facts(turns: Iterator[tuple]) -> tuple[bytearray, list[int]]:
    """The codes of a conversation's turns and its gaps in turn numbers."""
    codes, first, last, distinct = bytearray(), None, None, 0
    for _, _, turn, _, _, code in turns:
        codes.append(code)
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
    return codes, [last - first + 1 - distinct if distinct else 0]


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: list[tuple] = []
    for (conv_id, later), turns in itertools.groupby(_rows(batches), itemgetter(0, 1)):
        if not later:
            codes, facts = _facts(turns)
            facts += [sum(x % 4 == fault for x in codes) for fault in (IS_BLANK, IS_DUPLICATE, IS_TRUNCATED)]
            facts.append(sum((INITIALS + " ")[a // 4] + (INITIALS + " ")[b // 4] not in ("su", "ua", "au") for a, b in itertools.pairwise(codes)))
            cost, steps = cheapest_edits(codes)
            continue
        audit, digest, separator = bytearray(), hashlib.sha256(), ""
        for own, step in itertools.zip_longest(((x[3], x[4]) for x in turns), steps):
            for edit, role in step:
                audit += edit.encode()
                if edit != "D":
                    digest.update(f"{separator}{role or own[0]}:{'' if edit == 'I' else own[1]}".encode())
                    separator = "\n"
        done.append((conv_id, *facts, cost, audit.decode(), digest.hexdigest()))
        if len(done) == 1000:
            yield _batch(done, REPORT_SCHEMA)
            done = []
    if done:
        yield _batch(done, REPORT_SCHEMA)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done, size = [], 0
    for (conv_id, later), turns in itertools.groupby(_rows(batches), itemgetter(0, 1)):
        if not later:
            steps = cheapest_edits(_facts(turns)[0])[1]
            continue
        number = itertools.count()
        for own, step in itertools.zip_longest((x[2:5] for x in turns), steps):
            for edit, role in step:
                turn, text = (None, "") if edit == "I" else (own[0], own[2])
                done.append((conv_id, next(number), edit, turn, role or own[1], text))
                size += len(text) + 50
            if size > 1 << 22:
                yield _batch(done, REPAIRED_SCHEMA)
                done, size = [], 0
    if done:
        yield _batch(done, REPAIRED_SCHEMA)


def _turns_twice(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in one task, in order: as codes, then with texts."""
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit(" ")) for x in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    # Order among turns with the same number, without sending texts twice.
    rows = rows.withColumns({"head": F.left("text", F.lit(64)), "digest": F.md5(F.col("text").cast("binary"))})
    order = ["turn", "role", "head", "digest"]
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(last == "", IS_BLANK).when(~last.isin(".", "!", "?"), IS_TRUNCATED).otherwise(NO_FAULT)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    initial = F.coalesce(*(F.when(F.startswith("role", F.lit(x)), i) for i, x in enumerate(INITIALS)), F.lit(3))
    codes = rows.select("conv_id", *order, fault.alias("fault"), initial.alias("initial")).withColumn("repeated", seen)
    fault = F.when((F.col("fault") != IS_BLANK) & F.col("repeated"), IS_DUPLICATE).otherwise(F.col("fault"))
    codes = codes.withColumns({"later": F.lit(False), "text": F.lit(None).cast("string"), "code": F.col("initial") * 4 + fault})
    texts = rows.withColumns({"later": F.lit(True), "code": F.lit(0), "repeated": F.lit(False)})
    columns = ["conv_id", "later", *order, "repeated", "text", "code"]
    both = codes.select(columns).union(texts.select(columns)).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", "later", *order, "repeated").select("conv_id", "later", "turn", "role", "text", "code")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, step, edit, turn, role, text``: every turn with what is done to
    it, and every inserted one, in order of ``step`` within the conversation.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted, with
    an empty text and no ``turn``); without the D rows, the conversation is sound.
    Blank turns, and those whose role and text came before, are always deleted.  A
    turn that does not end in ``.``, ``!`` or ``?`` costs extra if it stays.

    Turns are ordered by ``turn``, null first, then role and text (its first 64
    characters, then its digest).  A null role or text counts as one space, so it
    is no known role and blank.  Rows without ``conv_id`` form one conversation.
    Other columns are ignored.  An empty table gives no rows.
    """
    return _turns_twice(turns).mapInArrow(_repaired, REPAIRED_SCHEMA)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and what ``repair_conversations`` does.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated``
    count turns by their first fault, ``illegal`` neighbours whose roles may not
    follow each other.  ``audit`` has the initials of all edits, and
    ``repaired_sha256`` covers ``role:text`` of the repaired turns, one to a line.
    """
    return _turns_twice(turns).mapInArrow(_report, REPORT_SCHEMA)
