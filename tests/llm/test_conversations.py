"""Conversation repair against a search over all lists of edits."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from heapq import heappop, heappush

from crashlens.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report

STEPS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _best(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """Cheapest edits by Dijkstra's search, ties by the text of their initials."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, last = heappop(heap)
        if i == len(initials) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in "ua":
            if role in STEPS[last]:
                heappush(heap, (cost + 3, audit + "I", i, role))
        if i < len(initials):
            heappush(heap, (cost + 4, audit + "D", i + 1, last))
            if faults[i] in (None, "truncated"):
                extra = 3 if faults[i] else 0
                if initials[i] and initials[i] in STEPS[last]:
                    heappush(heap, (cost + extra, audit + "K", i + 1, initials[i]))
                for role in "ua":
                    if role in STEPS[last]:
                        heappush(heap, (cost + 3 + extra, audit + "R", i + 1, role))


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(1)
    names = [None, "blank", "duplicate", "truncated"]
    for _ in range(3000):
        n = rng.choice([0, 1, 2, 3, 5, 9, 17])
        initials = rng.choices(["u", "a", "s", "x"], [4, 4, 1, 1], k=n)
        faults = rng.choices(range(4), [6, 1, 1, 1], k=n)
        codes = bytes("uasx".index(x) * 4 + y for x, y in zip(initials, faults, strict=True))
        cost, steps = cheapest_edits(codes)
        assert (cost, "".join(e for step in steps for e, _ in step)) == _best(initials, [names[x] for x in faults])


def test_report_and_repaired_turns(spark):
    rng = random.Random(2)
    # Made-up turns with blank, repeated and cut texts, odd roles and shared numbers.
    texts = ["Yes.", "No!", "and then", "", " \n", None, "Why? \t", "é.", "end.x", " ", "long " * 400 + "."]
    rows = [(rng.choice([1, 2, 3, 4, None]), rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "system", None, "", "tool"]), rng.choice(texts), 1) for _ in range(150)]
    rows += [(9, i, "user" if i % 2 == 0 else "assistant", f"turn {i}.", 1) for i in range(0, 600)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, code int").repartition(5)
    expected, repaired = {}, defaultdict(list)
    groups = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        groups[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    for conv, own in groups.items():
        own.sort(key=lambda x: (*x[:3], x[3][:64], hashlib.md5(x[3].encode()).hexdigest()))
        seen, faults = set(), []
        for _, _, role, text in own:
            last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
            faults.append("blank" if not last else "duplicate" if (role, text) in seen else None if last[0] in ".!?" else "truncated")
            seen.add((role, text))
        initials = [x[2][:1] for x in own]
        cost, audit = _best(initials, faults)
        numbers = {x[1] for x in own if x[0]}
        last, left = "", iter(own)
        for edit in audit:
            _, _, role, text = next(left) if edit != "I" else (0, 0, "", "")
            if edit != "D":
                new = role if edit == "K" else {"u": "user", "a": "assistant"}[STEPS[last][-1]]
                last = new[0]
                repaired[conv].append((new, text))
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        digest = hashlib.sha256("\n".join(f"{a}:{b}" for a, b in repaired[conv]).encode()).hexdigest()
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        expected[conv] = (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)
    assert {r[0]: tuple(r)[1:] for r in repair_report(turns).collect()} == expected
    got = defaultdict(list)
    for r in sorted(repair_conversations(turns).collect(), key=lambda r: r.step):
        if r.edit != "D":
            got[r.conv_id].append((r.role, r.text))
    assert got == {k: v for k, v in repaired.items() if v}
    assert repair_report(turns.limit(0)).count() == repair_conversations(turns.limit(0)).count() == 0
