"""Repairs against a search over all edits, on made-up conversations."""

from __future__ import annotations

import heapq
import random
import re

from orderlens.llm import repair


def cheapest(rows: list[tuple[str, str, bool, bool]]) -> tuple[int, str, tuple]:
    """Cost, audit and repaired turns of (role, text, must go, truncated) by best-first search over
    (cost, audit)."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, kept = heapq.heappop(queue)
        state = roles[:1] == "s", roles[-1:]
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, kept
        if (at, state) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, state))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role[0], (*kept, (role, ""))))
        if at < len(rows):
            role, text, goes, truncated = rows[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, kept))
            if not goes:
                heapq.heappush(queue, (cost + 3 * truncated, audit + "K", at + 1, roles + (role[:1] or "?"), (*kept, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + 3 * truncated, audit + "R", at + 1, roles + other[0], (*kept, (other, text))))
    raise AssertionError("no repair")


def expected(turns: list[tuple]) -> tuple:
    """Faults, cost, audit and repaired turns of one conversation of (turn, role, text)."""
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns),
                   key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    faults, rows, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, [], set()
    for _, role, text in turns:
        solid = re.sub("[ \t-\r]+$", "", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "" if solid[-1] in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        rows.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = [t for t, *_ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *faults.values(), illegal, *cheapest(rows))


def made_up(rng: random.Random) -> list[tuple]:
    texts = ["Yes.", "Why?", "cut off", "", " \n", None, "Ok! ", "é", "No.\n\t", " "]
    return [(rng.choice((None, *range(9))), rng.choice(("user", "assistant") * 4 + ("system", "tool", "", None)), rng.choice(texts) if rng.random() < .5 else f"{rng.random()}.")
            for _ in range(rng.randint(1, 9))]


def test_repairs_match_a_search(spark):
    rng = random.Random(2)
    talks = {i: made_up(rng) for i in range(400)}
    rows = [(i, *turn, "x") for i, turns in talks.items() for turn in turns] + [(None, 1, "user", "lost", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string")
    numbered = repair.numbered_turns(turns).cache()
    plans = repair.plan_repairs(numbered).cache()
    kept: dict = {}
    for r in sorted(repair.repaired_turns(numbered, plans).collect(), key=lambda r: (r.conv_id, r.step)):
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: (*r[1:8], tuple(kept.get(r.conv_id, ()))) for r in plans.collect()}
    assert found == {i: expected(turns) for i, turns in talks.items()}
    assert repair.plan_repairs(repair.numbered_turns(turns.limit(0))).count() == 0


def test_long_conversations_in_one_batch():
    rng = random.Random(4)
    codes = ["".join(rng.choice(repair._CODES) for _ in range(size)) for size in (0, 1, 300, 2, 5000, 0, 64)]
    names = {"u": "user", "a": "assistant", "s": "system", "o": "tool", "x": "user"}
    costs, lengths, edits, _ = repair.least_repairs(codes)
    audits = repair._EDITS[edits].tobytes().decode()
    for code, cost, length in zip(codes, costs, lengths):
        audit, audits = audits[:length], audits[length:]
        if len(code) <= 300:
            rows = [(names[c.lower()], "", c == "x", c.isupper()) for c in code]
            assert (cost, audit) == cheapest(rows)[:2]
        assert len(audit.replace("I", "")) == len(code)
    assert audits == ""
