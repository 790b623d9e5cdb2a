"""Cheapest repair of broken conversations, with an audit of the edits.

A repaired conversation may open with one system turn; then user and assistant turns alternate,
the assistant having the last word. Each turn is kept, given another role or deleted, and empty
turns may be inserted. Equally cheap repairs are told apart by their audit, the edits' initials in
order: the least one in ASCII order counts.

A backward pass finds the lowest cost from every node (a turn and the role before it) to the end. The
arcs that reach this cost form a graph in which every path is a cheapest repair. Its arcs are ranked by
the least audit that starts with them, first by one letter, then by two, four and so on: the rank of an
arc and that of the best arc where it ends make up the rank for twice the length. The pointers doubled
on the way then give all letters of the least path at once, whatever the length of a conversation. Turns
travel to this step as one letter each. One conversation is planned in one task, in memory of
about one kilobyte for each turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
BLANKS = " \t\n\x0b\f\r"

_NEVER = 1 << 40
_EDITS = np.frombuffer(b" DIKR", np.uint8)          # in ASCII order; the blank ends an audit
_START, _SYSTEM, _USER, _ASSISTANT = range(4)       # the role before a node
_ROLES = np.array([None, None, "user", "assistant"], object)
_NEXT = np.array([_USER, _USER, _ASSISTANT, _USER])  # the role that a new or changed turn takes
#: A turn as a letter: its role's initial (o: any other role), in upper case if truncated; x: must go.
_CODES = "xoOuUaAsS"
_END = len(_CODES)


def _edit_tables() -> tuple[np.ndarray, np.ndarray]:
    """Cost and following role by edit, kind of turn and role before it."""
    cost = np.full((len(_EDITS), len(_CODES) + 1, 4), _NEVER)
    following = np.zeros_like(cost)
    for kind, code in enumerate(_CODES):
        extra = TRUNCATED if code.isupper() else 0
        for before in range(4):
            cost[1, kind, before], following[1, kind, before] = DELETE, before
            if code == "x":
                continue
            cost[4, kind, before], following[4, kind, before] = REROLE + extra, _NEXT[before]
            role = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}.get(code.lower())
            if role == _NEXT[before] or (role == _SYSTEM and before == _START):
                cost[3, kind, before], following[3, kind, before] = KEEP + extra, role
    cost[2], following[2] = INSERT, _NEXT
    return cost, following


_COST, _FOLLOWING = _edit_tables()


def _lowest_costs(kinds: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Lowest cost from each turn and role before it to the end of the conversation."""
    costs = np.full((len(kinds), 4), _NEVER)
    longest_first = ends[np.argsort(-sizes, kind="stable")]
    active = np.searchsorted(np.sort(-sizes), -np.arange(sizes.max(initial=0) + 1), "right")
    for back, count in enumerate(active):  # all conversations at once, from their ends
        rows = longest_first[:count] - back
        if back == 0:
            costs[rows] = [0, _NEVER, _NEVER, 0]
        else:
            for edit in (1, 3, 4):
                heads = _FOLLOWING[edit][kinds[rows]]
                through = _COST[edit][kinds[rows]] + costs[(rows + 1)[:, None], heads]
                costs[rows] = np.minimum(costs[rows], through)
        for _ in range(2):  # a third insertion would come back to the same role
            costs[rows] = np.minimum(costs[rows], INSERT + costs[rows][:, _NEXT])
    return costs


def least_repairs(conversations: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For conversations given as letters (see ``_CODES``): their costs, the lengths of their audits, and
    for all edits in order the initial and the role before and after, as one node number each."""
    sizes = np.array([len(c) for c in conversations], np.int64)
    ends = np.cumsum(sizes + 1) - 1
    numbers = np.zeros(256, np.int64)
    numbers[list(f"{_CODES}.".encode())] = range(len(_CODES) + 1)
    kinds = numbers[np.frombuffer("".join(f"{c}." for c in conversations).encode(), np.uint8)]
    costs = _lowest_costs(kinds, ends, sizes)

    # The arcs of cheapest repairs, by node and letter. Finished conversations lead to themselves.
    rows, before = np.divmod(np.arange(costs.size), 4)
    tails, letters, heads = [], [], []
    for edit in range(len(_EDITS)):
        if edit == 0:
            there, head = (kinds[rows] == _END) & (costs.ravel() == 0), np.arange(costs.size)
        else:
            head = (rows + (edit != 2)) * 4 + _FOLLOWING[edit][kinds[rows], before]
            cost = _COST[edit][kinds[rows], before] + costs.ravel()[np.minimum(head, costs.size - 1)]
            there = (cost == costs.ravel()) & (cost < _NEVER)
        tails.append(np.flatnonzero(there))
        heads.append(head[there])
        letters.append(np.full(len(tails[-1]), edit))
    tail, rank, end = map(np.concatenate, (tails, letters, heads))
    letter, first_end = rank, end

    starts = (ends - sizes) * 4 + _START
    jumps, initial = [], np.zeros(costs.size, np.int64)
    while True:
        order = np.lexsort((rank, tail))
        best = np.zeros(costs.size, np.int64)
        best[tail[order[::-1]]] = order[::-1]  # the arc of the lowest rank is written last
        if not jumps:
            initial = letter[best]
        jumps.append(end[best].astype(np.int32))
        if (initial[jumps[-1][starts]] == 0).all():
            break
        following = best[end]
        rank = np.unique(rank * (rank.max() + 1) + rank[following], return_inverse=True)[1]
        end = end[following]

    lengths, node = np.zeros(len(starts), np.int64), starts.copy()
    for level in reversed(range(len(jumps))):
        ahead = jumps[level][node]
        inside = initial[ahead] > 0
        node, lengths = np.where(inside, ahead, node), lengths + (inside << level)
    lengths += initial[starts] > 0
    nodes = np.repeat(starts, lengths)
    steps = np.arange(len(nodes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    for level, jump in enumerate(jumps):
        nodes = np.where(steps >> level & 1, jump[nodes], nodes)
    return costs.ravel()[starts], lengths, initial[nodes], nodes


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch["codes"].to_pylist()
        costs, lengths, edits, nodes = least_repairs(codes)
        offsets = np.append(0, np.cumsum(lengths))
        letters = _EDITS[edits].tobytes().decode()
        first_rows = np.cumsum([0, *(len(c) + 1 for c in codes[:-1])])
        positions = nodes // 4 - np.repeat(first_rows, lengths) + 1
        changed = (edits == 2) | (edits == 4)
        made = pa.StructArray.from_arrays([
            pa.array(list(letters), pa.string()), pa.array(positions, pa.int32(), mask=edits == 2),
            pa.array(np.where(changed, _ROLES[_NEXT[nodes % 4]], None), pa.string())], ["edit", "position", "role"])
        columns = {name: batch[name] for name in batch.schema.names if name != "codes"}
        yield pa.record_batch(columns | {
            "cost": costs, "audit": [letters[a:b] for a, b in zip(offsets, offsets[1:])],
            "edits": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), made)})


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation in order, with what is wrong with them: conv_id, position, turn,
    role, text, fault.

    Turns go by number, those without one first, and by role and text where numbers are equal. The first
    of these faults counts: ``blank`` (no text but white space), ``duplicate`` (role and text stood
    earlier), ``truncated`` (no full stop, exclamation or question mark at the end). A NULL role or text is
    one space. Rows without a conversation are left out.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.withColumn("position", F.row_number().over(in_order))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    trimmed = F.rtrim("text", F.lit(BLANKS))
    return rows.select("*", F.when(trimmed == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
                       .when(~F.substring(trimmed, -1, 1).isin(*".!?"), "truncated").alias("fault"))


def plan_repairs(numbered: DataFrame) -> DataFrame:
    """One row for each conversation of ``numbered_turns``: conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit, edits.

    ``gaps`` counts missing turn numbers between the first and the last, ``illegal`` neighbouring turns whose
    roles may not follow each other. Keeping a turn is free, another role costs 3, deleting 4 and
    inserting 3; blank and duplicate turns must go, and a truncated turn that stays costs 3 more.
    """
    in_order = Window.partitionBy("conv_id").orderBy("position")
    initial = F.substring("role", 1, 1)
    marked = numbered.select("*", initial.alias("initial"), F.lag(initial).over(in_order).alias("before"),
                             F.lag("turn").over(in_order).alias("turn_before"))
    known = F.when(F.col("initial").isin("u", "a", "s"), F.col("initial")).otherwise("o")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known))
            .otherwise(known))
    marked = marked.withColumn("code", code)
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    illegal = F.col("before").isNotNull() & ~F.concat("before", "initial").isin("su", "ua", "au")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn)
    found = marked.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if(illegal).alias("illegal"),
        F.expr("listagg(code, '') WITHIN GROUP (ORDER BY position)").alias("codes"))
    kind = numbered.schema["conv_id"].dataType.simpleString()
    return found.mapInArrow(_plan, (
        f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, edits array<struct<edit: string, position: int, role: string>>"))


def repaired_turns(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after repair: conv_id, step, edit, role, text. ``step`` orders them."""
    edits = plans.select("conv_id", F.posexplode("edits").alias("step", "made")).where("made.edit != 'D'")
    edits = edits.select("conv_id", "step", "made.edit", "made.position", F.col("made.role").alias("new_role"))
    return edits.join(numbered.select("conv_id", "position", "role", "text"), ["conv_id", "position"], "left").select(
        "conv_id", "step", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
