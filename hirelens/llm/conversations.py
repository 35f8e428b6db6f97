"""Repair of conversations whose turns no longer alternate.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. Turns get lost, doubled, blanked, cut
off or mislabelled, so each conversation is aligned to this pattern with the
cheapest edits, as Wagner and Fischer align two strings. The pattern has one
string for each length. All of them end alike, so one table of costs counted
from the end serves every length, and only the band of cells that can still
beat a known repair is filled (Ukkonen). The edits of every equally cheap
length are then traced and compared.
"""

import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed package

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5  # costs; keeping a turn is free
FAR = 1 << 30
_SPACE = " \t\n\r\x0b\x0c"
FAULTS = ("blank", "duplicate", "truncated")
REPAIR = ("struct<gaps:long,blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string,"
          "turns:array<struct<role:string,text:string>>>")


def turn_faults(turns: list) -> str:
    """One letter for each ``(role, text)``: blank, duplicate, truncated or ``-`` for a sound turn."""
    seen, faults = set(), []
    for turn in turns:
        said = turn[1].rstrip(_SPACE)
        faults.append("b" if not said else "d" if turn in seen else "-" if said[-1] in ".!?" else "t")
        seen.add(turn)
    return "".join(faults)


def _known_repair(take: np.ndarray) -> int:
    """Cost of a repair found in one walk: take or delete each turn, complete the last pair."""
    cost, taken = 0, 0
    for user, assistant in take.tolist():
        step = assistant if taken % 2 else user
        if step <= DELETE:
            cost, taken = cost + step, taken + 1
        else:
            cost += DELETE
    return min(cost + INSERT * (taken % 2), DELETE * len(take))


@lru_cache(maxsize=1 << 16)
def cheapest_edits(initials: str, faults: str) -> tuple:
    """``(cost, audit)`` for turns given by the first letter of their role and their fault.

    The audit has one letter for each edit, in order: Keep, Rerole, Delete,
    Insert. Of equally cheap audits the least in ASCII order is taken.
    """
    n = len(initials)
    free = np.array([f in "-t" for f in faults], bool)  # blank and repeated turns must go
    extra = np.array([TRUNCATED * (f == "t") for f in faults], np.int64)
    # Cost of taking a turn as user (column 0) or assistant (column 1).
    take = np.array([[REROLE * (i != "u"), REROLE * (i != "a")] for i in initials], np.int64).reshape(n, 2) + extra[:, None]
    forced = DELETE * int((~free).sum())
    bound = _known_repair(take[free])
    # A cell (turn i, letters still to fill k) costs at least its surplus of turns or letters.
    low, high = -(bound // DELETE), bound // INSERT
    left = np.append(np.cumsum(free[::-1])[::-1], 0)
    shift = np.arange(low, high + 1)
    table = np.full((n + 1, len(shift) + 2), FAR, np.int64)  # one spare column at each end

    def fill(i, cells):
        k = left[i] + shift
        cells = np.where(k >= 0, cells, FAR)
        table[i, 1:-1] = np.minimum(np.minimum.accumulate(cells - INSERT * k) + INSERT * k, FAR)

    fill(n, np.where(shift == 0, 0, FAR))
    for i in range(n - 1, -1, -1):
        if not free[i]:
            table[i] = table[i + 1]
            continue
        k = left[i] + shift
        taken = np.where(k > 0, table[i + 1, 1:-1] + take[i, k % 2], FAR)
        fill(i, np.minimum(taken, table[i + 1, 2:] + DELETE))

    def cost(i, k):
        at = k - left[i] - low + 1
        return int(table[i, at]) if 0 < at <= len(shift) and k >= 0 else FAR

    # Every start: the pattern of k letters, or a system turn kept at i before it.
    starts = [(cost(0, k), -1, k) for k in range(0, left[0] + high + 1, 2)]
    gone = 0
    for i in range(n):
        if free[i] and initials[i] == "s":
            starts += [(gone + int(extra[i]) + cost(i + 1, k), i, k) for k in range(2, left[i + 1] + high + 1, 2)]
        gone += DELETE * int(free[i])
    best = min(starts)[0]

    def trace(system, k):
        edits = ["D" * system + "K"] if system >= 0 else []
        i = system + 1
        while i < n or k:
            now = cost(i, k)
            if i < n and (not free[i] or cost(i + 1, k) + DELETE == now):
                edits.append("D")
                i += 1
            elif k and cost(i, k - 1) + INSERT == now:
                edits.append("I")
                k -= 1
            else:
                edits.append("R" if initials[i] != "ua"[k % 2] else "K")
                i, k = i + 1, k - 1
        return "".join(edits)

    return best + forced, min(trace(system, k) for total, system, k in starts if total == best)


def apply_edits(turns: list, audit: str) -> list:
    """The repaired ``(role, text)`` turns."""
    taken = len(audit) - audit.count("D")
    rest, out = iter(turns), []
    for edit in audit:
        role = "assistant" if (taken - len(out)) % 2 else "user"
        if edit == "I":
            out.append((role, ""))
            continue
        turn = next(rest)
        if edit != "D":
            out.append(turn if edit == "K" else (role, turn[1]))
    return out


def repair_turns(numbers: list, turns: list) -> dict:
    """Faults, edits and repaired turns of one conversation, given in order."""
    faults, initials = turn_faults(turns), [role[:1] for role, _ in turns]
    known = {n for n in numbers if n is not None}
    cost, audit = cheapest_edits("".join(i or " " for i in initials), faults)
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{name: faults.count(name[0]) for name in FAULTS},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "turns": [{"role": r, "text": t} for r, t in apply_edits(turns, audit)]}


def _repair_column(turns: str) -> Column:

    def repair(lists: pa.Array) -> pa.Array:
        rows, ends = lists.flatten(), np.cumsum([0, *lists.value_lengths().to_pylist()])
        numbers = rows.field("turn").to_pylist()
        said = list(zip(rows.field("role").to_pylist(), rows.field("text").to_pylist()))
        out = [repair_turns(numbers[a:b], said[a:b]) for a, b in zip(ends, ends[1:])]
        return pa.array(out, pa.struct([
            *[(name, pa.int64()) for name in ("gaps", *FAULTS, "illegal", "cost")], ("audit", pa.string()),
            ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]))

    return F.arrow_udf(repair, REPAIR)(F.col(turns))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` with its faults, edits and repaired turns, for rows ``conv_id, turn, role, text``.

    Turns count in the order of ``turn`` (nulls first), then role, then text; a null role or
    text reads as one space. ``gaps`` counts missing turn numbers, ``blank``,
    ``duplicate`` and ``truncated`` the turns with that as first fault, and
    ``illegal`` the neighbours whose roles may not follow each other. Other
    columns are ignored. A conversation is one training sample: one task
    holds all of its turns, and rows of null ``conv_id`` form one.
    """
    told = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                    F.coalesce("text", F.lit(" ")).alias("text"))
    grouped = turns.select("conv_id", told.alias("told")).groupBy("conv_id").agg(F.sort_array(F.collect_list("told")).alias("told"))
    return grouped.select("conv_id", _repair_column("told").alias("r")).select("conv_id", "r.*")
