"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import heapq
import random

from hirelens.llm.conversations import cheapest_edits, repair_conversations


def by_search(initials, faults):
    """Least ``(cost, audit)`` by trying every edit in order of cost; states are what may follow next."""
    follows = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("user", "a"): "done", ("done", "u"): "user"}
    heap, closed = [(0, "", 0, "start")], set()
    while heap:
        cost, audit, at, state = heapq.heappop(heap)
        if at == len(initials) and state in ("start", "done"):
            return cost, audit
        if (at, state) in closed:
            continue
        closed.add((at, state))
        moves = [(5, "I", 0, follows.get((state, letter))) for letter in "ua"]
        if at < len(initials):
            moves.append((2, "D", 1, state))
            if faults[at] in "-t":
                late = 5 * (faults[at] == "t")
                moves.append((late, "K", 1, follows.get((state, initials[at]))))
                moves += [(late + 1, "R", 1, follows.get((state, letter))) for letter in "ua"]
        for step, edit, ahead, after in moves:
            if after:
                heapq.heappush(heap, (cost + step, audit + edit, at + ahead, after))


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(3)
    for _ in range(4000):
        n = rng.randrange(0, 10)
        initials = "".join(rng.choice("suauax ") for _ in range(n))
        faults = "".join(rng.choice("-----tbd") for _ in range(n))
        assert cheapest_edits(initials, faults) == by_search(initials, faults), (initials, faults)


def test_long_conversation():
    rng = random.Random(4)
    initials = "".join(rng.choice("ua") for _ in range(600))
    faults = "".join(rng.choice("-------tbd") for _ in range(600))
    assert cheapest_edits(initials, faults) == by_search(initials, faults)


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 1, "system", "Be kind.", "x"), (1, 2, "user", "Hi?", "x"), (1, 3, "assistant", "Hello.", "x"),
        (2, 1, "user", "One.", "x"), (2, 4, "user", "Two.", "x"), (2, 4, "user", "Two.", "x"), (2, 9, "assistant", "cut of", "x"),
        (3, None, None, None, None), (3, None, "user", "", None),
        (4, 1, "assistant", "Alone.", "x"),
    ]
    found = {r.conv_id: r for r in repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")).collect()}
    pick = lambda i, *names: tuple(found[i][n] for n in names)
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert pick(1, *names) == (0, 0, 0, 0, 0, 0, "KKK")
    assert pick(2, *names) == (6, 0, 1, 1, 2, 5, "KRDD")
    assert [tuple(t) for t in found[2].turns] == [("user", "One."), ("assistant", "Two.")]
    assert pick(3, *names) == (0, 2, 0, 0, 1, 4, "DD") and found[3].turns == []
    assert pick(4, *names) == (0, 0, 0, 0, 0, 2, "D")
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair_conversations(empty).count() == 0
