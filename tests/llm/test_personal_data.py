"""Personal data scan against plain patterns and held-out examples. All data of persons is made up for the tests."""

import random
import re

from hirelens.llm.personal_data import KINDS, find_personal_data, find_spans, made_examples, plain_spans, trained_field

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_patterns(text):
    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            total = sum(int(d) if n % 2 == 0 else sum(divmod(2 * int(d), 10)) for n, d in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return sorted((m.start(), KINDS.index(kind), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if holds(kind, m.group()))


def test_plain_spans_are_those_of_the_patterns():
    rng = random.Random(9)
    pieces = ["a", "Ab", "@", "@", ".", ".", "-", " ", "+", "+1", "(", ")", "_", "é", "0", "25", "255", "256", "4111", "1111", "\n", "%", "10.0.0.1", "x@y.z"]
    for _ in range(20000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 22)))
        assert plain_spans(text) == by_patterns(text), text


def test_held_out_examples():
    field = trained_field()
    right = wrong = missed = 0
    for text, truth in made_examples(300, seed=99):
        found = set(field.spans(text))
        right, wrong, missed = right + len(found & set(truth)), wrong + len(found - set(truth)), missed + len(set(truth) - found)
    assert right >= 0.95 * (right + missed) and wrong <= 0.05 * right


def test_texts_without_personal_data_and_long_ones():
    field = trained_field()
    for text in ("", "We met at noon.", "Founded 1998, 12 rooms, version 2.10.3", "x" * 200_000, "a" * 200_000 + "@", "1 " * 3000):
        assert find_spans(text, field)[1] == []
    text = "é" * 150_000 + " call (555) 010-4477 or ann (at) mail (dot) com " + "y" * 150_000 + " 10.1.2.3"
    plain, learned = find_spans(text, field)
    assert [text[a:b] for a, _, b in learned] == ["(555) 010-4477", "ann (at) mail (dot) com"]
    assert [text[a:b] for a, _, b in plain] == ["10.1.2.3"]


def test_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "mail ann@mail.org", "x"), (3, "mail ann@mail.org", "x"), (None, "+1 555 010 4477", None)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, plain string")).collect()
    assert sorted((r.doc_id or 0, [tuple(s) for s in r.plain], r.learned) for r in found) == [
        (0, [(0, 3, 15)], []), (1, [], []), (2, [], []), (3, [(5, 0, 17)], []), (3, [(5, 0, 17)], [])]
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
