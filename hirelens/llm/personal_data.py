"""Personal data in texts: mail addresses, IP addresses, card and phone numbers.

Plain patterns find what is written in the usual way. People also write a
phone number without its country code or a mail address with "(at)", and much
else in a text is made of digits. These cases are told apart by a semi-Markov
conditional random field: it scores whole candidate spans, by features that no
single word shows (how the digits are grouped, whether the checksum holds, what
stands around), and picks the best division of a stretch of text into spans
and their kinds at once. Spans are bounded in length, so the search takes time
in proportion to the text.

The field is trained on examples made up by rule, or on a user's own.
Positions count code points, with exclusive ends.
"""

import random
import re
import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed package

KINDS = ("email", "ip", "card", "phone")
MOST_UNITS = 16  # words and signs in a span
CONTEXT = 48  # characters searched on either side of a digit or at sign

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]|[\[(] ?at ?[\])]")
_UNIT = re.compile(r"[^\W_]+|[^\w\s]|_")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def checksum_holds(digits: str) -> bool:
    """Luhn's check of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str):
    """As one pattern over the whole text would find them, but in time proportional to its length."""
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        done = at = domain.end() if domain else at + 1


def plain_spans(text: str) -> list:
    """``(start, kind, stop)`` of everything in its usual writing, sorted; ``kind`` is a position in ``KINDS``."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m.group().split("."))]
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m.group())
            if least <= len(digits) <= most and (kind == 3 or checksum_holds(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


# Candidate spans and their features ---------------------------------------------------

CUES = {"phone": "phone tel telephone call mobile cell fax reach", "card": "card visa mastercard credit debit", "ip": "ip host server ping",
        "email": "mail email contact write", "other": "on version order isbn price total page id since from"}
_CUE = {word: name for name, words in CUES.items() for word in words.split()}


def _features(text: str, start: int, stop: int, before: list) -> list:
    """What can be said of ``text[start:stop]`` as a whole; ``before`` holds the two words in front."""
    span = text[start:stop]
    groups = [g for g in _NOT_DIGIT.split(span) if g]
    digits = "".join(groups)
    letters = sum(c.isalpha() for c in span)
    mail = re.fullmatch(r"[^\s@()\[\]]+ ?(@|[\[(] ?at ?[\])]) ?[^\s@()\[\]]+( ?([\[(] ?dot ?[\])]|\.) ?[^\s@()\[\]]+)*", span)
    out = ["any", "digits " + str(min(len(digits), 20)), "groups " + "-".join(str(min(len(g), 9)) for g in groups[:6]),
           "signs " + "".join(sorted(set(_UNIT.sub(lambda m: "" if m.group().isalnum() else m.group(), span))))[:6],
           "letters" if letters else "no letters", "mail" if mail else "no mail"]
    if mail:
        out.append("whole host" if re.search(r"(\.|dot ?[\])] ?)[A-Za-z]{2,}$", span) else "half host")
    if 12 <= len(digits) <= 19 and not letters:
        out.append("checksum holds" if checksum_holds(digits) else "checksum fails")
    if len(groups) == 4 and not letters:
        out.append("bytes" if all(len(g) < 4 and int(g) < 256 for g in groups) else "no bytes")
    out += ["opens " + span[0] if not span[0].isalnum() else "opens plain"]
    # A span that goes on beyond its ends is a piece of something else.
    for name, near in (("left", text[max(start - 1, 0):start]), ("right", text[stop:stop + 2])):
        if near and not near[0].isspace():
            out.append(f"{name} {near[0] if not near[0].isalnum() else 'word'}{'+' if near[1:].isalnum() else ''}")
    return out + sorted({f"cue {_CUE[w]}" for w in before if w in _CUE})


def candidates(text: str) -> tuple:
    """Units of the text as ``(start, stop)`` and candidate spans as ``(first, after, features)`` in units."""
    units = [m.span() for m in _UNIT.finditer(text)]
    words = [text[a:b].lower() for a, b in units]
    telling = [w[0].isdigit() or w in ("@", "at") or any(c.isdigit() for c in w) for w in words]
    held = np.cumsum([0, *telling])
    spans = []
    for i, first in enumerate(words):
        if first[0].isalnum() or first in "+(":
            cues = [w for w in words[max(i - 4, 0):i] if w.isalpha()][-2:]
            for j in range(i + 1, min(i + MOST_UNITS, len(words)) + 1):
                if held[j] > held[i] and words[j - 1][0].isalnum() | (words[j - 1] == ")") and "\n" not in text[units[i][0]:units[j - 1][1]]:
                    spans.append((i, j, _features(text, units[i][0], units[j - 1][1], cues)))
    return units, spans


# The field ---------------------------------------------------------------------------

class SpanField:
    """Weights of span features, and of kinds that follow each other directly.

    State 0 is text between spans; state k + 1 is a span of kind k.
    """

    def __init__(self):
        self.rows = {}  # feature: its row in weights
        self.weights = np.zeros((0, len(KINDS)))
        self.follow = np.zeros((len(KINDS) + 1, len(KINDS)))

    def scores(self, features: list) -> np.ndarray:
        return self.weights[[self.rows[f] for f in features if f in self.rows]].sum(axis=0)

    def spans(self, text: str) -> list:
        """The best division of ``text`` as ``(start, kind, stop)``."""
        units, offered = candidates(text)
        ending = {}
        for i, j, features in offered:
            scores = self.scores(features)
            if scores.max() > 0:  # a span that loses to plain text is never part of the best division
                ending.setdefault(j, []).append((i, scores))
        best, back = np.full((len(units) + 1, len(KINDS) + 1), -np.inf), {}
        best[0, 0] = 0
        for j in range(1, len(units) + 1):
            best[j, 0], back[j, 0] = best[j - 1].max(), (j - 1, int(best[j - 1].argmax()))
            for i, scores in ending.get(j, ()):
                ways = best[i][:, None] + self.follow
                total = scores + ways.max(axis=0)
                for kind in np.flatnonzero(total > best[j, 1:]):
                    best[j, kind + 1], back[j, kind + 1] = total[kind], (i, int(ways[:, kind].argmax()))
        out, at = [], (len(units), int(best[-1].argmax()))
        while at[0]:
            before = back[at]
            if at[1]:
                out.append((units[before[0]][0], at[1] - 1, units[at[0] - 1][1]))
            at = before
        return out[::-1]

    def fit(self, examples: list, passes: int = 5, rate: float = 0.5, keep: float = 1e-3) -> "SpanField":
        """Raises the likelihood of the true divisions of ``(text, spans)`` examples, step by step."""
        lattices = []
        for text, truth in examples:
            units, offered = candidates(text)
            begins, ends = {a: n for n, (a, _) in enumerate(units)}, {b: n + 1 for n, (_, b) in enumerate(units)}
            true = {(begins.get(a), ends.get(b)): kind for a, kind, b in truth}
            known = [(i, j, np.array([self.rows.setdefault(f, len(self.rows)) for f in features])) for i, j, features in offered]
            lattices.append((len(units), known, true))
        self.weights = np.zeros((len(self.rows), len(KINDS)))
        seen, seen_follow = np.full_like(self.weights, 1e-8), np.full_like(self.follow, 1e-8)
        order = random.Random(0)
        for _ in range(passes):
            order.shuffle(lattices)
            for size, known, true in lattices:
                change, follow = self._gradient(size, known, true)
                for rows, values in change:
                    seen[rows] += values ** 2
                    self.weights[rows] += rate * values / np.sqrt(seen[rows]) - keep * self.weights[rows]
                seen_follow += follow ** 2
                self.follow += rate * follow / np.sqrt(seen_follow) - keep * self.follow
        return self

    def _gradient(self, size: int, known: list, true: dict) -> tuple:
        """Observed minus expected features of one example, by the forward and backward sums over all divisions."""
        scores = [self.weights[rows].sum(axis=0) for _, _, rows in known]
        ahead, behind = np.full((size + 1, len(KINDS) + 1), -np.inf), np.full((size + 1, len(KINDS) + 1), -np.inf)
        ending, starting = [[] for _ in range(size + 1)], [[] for _ in range(size + 1)]
        for n, (i, j, _) in enumerate(known):
            ending[j].append(n)
            starting[i].append(n)
        ahead[0, 0] = 0
        for j in range(1, size + 1):
            ahead[j, 0] = np.logaddexp.reduce(ahead[j - 1])
            for n in ending[j]:
                ahead[j, 1:] = np.logaddexp(ahead[j, 1:], scores[n] + np.logaddexp.reduce(ahead[known[n][0]][:, None] + self.follow))
        behind[size] = 0
        for i in range(size - 1, -1, -1):
            behind[i] = behind[i + 1, 0]
            for n in starting[i]:
                behind[i] = np.logaddexp(behind[i], np.logaddexp.reduce(self.follow + scores[n] + behind[known[n][1], 1:], axis=1))
        whole, follow, change = behind[0, 0], np.zeros_like(self.follow), []
        kind_at = {j: kind + 1 for (_, j), kind in true.items()}
        for n, (i, j, rows) in enumerate(known):
            share = np.exp(ahead[i][:, None] + self.follow + scores[n] + behind[j, 1:] - whole)
            follow -= share
            values = -share.sum(axis=0)
            if (i, j) in true:
                values[true[i, j]] += 1
                follow[kind_at.get(i, 0), true[i, j]] += 1
            if np.abs(values).max() > 1e-4:
                change.append((rows, values))
        return change, follow


# Made-up examples ----------------------------------------------------------------------

#: Writings of each kind; # is a digit, B a byte, W a word, and C a number whose checksum holds.
WRITINGS = {
    "email": ["W@W.com", "W.W@W.org", "W##@W.W.net", "W (at) W (dot) com", "W[at]W.org", "W.W (at) W.net", "W [at] W [dot] org", "W @ W.com"],
    "ip": ["B.B.B.B", "B[.]B[.]B[.]B", "B.B.B[.]B"],
    "card": ["CCCCCCCCCCCCCCCC", "CCCC CCCC CCCC CCCC", "CCCC-CCCC-CCCC-CCCC", "CCCC.CCCC.CCCC.CCCC"],
    "phone": ["+# (###) ###-####", "+## ### ### ####", "(###) ###-####", "###-###-####", "###.###.####", "(###) ### ####", "+##-###-#######"],
    None: ["20##-0#-1#", "1#.0#.20##", "1#:3#:4#", "#,###.##", "#.##", "#.#.#", "v#.#.##", "################", "#### #### #### ####", "####-####-####-####",
           "W#W##W###W#W##W", "20##", "####-####", "978-#-##-######-#", "@W", "W##", "##", "#####", "###-####", "999.B.B.B", "W at W", "# of ##", "##/##", "############"],
}


def made_examples(count: int = 300, seed: int = 1) -> list:
    """Made-up ``(text, spans)`` pairs: personal data and other things with digits among made-up words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeinorstulmdch") for _ in range(rng.randrange(2, 9)))

    def written(pattern):
        if "C" in pattern:
            digits = "".join(rng.choice("0123456789") for _ in range(pattern.count("C") - 1))
            rest = iter(next(digits + d for d in "0123456789" if checksum_holds(digits + d)))
            return "".join(next(rest) if c == "C" else c for c in pattern)
        fill = {"#": lambda: rng.choice("0123456789"), "B": lambda: str(rng.randrange(256)), "W": word}
        text = "".join(fill.get(c, lambda c=c: c)() for c in pattern)
        digits = _NOT_DIGIT.sub("", text)
        return written(pattern) if pattern.count("#") == len(digits) in range(12, 20) and pattern[0] != "+" and checksum_holds(digits) else text

    examples = []
    for _ in range(count):
        text, spans = " ".join(word() for _ in range(rng.randrange(0, 4))), []
        for _ in range(rng.randrange(1, 4)):
            kind = rng.choice([*KINDS, None, None, None])
            if rng.random() < 0.3:
                text += " " + rng.choice(CUES[kind or "other"].split()) + rng.choice(["", ":"])
            text += " " * bool(text)
            start = len(text)
            text += written(rng.choice(WRITINGS[kind]))
            if kind:
                spans.append((start, KINDS.index(kind), len(text)))
            text += rng.choice(["", "", ".", ",", "!!", "###", " "]) + "".join(" " + word() for _ in range(rng.randrange(1, 4)))
        examples.append((text, spans))
    return examples


@lru_cache(maxsize=1)
def trained_field() -> SpanField:
    return SpanField().fit(made_examples())


def find_spans(text: str, field: SpanField) -> tuple:
    """``(plain, learned)`` spans; learned ones that overlap a plain one are left out, as that text is reported."""
    if not text or not _SIGN.search(text):
        return [], []
    plain, learned, stop = plain_spans(text), [], 0
    signs = [m.start() for m in _SIGN.finditer(text)]
    breaks = [n for n in range(1, len(signs)) if signs[n] - signs[n - 1] > 2 * CONTEXT]
    taken = iter([*plain, (len(text) + 1, 0, len(text) + 1)])
    near = next(taken)
    for first, last in zip([0, *breaks], [*breaks, len(signs)]):
        start = max(signs[first] - CONTEXT, 0)
        for a, kind, b in field.spans(text[start:signs[last - 1] + CONTEXT]):
            a, b = a + start, b + start
            while near[2] <= a:
                stop, near = max(stop, near[2]), next(taken)
            if stop <= a and b <= near[0]:
                learned.append((a, kind, b))
    return plain, learned


SPANS = "array<struct<start:int,kind:int,stop:int>>"


def spans_column(text: str, field: SpanField) -> Column:
    """Struct of ``plain`` and ``learned`` spans of a text column; null texts have none."""
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32())])

    def find(texts: pa.Array) -> pa.Array:
        found = [find_spans(t.as_py(), field) for t in texts]
        named = lambda spans: [{"start": a, "kind": k, "stop": b} for a, k, b in spans]
        return pa.StructArray.from_arrays([pa.array([named(f[side]) for f in found], pa.list_(span)) for side in (0, 1)], ["plain", "learned"])

    return F.arrow_udf(find, f"struct<plain:{SPANS},learned:{SPANS}>")(F.col(text))


def find_personal_data(docs: DataFrame, examples: list = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, plain, learned`` for every row: two sorted arrays of ``struct<start, kind, stop>``.

    ``examples`` are labelled ``(text, [(start, kind, stop)])`` pairs to train on instead of the made-up ones.
    A null text is empty; repeated rows each keep their own result.
    """
    field = SpanField().fit(examples) if examples else trained_field()
    return docs.select(F.col(doc_id).alias("doc_id"), spans_column(text, field).alias("found")).select("doc_id", "found.*")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined by start, then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")
