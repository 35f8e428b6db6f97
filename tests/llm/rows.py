"""Small document rows made up for the tests, with odd ones among them."""

import random

WORDS = "the of and river stone über été night glass paper wind 7 letter road market garden".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(n=60, seed=5):
    """``doc_id, text, source, size``; ``size`` is an extra column whose name operators also use."""
    rng = random.Random(seed)
    rows = [(i, sentence(rng, rng.randrange(5, 120)), rng.choice(["a", "b", "b", "b", "É", None]), "own") for i in range(n)]
    copied = rows[3][1]
    rows += [(n + i, copied, "b", "own") for i in range(12)]  # exact copies
    rows += [rows[4], rows[4]]  # repeated rows
    rows += [(900, None, "a", None), (901, "", None, "own"), (902, " \n\t ", "a", "own"), (903, "x", "b", "own"),
             (904, sentence(rng, 9000), "c", "own")]
    return rows


SCHEMA = "doc_id long, text string, source string, size string"
