"""Main text of pages, quality rules and URL lists."""

import random
import re
import time
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from hirelens.llm import decontamination, quality, simhash
from hirelens.llm.main_text import content_side, main_text, main_text_column
from hirelens.llm.url_lists import judge_captures
from tests.llm.rows import sentence


def test_article_without_its_surroundings():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
      <nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>A &amp; B</h1><script>var t="</p>";</script><p>One <b>bo</b>ld<br>line &lt;tag&gt;.<p>Two.
      <aside>Related</aside><form>Mail <input></form><!-- <p>no</p> --><p title="a>b">Three.</p>
      <section id="comments"><p>First comment, with a good many words in it.</p></section></article>
      <div class="sidebar">More</div><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "A & B One bold line <tag>. Two. Three."


def test_pages_without_an_article_element():
    long = "A paragraph with a good many words in it so that nobody takes it for a button or a menu."
    page = f"<div><p>{long}</p><p>Short.</p><p>{long}</p></div><p><a href=1>Home</a> <a href=2>About</a></p>"
    assert main_text(page) == f"{long} Short. {long}"
    assert [main_text(x) for x in ("", "<", "<p", "<nav>x", "<article>", "<script>a")] == [""] * 6


PARAGRAPH = "A paragraph with a good many words in it so that nobody takes it for a button or a menu."


def test_a_hinted_heading_does_not_stand_for_the_whole_text():
    for name in ("text-center", "post-title", "story"):
        page = f'<body><div class="{name}"><h1>The heading</h1></div><div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div><footer>us</footer></body>'
        assert main_text(page) == f"The heading {PARAGRAPH} {PARAGRAPH}", name
    links = "<p><a href=1>Home</a> <a href=2>About us</a></p>"
    assert main_text(f'<div class="content"><p>{PARAGRAPH}</p></div><div class="body">{links}</div>') == PARAGRAPH


def test_layout_wrappers_and_page_wide_forms_keep_their_text():
    inner = f'<nav>Menu</nav><div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div><div class="sidebar"><p>Some more to read</p></div>'
    article = '<article><p>Short.</p></article><div class="sidebar"><p>Some more to read</p></div>'
    for wrapper in ('div class="content-sidebar-wrap"', 'div class="has-sidebar"', "div class='with-nav'", 'form action="./page.aspx"'):
        end = wrapper.split()[0]
        assert main_text(f"<body><{wrapper}>{inner}</{end}><footer>us</footer></body>") == f"{PARAGRAPH} {PARAGRAPH}", wrapper
        for name in ("article", "main"):
            assert main_text(f"<{wrapper}>{article.replace('article', name)}</{end}><div class='footer'>Imprint</div>") == "Short.", wrapper
    related = f'<div class="related"><article><p>{PARAGRAPH}</p></article></div><section id="comments"><article>{PARAGRAPH}</article></section>'
    assert main_text(f"<article><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></article>{related}") == f"{PARAGRAPH} {PARAGRAPH}"


def test_odd_but_readable_markup_keeps_its_text():
    pages = {
        "no end of head": f"<html><head><title>T</title><meta charset=utf-8><body><p>{PARAGRAPH}</p>",
        "no head at all": f"<title>T</title><link rel=x><p>{PARAGRAPH}</p>",
        "self-closed drawing": f'<body><svg class="i"/><p>{PARAGRAPH}</p>',
        "drawing": f'<body><p><svg class="i"><title>Icon</title><text>x</text></svg>{PARAGRAPH}</p>',
        "object": f"<body><object data=x><p>{PARAGRAPH}</p></object>",
        "quote in a plain value": f"<body><img alt=Joe's><p>{PARAGRAPH}</p><img alt=Ann's>",
        "stray quote": f'<body><p class="a"">{PARAGRAPH}</p>',
        "broken end tags": f"<body></ p><p>{PARAGRAPH}</p></3><button>Go</button><p",
        "comments": f'<body><p>{PARAGRAPH}</p><div id="disqus_thread"><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div>',
    }
    for name, page in pages.items():
        assert main_text(page) == PARAGRAPH, name
    assert main_text(f"<body><button>Go<p>{PARAGRAPH}</p><p>1 < 2 isn't {PARAGRAPH}</p>") == f"Go {PARAGRAPH} 1 < 2 isn't {PARAGRAPH}"
    assert main_text("<body><h1>The News</h1><p>We have moved to Berlin.</p>") == "The News We have moved to Berlin."
    assert main_text(f"<body><h1>The News</h1><p>By Ann Lee</p><p>{PARAGRAPH}</p>") == f"The News By Ann Lee {PARAGRAPH}"


def test_malformed_pages_take_time_in_proportion_to_their_length():
    start = time.time()
    for part in ("<script ", "<button>", "<svg>", "<div class=class=", '="', "<!--", "<title>", "</div><div>", "<button></butto"):
        main_text(part * (200_000 // len(part)))
    assert time.time() - start < 10


def test_cut_is_the_cheapest_labelling():
    for seed in range(60):
        rng = random.Random(seed)
        n = rng.randrange(1, 8)
        costs = [(rng.randrange(9), rng.randrange(9)) for _ in range(n)]
        edges = [(i, j, rng.randrange(1, 5)) for i in range(n) for j in range(i) if rng.random() < 0.5]
        price = lambda keep: (sum(b if k else a for k, (a, b) in zip(keep, costs))
                              + sum(c for a, b, c in edges if keep[a] != keep[b]))
        assert price(content_side(costs, edges)) == min(price([m >> i & 1 for i in range(n)]) for m in range(1 << n))


def test_main_text_of_a_table(spark):
    df = spark.createDataFrame([(1, "<article>x</article>"), (2, None), (2, None)], "page_id long, html string")
    assert sorted(r[0] for r in df.select(main_text_column()).collect()) == ["", "", "x"]


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    hit = {i + j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(5)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(hit)


def test_text_counts():
    rng = random.Random(2)
    texts = ["", " \n ", "a\nb\na\n\n\na ", "für # | für\x0b<>", "x " * 50, "   ", "a b c d e a b c d e f"]
    texts += ["\n".join(rng.choice(["stone river", "a b c d e f", "!", ""]) for _ in range(30)) for _ in range(20)]
    for text in texts:
        assert quality.text_counts(text)[:5] == slow_counts(text), text


def test_rules_are_learned_and_hold_on_other_documents(spark):
    rng = random.Random(4)

    def text(good):
        words = [f"{w}{rng.randrange(400)}" for w in sentence(rng, rng.randrange(20, 200)).split()]
        return " ".join(words) if good else " | ".join(w + "***" for w in words)

    rows = [(i, text(i % 4 > 0)) for i in range(900)] + [(5000, None), (5001, "too short"), (5002, "on and on " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(450)] + [(None, 1), (3, None)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.keep_good(docs, labels).collect()}
    assert kept == {i for i in range(900) if i % 4}
    assert quality.keep_good(docs, labels.limit(0)).count() == 900
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    day = lambda d: datetime(2025, 1, d)
    entries = [("spam", "Bad.example", "add", day(5)), ("spam", "bad.example", "remove", day(10)), ("spam", "bad.example", "add", day(20)),
               ("adult", "a.bad.example", "add", day(1)), ("adult", "x.example", "add", day(3)), ("adult", "x.example", "remove", day(3)),
               (None, "bad.example", "add", day(1)), ("spam", None, "add", day(1)), ("spam", "bad.example", "add", None)]
    captures = [(1, "http://bad.example/p", day(4), []), (2, "http://bad.example/p", day(5), ["spam"]), (3, "https://u@WWW.bad.example:80/", day(9), ["spam"]),
                (4, "http://bad.example", day(10), []), (5, "http://a.bad.example/?q", day(25), ["adult", "spam"]), (6, "http://notbad.example/", day(25), []),
                (7, "http://x.example/", day(4), []), (8, None, day(9), []), (9, "http://bad.example/", None, []), (2, "http://bad.example/p", day(5), ["spam"])]
    got = judge_captures(spark.createDataFrame([c[:3] + ("own",) for c in captures], "page_id long, url string, fetched_at timestamp, host string"),
                         spark.createDataFrame(entries, "list string, pattern string, action string, dated timestamp"))
    assert sorted((r["page_id"], r["lists"], r["blocked"]) for r in got.collect()) == sorted((c[0], c[3], bool(c[3])) for c in captures)


def planted(count, kinds, wrong, seed):
    """Made-up feature rows, where 3 in 10 are of low quality in one of several ways, and labels with some wrong ones."""
    rng = np.random.default_rng(seed)
    values = rng.normal(0.4, 0.08, (count, len(quality.FEATURES)))
    low = rng.random(count) < 0.3
    for i in np.flatnonzero(low):
        kind = rng.integers(kinds)
        values[i, kind % values.shape[1]] = (0.85 if kind < values.shape[1] else 0.02) + rng.normal(0, 0.03)
    return values, low, low ^ (rng.random(count) < wrong)


@pytest.mark.parametrize("kinds,wrong", [(1, 0.1), (3, 0.1), (8, 0.1), (16, 0.0), (16, 0.05)])
def test_rules_survive_wrong_labels_and_many_kinds_of_low_quality(kinds, wrong):
    values, _, labels = planted(6000, kinds, wrong, 1)
    rules = quality.learn_rules(values, labels)
    values, low, _ = planted(6000, kinds, 0, 2)
    rejected = np.logical_or.reduce([quality._all_hold(rule, values) for rule in rules])
    assert rejected[low].mean() >= 0.8 and 1 - rejected[~low].mean() >= 0.95


def test_labels_that_say_nothing_give_no_rules():
    values, _, _ = planted(3000, 1, 0, 1)
    assert quality.learn_rules(values, np.random.default_rng(3).random(3000) < 0.3) == []
    assert quality.learn_rules(values, np.zeros(3000, bool)) == quality.learn_rules(values[:0], np.zeros(0, bool)) == []


def test_filters_leave_the_columns_of_documents_alone(spark):
    names = ["quality", "kept", "counts", "base_failed", "n_words", "matches", "size", "row"]
    text = " ".join(f"{w}{i}" for i, w in enumerate(sentence(random.Random(1), 40).split()))
    rows = [(i, f"{text} {i}", "a", *(f"{n} {i}" for n in names)) for i in range(8)] + [(9, None, *["x"] * (len(names) + 1))]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(8)], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([("b", "x " * 12)], "item_id string, text string")
    assert sorted(map(tuple, quality.keep_good(docs, labels).collect())) == rows[:8]
    assert sorted(map(tuple, decontamination.remove_contaminated(docs, bench).collect())) == rows
    kept = simhash.drop_near_duplicates(docs, width=4, max_distance=0)
    assert kept.columns == docs.columns and set(map(tuple, kept.collect())) <= set(rows)
