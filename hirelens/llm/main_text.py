"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. A small classifier prices both labels of
every block from where it stands (article, menu, footer, advert ...), its
length and its share of link text; these prices are the capacities to the two
terminals of a flow network. Class names and forms say little about a container
that holds most of the page's text, as layout wrappers do, so their price falls
with that share. Blocks that follow each other or share a
container are joined by edges, the stronger the closer they stand in the page's
tree, so that a short paragraph between long ones goes with its neighbours.
The minimum cut is the cheapest labelling, and its content side is the text.
"""

import re
import sys
from collections import deque
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed package

# A whole tag, read as browsers do: quotes only count where a value starts, so a stray one ends with its tag.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?|[^>=])*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?""")
#: Elements whose inside is not markup; one that is never closed takes the rest of the page.
_RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
#: Elements with markup inside that is no text to read. One that is never closed is passed over.
_UNREAD = frozenset("noscript template svg math select datalist button audio video canvas".split())
#: Elements inside a line of text; every other element starts a new block.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
#: Elements that hold blocks and are tracked as their containers.
_HOLDERS = frozenset("html body main article section div nav header footer aside form ul ol dl table figure blockquote "
                     "details dialog menu fieldset center".split())
_BOILERPLATE = frozenset("nav footer aside menu dialog header".split())
_HINT = re.compile(r"""(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|side-bar|nav\w*|"""
                   r"""menu|breadcrumbs?|footer|header|masthead|comments?|replies|cookies?|consent|notice|alert|popup|modal|subscribe|"""
                   r"""newsletter|share|sharing|social|related|recommended|widget|disclaimer|complementary|contentinfo|navigation|search)(?![a-z])""", re.I)
_ARTICLE_HINT = re.compile(r"(?<![a-z])(?:article\w*|content|main|post|entry|story|text|body)(?![a-z])", re.I)
_REPLIES = re.compile(r"(?:^|\s)(?:comments?|comment-?(?:list|thread|section|area|wrap\w*)|replies|disqus\w*|fb-comments|livefyre\w*|respond)(?![a-z])", re.I)

NEVER = 1000.0
#: What a container says about its text.
PLAIN, HINTED, ARTICLE, MAIN, DOUBTFUL, BOILERPLATE, REPLIES = range(7)


def container_kind(name: str, attributes: str) -> int:
    if name == "main":
        return MAIN
    if name in _BOILERPLATE:
        return BOILERPLATE
    told = {}
    if attributes and name not in ("html", "body"):
        for key, value in _ATTRIBUTE.findall(attributes):
            told.setdefault(key.lower(), value.strip("\"'"))
    names = [told[key] for key in ("class", "id", "role") if key in told]
    if any(map(_REPLIES.search, names)):
        return REPLIES
    if name in ("form", "fieldset") or any(map(_HINT.search, names)):
        return DOUBTFUL
    if name == "article":
        return ARTICLE
    return HINTED if any(map(_ARTICLE_HINT.search, [*names, told.get("itemprop", "")])) else PLAIN


def page_tags(html: str):
    """Texts, as ``(text, None, None, None)``, and tags, as ``("", closing, name, attributes)``, in one pass.

    Comments and what no reader sees are passed over. A tag that never ends
    takes the rest of the page, as in browsers.
    """
    at, closers, unclosed = 0, {}, set()
    while (start := html.find("<", at)) >= 0:
        if start > at:
            yield html[at:start], None, None, None
        following = html[start + 1:start + 3]
        letter = following.lstrip("/")[:1]
        named = letter.isascii() and letter.isalpha()
        if following[:1] in ("!", "?") or (following[:1] == "/" and not named):
            comment = html.startswith("<!--", start)
            end = html.find("-->" if comment else ">", start + 2)
            if end < 0:
                return
            at = end + (3 if comment else 1)
            continue
        if not following:  # a tag cut off after its first character
            return
        if not named:
            yield "<", None, None, None
            at = start + 1
            continue
        tag = _TAG.match(html, start)
        if not tag:
            return
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        at = tag.end()
        if not closing and (name in _RAW or (name in _UNREAD and name not in unclosed and attributes[-1:] != "/")):
            if name not in closers:  # only its end tag ends raw text; elsewhere the same element may start anew
                closers[name] = re.compile(f"<({'/' if name in _RAW else '/?'}){name}(?=[\\s/>])", re.I)
            end = closers[name].search(html, at)
            if end and end[1]:
                at = html.find(">", end.end()) + 1 or len(html)
            elif name in _RAW:
                return
            elif not end:
                unclosed.add(name)
            continue
        yield "", closing, name, attributes
    if at < len(html):
        yield html[at:], None, None, None


def page_blocks(html: str) -> tuple:
    """Blocks as ``[text, link characters, container, depth]``, and containers as ``(parent, kind)``, parents first."""
    blocks, stack, holders = [], [("", 0)], [(0, PLAIN)]  # the stack has names and container numbers
    parts, linked, in_link, open_names = [], 0, False, {}

    def flush():
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append([text, linked, stack[-1][1], len(stack)])
            parts.clear()
        linked = 0

    for text, closing, name, attributes in page_tags(html):
        if name is None:
            parts.append(text)
            if in_link:
                linked += len(text)
            continue
        if name in _INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                parts.append(" ")
            continue
        flush()
        in_link = False
        if name not in _HOLDERS:
            continue
        if not closing:
            holders.append((stack[-1][1], container_kind(name, attributes)))
            stack.append((name, len(holders) - 1))
            open_names[name] = open_names.get(name, 0) + 1
        elif open_names.get(name):
            while True:  # everything still open inside closes with it
                left = stack.pop()[0]
                open_names[left] -= 1
                if left == name:
                    break
    flush()
    return blocks, holders


def _held(words: list, holders: list) -> list:
    """Sums over each container and all inside it."""
    held = list(words)
    for i in range(len(holders) - 1, 0, -1):
        held[holders[i][0]] += held[i]
    return held


def container_signs(blocks: list, holders: list) -> list:
    """``(doubt, support)`` of each container: what it adds to the price of keeping and of dropping its blocks."""
    inside, doubtful = [False], [False]  # an article; a container in doubt that no article inside it lifts
    for parent, kind in holders[1:]:
        article = kind in (ARTICLE, MAIN)
        inside.append(kind < DOUBTFUL and (article or inside[parent]))
        doubtful.append(kind >= DOUBTFUL or (doubtful[parent] and not article))
    words, in_articles = [0.0] * len(holders), [0.0] * len(holders)
    for text, linked, at, _ in blocks:
        plain = (text.count(" ") + 1) * max(1 - linked / (len(text) + 1), 0)
        words[at] += plain * (1 if doubtful[at] else 3)
        in_articles[at] += plain * inside[at]
    words, in_articles = _held(words, holders), _held(in_articles, holders)
    # Beside an article, other text needs more length to count as content.
    signs = [(6.0 * min(3 * in_articles[0] / (words[0] + 1), 1), 0.0)]
    outer = [0]  # the outermost container that put the text in doubt
    for i, (parent, kind) in enumerate(holders[1:], 1):
        doubt, support = signs[parent]
        first = outer[parent]
        if kind == MAIN or (kind == ARTICLE and holders[first][1] != REPLIES and in_articles[first] == in_articles[0]):
            doubt, support, first = 0.0, 8.0, 0
        elif kind == ARTICLE:
            support = 8.0
        elif kind == HINTED:
            support = max(support, 3.0)
        elif kind == DOUBTFUL:
            share = words[i] / (words[0] + 5)
            doubt = max(doubt, 40 * min(max(3 - 5 * share, 0), 1))
        elif kind != PLAIN:
            doubt = NEVER
        signs.append((doubt, support))
        outer.append(first or (i if kind >= DOUBTFUL else 0))
    return signs


def label_costs(block: list, doubt: float, support: float, base: float = 3.0) -> tuple:
    """Price of calling a block boilerplate, and of calling it content."""
    text, linked, _, _ = block
    words = text.count(" ") + 1
    return min(words, 40) * 0.5 + support, base + 8.0 * linked / (len(text) + 1) + doubt


def content_side(costs: list, edges: list) -> list:
    """Labels of the minimum cut: true where a node stays with the content terminal.

    ``costs`` are the capacities from the source and to the sink, ``edges``
    are ``(a, b, capacity)`` in both directions. Shortest augmenting paths,
    searched from all nodes with supply at once.
    """
    supply = [a - b for a, b in costs]  # what both terminals share flows straight through
    links = [[] for _ in costs]
    for a, b, capacity in edges:
        forth, back = [b, capacity, None], [a, capacity, None]
        forth[2], back[2] = back, forth
        links[a].append(forth)
        links[b].append(back)
    while True:
        came = {i: None for i, s in enumerate(supply) if s > 1e-9}
        queue, ends = deque(came), []
        while queue:
            node = queue.popleft()
            for link in links[node]:
                if link[1] > 1e-9 and link[0] not in came:
                    came[link[0]] = link
                    (ends if supply[link[0]] < -1e-9 else queue).append(link[0])
        if not ends:
            return [i in came for i in range(len(costs))]
        for end in ends:  # every path found in this search, while it still has room
            path, node = [], end
            while came[node] is not None:
                path.append(came[node])
                node = came[node][2][0]
            flow = min(supply[node], -supply[end], *(link[1] for link in path))
            if flow > 1e-9:
                for link in path:
                    link[1] -= flow
                    link[2][1] += flow
                supply[node] -= flow
                supply[end] += flow


def smoothness(blocks: list) -> list:
    """Edges between neighbours, and between a block and the last one in the same container."""
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            before = blocks[i - 1]
            apart = 0 if before[2] == block[2] else 1 + abs(before[3] - block[3])
            edges.append((i - 1, i, 4.0 / (1 + 2 * apart)))
        if last.get(block[2], i - 1) != i - 1:
            edges.append((last[block[2]], i, 1.0))
        last[block[2]] = i
    return edges


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by a space; empty where there is none."""
    blocks, holders = page_blocks(html)
    signs = container_signs(blocks, holders)
    # On a page of few words, short blocks are all there is to read.
    words = sum(max(b[0].count(" ") + 1 - b[1] / 4, 0) for b in blocks if signs[b[2]][0] < 10)
    base = 3.0 * min(words / 40, 1)
    kept = content_side([label_costs(b, *signs[b[2]], base) for b in blocks], smoothness(blocks))
    return " ".join(b[0] for b, keep in zip(blocks, kept) if keep)


def main_text_column(html: str = "html") -> Column:
    """Main text of a column of pages; null pages give an empty text."""

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) if p else "" for p in pages.to_pylist()], pa.string())

    return F.arrow_udf(extract, "string")(F.col(html))
