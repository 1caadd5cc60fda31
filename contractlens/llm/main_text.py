"""The main text of web pages, by scoring the containers of their paragraphs.

Each paragraph earns points for its length and commas and passes them to the elements
around it, nearer ones getting more. An element's points are discounted by the share
of its text that is links. The best container is kept, with all other prose beside it
and around it; navigation, notices, adverts, forms and comments are left out beforehand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from contractlens.llm import tokens

#: Comments and declarations; elements whose content is not markup; tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|svg|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^"'>]++|"[^"]*"|'[^']*')*+)(?:>|\Z)"""
    r"|<(?P<loose>/?[a-z][^>]*)(?:>|\Z)",
    re.I | re.S,
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time td th tt u var wbr".split())
PARAGRAPHS = frozenset("p li pre blockquote td dd h1 h2 h3 h4 h5 h6 figcaption".split())
#: Start tags that end an open element of the same kind.
CLOSES = {"p": ("p",), "li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}
SIDE_TAGS = frozenset("nav footer aside form button select menu dialog object".split())
#: Words in class, id or role that mark what is not the article.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr login masthead menu"
    " modal nav navbar navigation newsletter notice outbrain paywall popup promo related share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar widget".split()
)
#: What else the name of a side part holds, as in "comment-list". With any other word it names a topic: "social-policy".
PLAIN_WORDS = frozenset(
    "area bar block body bottom box buttons container content form global header icons inner item items left links list main module page panel post posts primary region right"
    " secondary section site slot text top unit user widget wrap wrapper".split()
)
#: Elements that hold the text itself. Their names are often made from it, as in <h2 id="related-work">.
TEXT_TAGS = PARAGRAPHS | frozenset("dl figure ol table tbody tr ul".split())
#: Before such a word they tell what a layout has, not what the element is: "has-sidebar".
LAYOUT_WORDS = frozenset("has with no without".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN = re.compile(r"(?:^|[\s\"/])hidden(?=[\s=/]|$)", re.I)


_SENTENCE = re.compile(r"""[.!?\u2026\u3002]["'\u201d\u00bb)]*$""")


def _aside(tag: str, rest: str, in_article: bool) -> bool:
    if tag in SIDE_TAGS or tag == "header" and not in_article:
        return True
    # Only the attribute itself hides an element, not the word in the value of another.
    return "hidden" in rest.lower() and tag not in ("html", "body", "article", "main") and _HIDDEN.search(_QUOTED.sub('""', rest)) is not None


def _side_name(rest: str) -> int:
    """How far class, id or role mark a side part: 2 if a whole name does, 1 if a word of one does, else 0."""
    most = 0
    for names in _NAMES.findall(rest) if rest else ():
        for name in names.split():
            said = [word.lower() for word in _WORD.findall(name)]
            if any(word in SIDE_WORDS and before not in LAYOUT_WORDS for before, word in zip(["", *said], said, strict=False)):
                most = max(most, 2 if all(word in SIDE_WORDS or word in PLAIN_WORDS for word in said) else 1)
    return most


def extract_main_text(html: str) -> str:
    """The blocks of a page's main text, joined by line breaks; empty if there is none."""
    parent, tags, aside, article = [-1], ["html"], [False], [-1]  # by element, in page order; article: the one around it
    named = [False]  # by its class, id or role not the article, unless it turns out to hold it
    doubtful: list[int] = []  # elements with such a name that are left out only if they are mostly links
    blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
    stack, depth = [0], {"html": 1}
    text: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        found = " ".join("".join(text).split())
        if found:
            blocks.append((next((x for x in reversed(stack) if tags[x] not in INLINE), 0), found, min(linked, len(found))))
        text.clear()
        linked = 0

    def said(part: str) -> None:
        nonlocal linked
        if part and not aside[stack[-1]]:
            part = unescape(part)
            text.append(part)
            if depth.get("a"):
                linked += len(part)

    def close(tag: str) -> None:
        while True:
            gone = tags[stack.pop()]
            depth[gone] -= 1
            if gone == tag:
                return

    at = 0
    for found in _MARKUP.finditer(html):
        said(html[at : found.start()])
        at = found.end()
        tag = found["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            flush()
        elif tag in ("br", "td", "th"):
            text.append(" ")
        if found["end"]:
            if depth.get(tag) and len(stack) > 1 and tag != "html":
                close(tag)
            continue
        if tag in VOID:
            continue
        for old in CLOSES.get(tag, ()):
            around = next((x for x in reversed(stack) if tags[x] not in INLINE or tags[x] == old), 0)
            if tags[around] == old:
                close(old)
        top = stack[-1]
        parent.append(top)
        tags.append(tag)
        name = 0 if aside[top] or tag in ("html", "body", "article", "main") else _side_name(found["rest"])
        side = name == 2 if article[top] >= 0 or tag in INLINE else name > 0
        if tag in TEXT_TAGS or not side:
            if name and tag not in INLINE:
                doubtful.append(len(tags) - 1)
            side = False
        aside.append(aside[top] or _aside(tag, found["rest"], article[top] >= 0) or side and tag in INLINE)
        named.append(side and tag not in INLINE)
        article.append(article[top] if article[top] >= 0 or tag not in ("article", "main") else len(tags) - 1)
        if not found["rest"].endswith("/"):
            stack.append(len(tags) - 1)
            depth[tag] = depth.get(tag, 0) + 1
    said(html[at:])
    flush()
    if doubtful:
        _settle(parent, doubtful, named, blocks)
    if any(named):
        out = _left_out(parent, tags, aside, named, blocks)
        blocks = [x for x in blocks if not out[x[0]]]
    return "\n".join(block for element, block, _ in _kept(parent, tags, article, blocks))


def _settle(parent: list[int], doubtful: list[int], named: list[bool], blocks: list[tuple[int, str, int]]) -> None:
    """Mark those of the doubtful elements as named whose text is mostly links."""
    size, links = [0] * len(parent), [0] * len(parent)
    for element, block, linked in blocks:
        size[element] += len(block)
        links[element] += linked
    for i in range(len(parent) - 1, 0, -1):
        size[parent[i]] += size[i]
        links[parent[i]] += links[i]
    for i in doubtful:
        named[i] = 2 * links[i] > size[i]


def _left_out(parent: list[int], tags: list[str], aside: list[bool], named: list[bool], blocks: list[tuple[int, str, int]]) -> list[bool]:
    """The elements that are not the article by name, but for those around the article.

    That is the longest <article> or <main>, outside of named elements if there is one
    there. On pages without, it is a named element with nearly all text in paragraphs.
    """
    around = [0] * len(tags)  # the nearest named element, or the page
    for i in range(1, len(tags)):
        around[i] = i if named[i] else around[parent[i]]
    own, prose = [0] * len(tags), [0] * len(tags)
    for element, block, linked in blocks:
        own[element] += len(block) - linked
        if tags[element] in PARAGRAPHS:
            prose[around[element]] += len(block) - linked
    for i in range(len(tags) - 1, 0, -1):
        if not named[i]:
            own[parent[i]] += own[i]
    marked = [i for i, tag in enumerate(tags) if tag in ("article", "main") and own[i] and not aside[i]]
    if marked:
        chief = max(marked, key=lambda i: (not around[i], own[i]))
    else:
        chief, others = max(range(len(tags)), key=prose.__getitem__), 0
        x = chief
        while x > 0:
            x = around[parent[x]]
            others += prose[x]
        if prose[chief] <= 4 * others:
            chief = 0
    holds = set()
    while chief > 0:
        holds.add(chief)
        chief = parent[chief]
    out = [False] * len(tags)
    for i in range(1, len(tags)):
        out[i] = out[parent[i]] or named[i] and i not in holds
    return out


def _kept(parent: list[int], tags: list[str], article: list[int], blocks: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """The blocks in the best container, and prose with few links beside it or beside what it lies in."""
    if not blocks:
        return []
    points, size, links = [0.0] * len(tags), [0] * len(tags), [0] * len(tags)
    for element, block, linked in blocks:
        size[element] += len(block)
        links[element] += linked
        worth = 1 + block.count(",") + min(3.0, len(block) / 100)
        to = parent[element] if tags[element] in PARAGRAPHS and element else element
        for share in (1, 2, 3, 6):
            if to < 0:
                break
            points[to] += worth / share
            to = parent[to]
    for i in range(len(tags) - 1, 0, -1):
        size[parent[i]] += size[i]
        links[parent[i]] += links[i]
    scores = [p * (1 - k / n) if n else 0.0 for p, k, n in zip(points, links, size, strict=True)]
    best = max(range(len(tags)), key=scores.__getitem__)
    if article[best] >= 0:  # what the page itself marks as its article is kept whole
        best = article[best]
    around, x = set(), best
    while x > 0 and tags[best] not in ("article", "main", "body"):
        x = parent[x]
        around.add(x)
    prose = [False] * len(tags)
    for element, block, _ in blocks:
        prose[element] |= tags[element] in PARAGRAPHS or _SENTENCE.search(block) is not None
    for i in range(len(tags) - 1, 0, -1):
        prose[parent[i]] |= prose[i]
    inside = [False] * len(tags)
    for i in range(len(tags)):
        like = parent[i] in around and i not in around and links[i] < 0.25 * size[i] and (prose[i] or scores[i] >= max(5, 0.2 * scores[best]))
        inside[i] = i == best or like or (i > 0 and inside[parent[i]])
    return [x for x in blocks if inside[x[0]] or x[0] in around and x[2] < 0.25 * len(x[1]) and _SENTENCE.search(x[1])]


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every row (page_id, url, html): rows (page_id, url, text).

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by line breaks. Null and empty pages, and pages without
    an article, have an empty text. Repeated rows are handled each.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tokens.batches_of(batch, "html"):
                texts = [extract_main_text(html.as_py() or "") for html in part["html"]]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, part["url"].type)], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(work, "page_id long, url string, text string")
