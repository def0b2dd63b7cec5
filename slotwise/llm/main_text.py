"""Main text of web pages by minimum-cut labelling of their blocks.

A page is read into blocks of text with the elements around them. A linear classifier
gives each block a cost for being called content and one for being called boilerplate.
These are the capacities from the source and to the sink of a graph whose further edges
join neighbouring blocks and blocks of one parent element, so that a cut between them
costs too. The minimum cut, found by maximum flow, labels all blocks of a page at once.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"<]*"|'[^'<]*')*+)>""")
_HINTS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_MAIN_ROLE = re.compile(r"""(?:^|\s)role\s*=\s*["']?main["'\s/]*(?:\s|$)""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]{2,}")
#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "template", "noscript", "svg", "iframe", "textarea", "select", "button", "title", "object"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that an unclosed paragraph or item does not outlive.
CLOSED_BY_PARENT = {"p", "li", "dt", "dd", "td", "th", "tr", "option"}
BOILERPLATE = {"nav", "footer", "aside", "menu", "dialog"}
CONTENT = {"article", "main"}
#: Names in class, id and role that mark menus, notices, adverts and comments.
MARKS = {"ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
         "consent", "cookie", "cookies", "disqus", "footer", "login", "menu", "modal", "nav", "navbar", "navigation",
         "newsletter", "notice", "pagination", "popup", "promo", "related", "search", "share", "sharing", "sidebar",
         "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Marks of places whose articles are readers' comments or teasers of other pages.
OTHERS = {"comment", "comments", "disqus", "related"}
#: Words that a mark may be joined with and still name the same thing, as in "site-footer". Others
#: change the meaning: "has-sidebar" and "category-social" say something about the content.
JOINED = {"area", "article", "bar", "block", "body", "box", "button", "buttons", "container", "entry", "form", "icons", "item",
          "items", "link", "links", "list", "post", "section", "site", "wrapper"}


@dataclass
class Block:
    text: str
    parent: int
    linked: float
    content: bool
    boilerplate: bool
    heading: bool


def _mark(name: str, attributes: str) -> int:
    """0: not marked as boilerplate, 1: marked, 2: marked as a place of others' articles."""
    if name in CONTENT or name in ("body", "html"):
        return 0
    mark = int(name == "form")
    if "=" in attributes:
        for hint in " ".join(a or b or c for a, b, c in _HINTS.findall(attributes)).lower().split():
            words = set(_WORDS.findall(hint))
            if not words.isdisjoint(MARKS) and words <= MARKS | JOINED:
                mark = max(mark, 1 if words.isdisjoint(OTHERS) else 2)
    return mark


def _marked(above: list[int], marks: list[int], articles: list[int]) -> list[bool]:
    """Whether each element is inside a mark that holds; elements are numbered as they open.

    What contains an article is not boilerplate, whatever its name. Comments and teasers
    can be articles too, so their places stay marked if the page has an article elsewhere.
    """
    holds, others = [False] * len(above), [False] * len(above)
    for i in articles:
        while i and not holds[i]:
            holds[i] = True
            i = above[i]
    for i in range(1, len(above)):
        others[i] = others[above[i]] or marks[i] == 2
    kept = 1 if any(not others[i] for i in articles) else 2
    marked = [False] * len(above)
    for i in range(1, len(above)):
        marked[i] = marked[above[i]] or marks[i] > (kept if holds[i] else 0)
    return marked


def read_blocks(html: str) -> list[Block]:
    """Blocks of visible text in page order; broken and cut-off markup is read as far as it goes."""
    blocks: list[Block] = []
    # Open elements: name, number, inside content, inside boilerplate, heading.
    stack = [("", 0, False, False, False)]
    # Of each element, by number: the one around it and its mark. Of each block: its element.
    above, marks, articles, inside = [0], [0], [], []
    parts: list[str] = []
    links = in_link = size = count = at = 0

    def close() -> None:
        nonlocal links, size
        text = "".join(parts)
        text = " ".join((unescape(text) if "&" in text else text).split())
        if text:
            name, number, content, boilerplate, heading = stack[-1]
            parent = stack[-2][1] if name in CLOSED_BY_PARENT or heading else number
            blocks.append(Block(text, parent, links / max(1, size), content, boilerplate, heading))
            inside.append(number)
        parts.clear()
        links = size = 0

    def add(text: str) -> None:
        nonlocal links, size
        parts.append(text)
        size += len(text)
        links += len(text) if in_link else 0

    while at < len(html):
        start = html.find("<", at)
        if start < 0:
            add(html[at:])
            break
        if start > at:
            add(html[at:start])
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = len(html) if end < 0 else end + 3
            continue
        if html[start + 1 : start + 2] in ("!", "?"):
            end = html.find(">", start)
            at = len(html) if end < 0 else end + 1
            continue
        tag = _TAG.match(html, start)
        if not tag:
            rest = html[start + 1 : start + 2]
            end = html.find(">", start) if rest.isalpha() or rest == "/" else start
            if end == start:  # a plain sign
                add("<")
            at = len(html) if end < 0 else end + 1
            continue
        at, name, closing = tag.end(), tag[2].lower(), bool(tag[1])
        if name in HIDDEN and not closing:
            end = re.compile(f"</{name}", re.IGNORECASE).search(html, at) if name.isalnum() else None
            stop = html.find(">", end.end()) if end else -1
            at = len(html) if stop < 0 else stop + 1
            add(" ")
            continue
        if name in INLINE:
            if name == "a":
                in_link = 0 if closing else 1
            elif name == "br":
                add(" ")
            continue
        close()
        in_link = 0
        if name in VOID:
            continue
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
                if name in CLOSED_BY_PARENT and stack[depth][0] not in CLOSED_BY_PARENT:
                    break
            continue
        if stack[-1][0] == "p" or name in CLOSED_BY_PARENT and stack[-1][0] == name:
            stack.pop()
        _, parent, content, boilerplate, _ = stack[-1]
        count += 1
        above.append(parent)
        kind = "main" if "=" in tag[3] and _MAIN_ROLE.search(tag[3]) else name
        marks.append(_mark(kind, tag[3]))
        if kind in CONTENT:
            articles.append(count)
        stack.append((
            name, count, content or kind in CONTENT, boilerplate or name in BOILERPLATE or name == "header" and not content,
            len(name) == 2 and name[0] == "h" and name[1].isdigit(),
        ))
    close()
    marked = _marked(above, marks, articles)
    for block, number in zip(blocks, inside, strict=True):
        block.boilerplate |= marked[number]
    return blocks


def evidence(block: Block, unmarked: bool = False) -> float:
    """The classifier's log-odds that a block is content.

    On an ``unmarked`` page no element says where the content is, so text that isn't mostly
    links counts as content until something speaks against it.
    """
    words = block.text.count(" ") + 1
    return (-1.0 + 0.7 * log2(1 + words / 8) - 3.0 * block.linked + 4.0 * block.content + 2.0 * (unmarked and block.linked < 0.5)
            - 12.0 * block.boilerplate + 0.5 * block.heading)


def minimum_cut(excess: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels (True: source side) that cost least.

    ``excess`` is each node's capacity from the source less that to the sink; cutting an
    edge ``(a, b, capacity)`` costs its capacity.
    """
    left = list(excess)
    room: list[dict[int, float]] = [{} for _ in excess]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    while True:
        came = {i: i for i, x in enumerate(left) if x > 1e-9}
        queue, moved = deque(came), False
        while queue:
            i = queue.popleft()
            if left[i] < -1e-9:
                path = [i]
                while came[path[-1]] != path[-1]:
                    path.append(came[path[-1]])
                steps = list(zip(path[1:], path[:-1], strict=True))
                flow = min(left[path[-1]], -left[i], *(room[a][b] for a, b in steps))
                if flow > 1e-9:
                    for a, b in steps:
                        room[a][b] -= flow
                        room[b][a] += flow
                    left[path[-1]] -= flow
                    left[i] += flow
                    moved = True
                continue
            for j, capacity in room[i].items():
                if capacity > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        if not moved:
            return [i in came for i in range(len(left))]


def main_text(html: str) -> str:
    """The text blocks labelled as content, joined by empty lines."""
    blocks = read_blocks(html)
    edges, latest = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, 0.6 if blocks[i - 1].parent == block.parent else 0.2))
        if latest.get(block.parent, i - 1) < i - 1:
            edges.append((latest[block.parent], i, 0.4))
        latest[block.parent] = i
    unmarked = not any(b.content for b in blocks)
    labels = minimum_cut([evidence(b, unmarked) for b in blocks], edges)
    return "\n\n".join(b.text for b, content in zip(blocks, labels, strict=True) if content)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(x.as_py() or "") for x in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["id", "url", "text", "n_chars"],
        )


def extract_main_texts(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The main text of every page, from its whole HTML.

    Returns ``(id_column, url, text, n_chars)`` per row. Character references are decoded
    and white space inside a block becomes one space. A null or empty page, and one of
    boilerplate only, has an empty text.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col("url").cast("string").alias("url"), F.col(html_column).cast("string").alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_extracted, f"id {kind}, url string, text string, n_chars bigint")
    return found.withColumnRenamed("id", id_column)
