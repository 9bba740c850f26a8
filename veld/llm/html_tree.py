"""Block structure of an HTML page: its block elements as a tree, each with its own text."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

MAX_DEPTH = 200  # deeper elements count as part of the element at this depth
TEASER = 0.2  # an article with less text than this share of the longest one announces another page
PIECE = 128  # children of two elements that are aligned at a time

#: Elements that never hold main text.
LEFT_OUT = frozenset("head nav footer aside form script style noscript template iframe object svg math canvas audio video "
                     "button select option datalist textarea dialog menu".split())
#: Elements that a reader of the page does not see.
UNSEEN = frozenset("head script style noscript template iframe object svg math canvas datalist".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe template".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a block of text of their own.
BLOCK = frozenset("html body main article section div header p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody "
                  "tfoot tr td th blockquote pre figure figcaption address details summary hr center fieldset".split()) | LEFT_OUT
#: Names in an element's class, id or role that mark page furniture.
FURNITURE = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
                      "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
                      "pagination popup promo promotion related reply replies respond search share sharing sidebar signup "
                      "skip social sponsor sponsored subscribe toolbar widget".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"'<]++|"[^"<]*+"|'[^'<]*+')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


@dataclass(slots=True)
class Node:
    """A block element: its label for alignment, children, and whether its text is main text."""

    label: str
    main: bool
    children: list[int] = field(default_factory=list)


def _furniture(attributes: str, in_article: bool, tag: str) -> tuple[bool, bool]:
    """Whether an element is page furniture, and whether its names only hint at it, as ``has-sidebar`` does."""
    if tag == "header" and not in_article:
        return True, False
    if not attributes or tag in ("html", "body", "article", "main"):
        return False, False
    names = [[w for w in re.split("[^a-z]+", name) if w]
             for m in _MARKS.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split()]
    sure = any(name and FURNITURE.issuperset(name) for name in names)
    return sure or bool(_HIDDEN.search(attributes)), any(not FURNITURE.isdisjoint(name) for name in names)


@dataclass(slots=True)
class _Part:
    """An article, or an element whose names hint at furniture, with what it holds."""

    parent: int
    article: bool
    length: int = 0
    headline: bool = False


def _main_blocks(nodes: list[Node], blocks: list[tuple[int, str, int]], parts: list[_Part]) -> list[tuple[int, str]]:
    """The blocks of the page's article, if it has one, without teasers and what is furniture by name and size."""
    if any(node.main for node in nodes):
        blocks = [block for block in blocks if nodes[block[0]].main]
    for _, text, part in blocks:
        parts[part].length += len(text)
    for part in reversed(parts[1:]):
        parts[part.parent].length += part.length
    longest = max((part.length for part in parts if part.article), default=0)
    kept = [True]
    for part in parts[1:]:  # what holds the headline or most of the text is no furniture, whatever its name
        enough = part.length >= TEASER * longest if part.article else part.headline or 2 * part.length > parts[0].length
        kept.append(kept[part.parent] and enough)
    return [(node, text) for node, text, part in blocks if kept[part]]


def parse(page: str, whole: bool = False) -> tuple[list[Node], list[tuple[int, str]]]:
    """``(nodes, blocks)`` of a page: the tree from node 0 on, and ``(node, text)`` in page order.

    Page furniture is left out.  Where the page has an ``article`` or ``main``
    element, only blocks inside one are returned.  ``whole`` returns all that a
    reader sees instead.  Unclosed and stray tags are accepted.
    """
    nodes = [Node("", False)]
    blocks: list[tuple[int, str, int]] = []
    parts = [_Part(0, False)]
    stack = [("", 0, False, 0)]  # open elements: tag, node, left out, part
    opened = Counter()  # their tags
    pieces: list[str] = []
    at = 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((stack[-1][1], text, stack[-1][3]))

    def close(name: str) -> None:
        """Close the innermost open element of this name, and all inside it."""
        while stack[-1][0] != name:
            opened[stack.pop()[0]] -= 1
        opened[stack.pop()[0]] -= 1

    while at < len(page):
        tag = _TAG.search(page, at)
        if not stack[-1][2]:
            pieces.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            pieces.append(" ")
        if tag[1]:
            if opened[name]:
                last = len(stack) - 1
                while stack[last][0] != name and stack[last][0] not in BLOCK:
                    last -= 1
                if stack[last][0] in BLOCK:
                    close_block()
                close(name)
            continue
        if name in BLOCK:
            close_block()
            if any(e[0] == "p" for e in stack[-8:]):  # a block ends an open paragraph
                close("p")
            if name == "li" and stack[-1][0] == "li":
                close("li")
        if name in VOID or tag[3].endswith("/") and name not in BLOCK:
            continue
        _, parent, out, part = stack[-1]
        inside = nodes[parent].main
        main = inside or name in ("article", "main")
        if whole:
            out = out or name in UNSEEN
        elif not out:
            furniture, hint = _furniture(tag[3], main, name)
            out = name in LEFT_OUT or furniture
            if not out and (hint or name == "article" and not inside):
                parts.append(_Part(part, name == "article"))
                part = len(parts) - 1
        above = part if name == "h1" and not out else 0
        while above and not parts[above].headline:
            parts[above].headline, above = True, parts[above].parent
        if name in BLOCK and not out and len(stack) < MAX_DEPTH:
            nodes.append(Node(name, main))
            nodes[parent].children.append(len(nodes) - 1)
            parent = len(nodes) - 1
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        else:
            stack.append((name, parent, out, part))
            opened[name] += 1
    close_block()
    return nodes, [(node, text) for node, text, _ in blocks] if whole else _main_blocks(nodes, blocks, parts)


def align(a: list[Node], b: list[Node]) -> dict[int, int]:
    """Simple tree matching: the nodes of ``a`` matched with nodes of ``b``.

    Roots match if their labels do; their children are matched in order so that
    the number of matched nodes is largest.  Equal subtrees at either end of two
    lists of children are matched first.  What is left is aligned ``PIECE``
    children at a time, so long lists take time in proportion to their length.
    """
    shapes: dict[tuple, int] = {}
    sizes: dict[tuple[int, int], int] = {}
    pairings: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def measured(nodes: list[Node]) -> tuple[list[int], list[int]]:
        """A number for the shape of each node's subtree, and its nodes; children come after their parents."""
        shape, size = [0] * len(nodes), [1] * len(nodes)
        for i in range(len(nodes) - 1, -1, -1):
            children = nodes[i].children
            shape[i] = shapes.setdefault((nodes[i].label, *(shape[c] for c in children)), len(shapes))
            size[i] += sum(size[c] for c in children)
        return shape, size

    (shape_a, size_a), (shape_b, _) = measured(a), measured(b)

    def match(x: int, y: int) -> int:
        key = shape_a[x], shape_b[y]
        if key[0] == key[1]:
            return size_a[x]
        if key not in sizes:
            sizes[key] = 0 if a[x].label != b[y].label else 1 + sum(
                match(a[x].children[i], b[y].children[j]) for i, j in paired(x, y))
        return sizes[key]

    def paired(x: int, y: int) -> list[tuple[int, int]]:
        """Positions of the children of ``x`` and ``y`` that match."""
        key = shape_a[x], shape_b[y]
        if key not in pairings:
            xs, ys = a[x].children, b[y].children
            short, first, last = min(len(xs), len(ys)), 0, 0
            while first < short and shape_a[xs[first]] == shape_b[ys[first]]:
                first += 1
            while last < short - first and shape_a[xs[-1 - last]] == shape_b[ys[-1 - last]]:
                last += 1
            n, m = len(xs) - first - last, len(ys) - first - last
            found = [(i, i) for i in range(first)]
            pieces = -(-max(n, m) // PIECE) if n and m else 0
            for k in range(pieces):
                found += best(xs, ys, range(first + k * n // pieces, first + (k + 1) * n // pieces),
                              range(first + k * m // pieces, first + (k + 1) * m // pieces))
            pairings[key] = found + [(len(xs) - i, len(ys) - i) for i in range(last, 0, -1)]
        return pairings[key]

    def best(xs: list[int], ys: list[int], rows: range, columns: range) -> list[tuple[int, int]]:
        """The in-order pairs between two stretches of children that match most nodes."""
        table = [[0] * (len(columns) + 1)]
        for i in rows:
            above, row = table[-1], [0]
            for at, j in enumerate(columns):
                size = match(xs[i], ys[j])
                row.append(max(above[at + 1], row[at], above[at] + size))
            table.append(row)
        found, i, j = [], len(rows), len(columns)
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                found.append((rows[i], columns[j]))
        return found[::-1]

    found, todo = {}, [(0, 0)] if match(0, 0) else []
    while todo:
        x, y = todo.pop()
        found[x] = y
        todo += [(a[x].children[i], b[y].children[j]) for i, j in paired(x, y)]
    return found
