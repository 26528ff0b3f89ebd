"""Main text of web pages by composite text density.

Every block of the page gets a density: its characters outside links per tag.
The densities of a block's children are summed, and the block with the largest
sum holds the article. The smallest density on the way from that block up to
the body is the threshold at which blocks beside this way still count as
article. Where a page marks its article (``article`` or ``main`` elements), the
marked elements are what is compared, and each is kept or left out as a whole.

Sections beside a chosen one and headings directly before chosen text are short
by nature and need no density. Blocks made up of links are left out everywhere.

Blocks that are no article by their tag or name (menus, footers, adverts,
forms, comments and the like) are left out before the densities are taken. A
form or a block with such a name that holds most of the page's unlinked text is
a wrapper around the article and stays.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*'|["'])*?)(?:>|$)"""
    r"|<[!?/][^>]*(?:>|$)", re.I | re.S)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 "
                           "h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
ENDS_ITEM = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th",
             "option": "option"}
HOLDS_ITEMS = frozenset("ul ol dl table menu select".split())
NO_ARTICLE = frozenset("head nav header footer aside form button select menu dialog".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                  "consent cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter "
                  "notice notices pagination popup promo promoted related replies respond share sharing sidebar "
                  "signup social sponsor sponsored subscribe toolbar widget".split())
ADVERTS = frozenset("ad ads advert adverts advertisement advertising newsletter promo promoted share sharing social "
                    "sponsor sponsored subscribe".split())  # left out within a paragraph, too
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MARKS = frozenset(["article", "main"])
GROUPS = frozenset("div section ul ol dl table".split())
READERS = frozenset("comment comments disqus replies respond".split())  # may outweigh the article
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block:
    """A block element; its text is kept as pieces and child blocks in page order."""

    __slots__ = ("children", "dropped", "links", "link_chars", "parent", "parts", "tag", "tags", "chars", "may_wrap")

    def __init__(self, tag: str, parent: Block | None, dropped: bool, may_wrap: bool = False):
        self.tag, self.parent, self.dropped, self.may_wrap = tag, parent, dropped, may_wrap
        self.parts: list[str | Block] = []
        self.children: list[Block] = []
        self.tags = self.links = self.chars = self.link_chars = 0


def is_no_article(tag: str, attributes: str, names: frozenset[str] = NAMES) -> bool:
    if tag in NO_ARTICLE:
        return True
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        words = "".join(values).lower().split()
        if name.lower() == "role":
            if ROLES.intersection(words):
                return True
        elif any(w in names or names.intersection(re.split("[-_]+", w)) for w in words):
            return True
    return False


def may_be_wrapper(tag: str, attributes: str) -> bool:
    """Whether a block that is no article by its tag or name can still be a wrapper around one."""
    if tag in NO_ARTICLE and tag != "form":
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        words = "".join(values).lower().split()
        if name.lower() == "role":
            if ROLES.intersection(words) - {"form"}:
                return False
        elif any(re.split("[-_]+", w)[0] in READERS for w in words):
            return False
    return True


def keep_wrappers(root: Block) -> None:
    """Take back the dropping of possible wrappers that hold most of the page's unlinked text.

    On pages that mark their article, a block without it is no wrapper, however long an advert it holds.
    """
    blocks, unlinked, marked = [root], {}, {}
    for block in blocks:
        blocks.extend(block.children)
        unlinked[id(block)] = block.chars - block.link_chars
        marked[id(block)] = block.tag in MARKS
    for block in reversed(blocks[1:]):
        unlinked[id(block.parent)] += unlinked[id(block)]
        marked[id(block.parent)] |= marked[id(block)]
    for block in blocks:
        if block.may_wrap and 2 * unlinked[id(block)] > unlinked[id(root)] and marked[id(block)] == marked[id(root)]:
            block.dropped = False


def parse(html: str) -> Block:
    """The page's blocks. Unclosed and misplaced tags are repaired the way browsers do."""
    root = block = Block("body", None, False)
    links, at = 0, 0
    unclosed: Counter[str] = Counter()  # saves looking for a tag that isn't open
    within_advert = 0  # open tags within an inline advert that share its name

    def text(piece: str) -> None:
        if piece:
            piece = unescape(piece)
            block.parts.append(piece)
            size = len(piece.strip())
            block.chars += size
            if links:
                block.link_chars += size

    def close(names: frozenset[str] | set[str], within: frozenset[str]) -> None:
        nonlocal block
        if not any(unclosed[name] for name in names):
            return
        node = block
        while node is not root and node.tag not in names:
            if node.tag in within:
                return
            node = node.parent
        if node is not root:
            while block is not node.parent:
                unclosed[block.tag] -= 1
                block = block.parent

    def begin(inner: Block) -> None:
        nonlocal block
        block.parts.append(inner)
        block.children.append(inner)
        unclosed[inner.tag] += 1
        block = inner

    for found in TOKEN.finditer(html):
        text(html[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if found["end"]:
            if tag == "a":
                links = 0
            if tag == block.tag and within_advert:
                within_advert -= 1
            elif tag == block.tag or tag not in INLINE and tag not in VOID:
                close({tag}, frozenset())
            continue
        if tag in INLINE and tag not in VOID:
            if block.tag in INLINE:
                within_advert += tag == block.tag
            elif is_no_article(tag, found["rest"], ADVERTS):
                within_advert = 0
                begin(Block(tag, block, True))
                continue
            block.tags += 1
            if tag == "a":
                links = 1
                block.links += 1
            continue
        if tag in VOID:
            block.tags += 1
            if tag in ("br", "hr"):
                block.parts.append(" ")
            continue
        if tag in ENDS_PARAGRAPH:
            close({"p"}, frozenset())
        if tag in ENDS_ITEM:
            close(set(ENDS_ITEM[tag].split()), HOLDS_ITEMS)
        links = 0
        dropped = is_no_article(tag, found["rest"])
        within_advert = 0
        begin(Block(tag, block, dropped, dropped and may_be_wrapper(tag, found["rest"])))
    text(html[at:])
    keep_wrappers(root)
    return root


def in_order(root: Block) -> list[Block]:
    """All blocks of the article's candidates, parents first; no recursion, so depth is no limit."""
    found, left = [], [root]
    while left:
        block = left.pop()
        found.append(block)
        left.extend(c for c in reversed(block.children) if not c.dropped)
    return found


def text_of(chosen: list[Block]) -> str:
    pieces: list[str] = []
    left: list[str | Block] = list(reversed(chosen))
    while left:
        part = left.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif not part.dropped:
            left.append(" ")
            left.extend(reversed(part.parts))
            left.append(" ")
    return " ".join("".join(pieces).split())


def density(block: Block) -> float:
    """Characters outside links per tag, the block's own tag included."""
    return (block.chars - block.link_chars) / (block.tags + 1)


def is_linked(block: Block) -> bool:
    """Whether most of a block's text belongs to links."""
    return 2 * block.link_chars > block.chars


def main_text(html: str | None) -> str:
    """The article of one page, white space collapsed; empty for null, empty or text-free pages."""
    if not html:
        return ""
    root = parse(html)
    blocks = in_order(root)
    sums = {id(b): density(b) for b in blocks}  # so far of a block's own text
    for block in reversed(blocks[1:]):
        up = block.parent
        up.chars += block.chars
        up.link_chars += block.link_chars
        up.tags += block.tags + 1
        up.links += block.links
        sums[id(up)] += density(block)
    for block in blocks[1:]:
        if block.tag in GROUPS and block.links > 2 and is_linked(block):
            block.dropped = True
    blocks = in_order(root)

    marked: dict[int, Block] = {}  # each block's outermost marked element
    for block in blocks:
        mark = marked.get(id(block.parent)) or (block if block.tag in MARKS and block.chars else None)
        if mark:
            marked[id(block)] = mark
    best = max((b for b in blocks if id(b) in marked or not marked), key=lambda b: sums[id(b)])  # the outermost of equals
    way = [best]
    while way[-1].parent is not None:
        way.append(way[-1].parent)
    threshold = min(density(b) for b in way)
    if marked:
        chosen = {id(b) for b in blocks if marked.get(id(b)) is b and (b is marked[id(best)] or density(b) >= threshold)}
    else:
        chosen = {id(best)}
        for inner, up in zip(way, way[1:], strict=False):
            chosen |= {id(b) for b in up.children if b is not inner and b.chars and (
                density(b) >= threshold or b.tag == inner.tag == "section" and not is_linked(b))}
    following = None
    for block in reversed(blocks):  # the block after it comes first
        if block.parent is None or not block.chars:
            continue
        if block.tag in HEADINGS and following is not None and following.parent is block.parent and id(following) in chosen:
            chosen.add(id(block))
        following = block
    return text_of([b for b in blocks if id(b) in chosen])


def extract_main_text(html: Column | str) -> Column:
    """The main text of each page; an empty string where there is none."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None).astype(object)
    return extract(html)
