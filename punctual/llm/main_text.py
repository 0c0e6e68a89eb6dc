"""The main text of web pages by tree scoring.

Every paragraph passes points for its length and its commas to the elements
that hold it, discounted by the share of its text inside links.  The element
with most points holds the article; siblings that score alike belong to it.

Names of elements and forms only hint at what is no article: an element that
they mark stays if the page's heading is in it, or if nothing else has text."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
# Elements that never hold article text.
LEFT_OUT = frozenset(
    "head nav footer aside script style noscript template iframe button select textarea title menu dialog "
    "svg object canvas".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Start tags that end an open element of these names.
CLOSES = {name: frozenset(["p"]) for name in BLOCKS - {"br", "body", "html", "td", "th", "tr", "option"}} | {
    "li": frozenset(["li", "p"]),
    "dt": frozenset(["dt", "dd", "p"]),
    "dd": frozenset(["dt", "dd", "p"]),
    "tr": frozenset(["tr", "td", "th", "p"]),
    "td": frozenset(["td", "th", "p"]),
    "th": frozenset(["td", "th", "p"]),
    "option": frozenset(["option"]),
}
# An implied end does not reach beyond these.
SCOPES = frozenset("table ul ol dl div article section body html td th blockquote main".split())
PARAGRAPHS = frozenset("p pre td blockquote li dd div section article main".split())
ARTICLES = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Beside the best element, these belong to the article unless they are mostly links.
PROSE = HEADINGS | frozenset("p blockquote pre ul ol dl table figure section".split())
# Open elements that a start tag can end or that limit how far it reaches.
MARKS = SCOPES | frozenset().union(*CLOSES.values())
# Words in an element's class, id or role that mark it as no part of an article.
NAMES_LEFT_OUT = frozenset(
    "ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr masthead menu menubar modal nav navbar navigation newsletter "
    "notice notices notification outbrain pager pagination popup promo promotion recommended related replies respond "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe taboola toolbar widget".split()
)
READERS = frozenset("comment comments disqus replies respond".split())
# A name with one of these says what a page has or allows, not what it is.
STATES = frozenset("closed disabled enabled has is no off on open with without".split())
LEAST_PARAGRAPH = 25
SIBLING_SHARE = 0.2

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-zA-Z][^>]*(?:>|\Z)""",
    re.S,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    name: str
    parent: Element | None = None
    left_out: bool = False
    suspect: bool = False
    children: list[Element | str] = field(default_factory=list)
    points: float = 0.0


@dataclass(eq=False)
class Suspect:
    """An element that its name marks, with the text inside it that no inner
    one holds (`own`), all its text, and whether it has headings of its own."""

    element: Element | None = None
    own: int = 0
    total: int = 0
    titled: bool = False
    framing: bool = False
    inner: list[Suspect] = field(default_factory=list)


def is_suspect(name: str, attributes: str) -> bool:
    if name in ("html", "body"):
        return False
    marks = READERS if name in ARTICLES else NAMES_LEFT_OUT
    for found in NAMED.findall(attributes):
        for one in " ".join(found).split():
            words = {w.lower() for w in NAME_WORDS.findall(one)}
            if not marks.isdisjoint(words) and STATES.isdisjoint(words):
                return True
    return name == "form"


def parsed(page: str) -> Element:
    """The page's elements; unclosed and stray tags are allowed for, and a tag
    that the page's end cuts off is markup."""
    root = Element("html")
    # Open elements, how many there are of each name, and where MARKS are.
    path, count, marks = [root], Counter(), []
    at = 0

    def close(depth: int) -> None:
        while len(path) > depth:
            count[path.pop().name] -= 1
        while marks and marks[-1] >= depth:
            marks.pop()

    while at < len(page):
        tag = MARKUP.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            path[-1].children.append(html.unescape(text))
        if not tag:
            break
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if closing:
            if count[name]:
                depth = len(path) - 1
                while path[depth].name != name:
                    depth -= 1
                close(depth)
            continue
        implied, ended = CLOSES.get(name, frozenset()), None
        for depth in reversed(marks) if implied else ():
            if path[depth].name in implied:
                ended = depth
            elif path[depth].name in SCOPES:
                break
        if ended is not None:
            close(ended)
        # A page's header goes, but not the heading of an article.
        left_out = name in LEFT_OUT or name == "header" and not (count["article"] or count["main"])
        element = Element(name, path[-1], left_out, is_suspect(name, tag[3]))
        path[-1].children.append(element)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            if name in MARKS:
                marks.append(len(path))
            count[name] += 1
            path.append(element)
    return root


def leave_out_suspects(root: Element) -> None:
    """Leave out the elements that their names mark, but for those around the
    page's own heading, and, where too little text is outside them all, for the
    largest that has headings (or is a form with paragraphs)."""
    top = Suspect()
    path, found = [top], []
    for node, _, ended in walked(root):
        if isinstance(node, str):
            path[-1].own += len(node.strip())
        elif node.suspect and ended:
            inner = path.pop()
            inner.total += inner.own
            path[-1].total += inner.total
        elif node.suspect:
            path.append(Suspect(node))
            path[-2].inner.append(path[-1])
            found.append(path[-1])
        elif not ended and (node.name in HEADINGS or node.name in ARTICLES or node.name == "p"):
            for around in reversed(path[1:]) if node.name in ("h1", "main") else path[-1:]:
                if around.framing:
                    break
                around.framing = node.name in ("h1", "main")
                around.titled = around.titled or node.name != "p" or around.element is not None and around.element.name == "form"
    # What holds a titled element is titled too.
    for one in reversed(found):
        one.titled = one.titled or any(i.titled for i in one.inner)
    kept = {id(one) for one in found if one.framing}
    text = top.own + sum(one.own for one in found if one.framing)
    around = top
    while text < LEAST_PARAGRAPH and (titled := [i for i in around.inner if i.titled]):
        around = max(titled, key=lambda i: i.total)
        text += 0 if id(around) in kept else around.own
        kept.add(id(around))
    for one in found:
        one.element.left_out = id(one) not in kept


def walked(root: Element) -> Iterator[tuple[Element | str, Element, bool]]:
    """All kept nodes in page order: the node, its parent and whether this is
    its end.  Works on trees of any depth."""
    stack: list[tuple[Element | str, Element, bool]] = [(root, root, False)]
    while stack:
        node, parent, ended = stack.pop()
        yield node, parent, ended
        if isinstance(node, Element) and not ended:
            stack.append((node, parent, True))
            stack.extend((c, node, False) for c in reversed(node.children) if isinstance(c, str) or not c.left_out)


def scored(root: Element) -> list[Element]:
    """Elements that got points from the paragraphs below them."""
    lengths: list[list[float]] = []
    links, holders = 0, {}
    for node, parent, ended in walked(root):
        if isinstance(node, str):
            if lengths:
                size = len(" ".join(node.split()))
                # Text counts for the nearest paragraph element.
                lengths[-1][0] += size
                lengths[-1][1] += node.count(",")
                lengths[-1][2] += size if links else 0
            continue
        links += (node.name == "a") * (-1 if ended else 1)
        if node.name not in PARAGRAPHS:
            continue
        if not ended:
            lengths.append([0, 0, 0])
            continue
        size, commas, linked = lengths.pop()
        if size < LEAST_PARAGRAPH:
            continue
        points = (1 + commas + min(size / 100, 3)) * (1 - linked / size)
        # Loose text counts for its own element, a paragraph's for those above.
        holder = node if node.name in ("div", "section", "article", "main") else node.parent
        share = 1.0
        for _ in range(3):
            if holder is None:
                break
            holder.points += points * share
            holders[id(holder)] = holder
            holder, share = holder.parent, share / 2
    return list(holders.values())


def blocks_of(root: Element) -> list[str]:
    blocks, words = [], []
    for node, _, _ in walked(root):
        if isinstance(node, str):
            words.append(node)
        elif node.name in BLOCKS:
            blocks.append("".join(words))
            words = []
    blocks.append("".join(words))
    return [" ".join(b.split()) for b in blocks if b and not b.isspace()]


def article_text(page: str | None) -> str:
    """The article of a page: its blocks joined by one space, each with white
    space turned into single spaces.

    A page without an element that scores, such as one of short lines only,
    gives the text of its article elements, or else all text outside menus and
    the like.  Of elements with equal points the first holds the article.  Null
    and empty pages give an empty text; the time a page takes grows with its
    length."""
    if not page:
        return ""
    root = parsed(page)
    leave_out_suspects(root)
    holders = scored(root)
    if not holders:
        return " ".join(blocks_of(Element("div", children=outermost_articles(root) or [root])))
    best = max(holders, key=lambda e: e.points)
    # A whole article is wanted, not only its best section.
    above = best.parent
    while above is not None:
        if above.name in ARTICLES:
            best = above
        above = above.parent
    if best.parent is None:
        return " ".join(blocks_of(best))
    least = best.points * SIBLING_SHARE
    apart = best.name in ARTICLES and best.parent.name in ("body", "html")
    kept = [e for e in best.parent.children if e is best or is_alike(e, best, least) or not apart and is_prose(e)]
    return " ".join(blocks_of(Element("div", children=kept)))


def outermost_articles(root: Element) -> list[Element | str]:
    found, depth = [], 0
    for node, _, ended in walked(root):
        if isinstance(node, Element) and node.name in ARTICLES:
            if not ended and not depth:
                found.append(node)
            depth += -1 if ended else 1
    return found


def is_alike(node: Element | str, best: Element, least: float) -> bool:
    return isinstance(node, Element) and not node.left_out and node.name == best.name and node.points >= max(least, 1)


def is_prose(node: Element | str) -> bool:
    """Text, headings, paragraphs and lists beside the best element, unless
    most of it is links."""
    if isinstance(node, str):
        return True
    if node.left_out or node.name not in PROSE:
        return False
    size = linked = links = 0
    for part, _, ended in walked(node):
        if isinstance(part, str):
            size += len(part.strip())
            linked += len(part.strip()) if links else 0
        elif part.name == "a":
            links += -1 if ended else 1
    return 2 * linked <= size


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """`page_id`, `url`, `text` and `n_chars` (its code points) of every row."""

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            text = frame["html"].map(article_text, na_action=None).astype(object)
            yield pd.DataFrame(
                {"page_id": frame["page_id"], "url": frame["url"], "text": text, "n_chars": text.map(len).astype("int64")}
            )

    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    )
    return rows.mapInPandas(extract, "page_id long, url string, text string, n_chars long")
