"""The main text of web pages by composite text density.

Text that people read sits in elements with many characters per tag and few of
them in links; menus are the opposite. Every element of a page gets such a
density, and the element whose children's densities add up highest holds the
article.
"""

from __future__ import annotations

import html
import math
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe template svg math".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
CLOSES_P = set("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split())
#: An opening tag ends an open element of these names, unless one of the barriers lies between.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
BARRIERS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}, "option": {"select"}}
#: Elements that never hold an article's text.
ASIDE = set("head nav footer aside form button select dialog menu object audio video canvas".split()) | RAW
#: Words in class, id or role that mark an element as something beside the article.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar sidenav aside complementary footer header masthead contentinfo "
    "comment comments respond replies disqus cookie cookies consent notice notices alert popup modal overlay newsletter subscribe "
    "subscription signup login search share sharing social related recommended recommendations widget pagination pager skip".split()
)
#: Names of what is no part of the article even where it stands inside it, and words that may stand beside them.
NEVER_TEXT = set(
    "ad ads advert adverts advertisement advertising sponsored promo comment comments respond replies disqus "
    "sidebar notice notices newsletter subscribe cookie cookies breadcrumb breadcrumbs".split()
)
PLACES = set("area banner block body box container entry form inline item list message page reader section site slot thread unit user widget wrapper".split())
#: Elements of a page's head; any other begins the body.
IN_HEAD = set("base basefont bgsound link meta noscript script style template title".split())


class Node:
    __slots__ = ("beside", "chars", "density", "kids", "link_chars", "link_tags", "name", "parent", "tags")

    def __init__(self, name: str, parent: Node | None):
        self.name, self.parent, self.kids = name, parent, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0
        self.beside = False  # named like something beside the article


def _named_beside(attributes: str) -> bool:
    return any(w in ASIDE_NAMES for m in NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()))


def _never_text(label: str) -> bool:
    """Whether a class such as user-comments or ad-slot-2 names a comment, advert or notice and nothing else."""
    words = [w for w in re.split(r"[-_\d]+", label) if w]
    return any(w in NEVER_TEXT for w in words) and all(w in NEVER_TEXT or w in PLACES for w in words)


def _set_aside(name: str, attributes: str, inside_article: bool) -> bool:
    """Inside an article most names prove nothing: an entry-header holds its title."""
    if name in ASIDE or name == "header" and not inside_article or HIDDEN.search(attributes):
        return True
    if inside_article or name in ("article", "main"):
        return any(_never_text(w) for m in NAMES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split())
    return _named_beside(attributes)


def parse(page: str) -> Node:
    """The page's elements, without those beside the article; strings are text.

    An element beside the article is read like any other, so it ends where the rules of
    HTML end it, with or without an end tag. Its parent just doesn't list it.
    """
    root = Node("html", None)
    top, at = root, 0
    page_end = len(page)
    while at < page_end:
        tag = TOKEN.search(page, at)
        start = tag.start() if tag else page_end
        if start > at:
            top.kids.append(html.unescape(page[at:start]))
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            node = top
            while node is not root and node.name != name and not (name in INLINE and node.name not in INLINE):
                node = node.parent
            if node is not root and node.name == name:
                top = node.parent
            continue
        node = top
        while node is not root and node.name != "head":
            node = node.parent
        if node is not root and name not in IN_HEAD:
            top = node.parent
        if name in ("html", "body"):
            continue
        if name in CLOSES_P or name in ENDS:
            node, wanted, barriers = top, ENDS.get(name, ("p",)), BARRIERS.get(name, {"td", "th", "li", "button"})
            while node is not root and node.name not in barriers:
                if node.name in wanted:
                    top = node.parent
                    break
                node = node.parent
        ancestors, node = False, top
        while node is not root and not ancestors:
            ancestors, node = node.name in ("article", "main"), node.parent
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else page_end
            continue
        node = Node(name, top)
        node.beside = ancestors and _named_beside(tag[3])
        if name in VOID or not _set_aside(name, tag[3], ancestors):
            top.kids.append(node)
        if name not in VOID and not tag[3].endswith("/"):
            top = node
    return root


def _measure(root: Node) -> list[Node]:
    """Count characters and tags from the leaves up; return the elements in page order."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [k for k in reversed(node.kids) if isinstance(k, Node)]
    for node in reversed(order):
        node.chars += sum(len(" ".join(k.split())) for k in node.kids if isinstance(k, str))
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            for count in ("chars", "link_chars", "link_tags"):
                setattr(node.parent, count, getattr(node.parent, count) + getattr(node, count))
            node.parent.tags += node.tags + 1
    chars, links = max(root.chars, 1), root.link_chars
    for node in order:
        if node.chars:
            tags, link_chars, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
            base = math.log(node.chars / max(node.chars - node.link_chars, 1) * node.link_chars + links / chars * node.chars + math.e)
            node.density = node.chars / tags * max(math.log(node.chars / link_chars * tags / link_tags + 1) / math.log(base + 1), 0)
    return order


def _link_list(node: Node) -> bool:
    """Whether an element is named like a menu or share bar and is one: several links, and little else."""
    return node.beside and node.link_tags > 1 and 2 * node.link_chars > node.chars and not _has_title(node)


def _has_title(node: Node) -> bool:
    stack = [node]
    while stack:
        item = stack.pop()
        if item.name == "h1":
            return True
        stack += [k for k in item.kids if isinstance(k, Node)]
    return False


def _text(node: Node) -> str:
    """Blocks in page order, joined by one space; white space inside a block is one space."""
    parts, stack = [], [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
            continue
        if _link_list(item):
            parts.append(" ")
            continue
        if item.name not in INLINE:
            parts.append(" ")
            stack.append(" ")
        stack += reversed(item.kids)
    return " ".join("".join(parts).split())


def main_text(page: str) -> str:
    """The article of one page, empty if the page has no text.

    The element with the highest sum of its children's densities is the core.
    An ``article`` or ``main`` element around it is taken whole. Elsewhere, the
    least density on the way from the core up to the body is the threshold:
    siblings along that way that reach it belong to the article too.
    """
    root = parse(page)
    order = _measure(root)
    if not root.chars:
        return ""
    core = max(order, key=lambda n: sum(k.density for k in n.kids if isinstance(k, Node)) or n.density * 1e-6)
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    for node in reversed(path):
        if node.name in ("article", "main"):
            return _text(node)
    threshold = min(n.density for n in path)
    for node in path[1:]:
        below = path[path.index(node) - 1]
        node.kids = [k for k in node.kids if k is below or isinstance(k, str) or k.density >= threshold]
    return _text(root)


@F.arrow_udf(T.StringType())
def extract_main_text(pages: pa.Array) -> pa.Array:
    """Column function: the main text of each page's HTML; null or no text gives an empty string."""
    return pa.array([main_text(p) if p else "" for p in pages.to_pylist()], pa.string())
