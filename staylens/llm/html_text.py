"""The main text of web pages, found by scoring the containers of their paragraphs."""

import html
import re
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrow import slices

_RAW = "script|style|noscript|textarea|title|iframe|noembed|noframes|xmp"
#: Comments, elements whose content is no markup, tags (also cut off by the page's end), and declarations.
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<({_RAW})(?=[\s/>])[^>]*>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))
    |<[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|display\s*:\s*none""", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that hold text of their own; their points go to the elements around them.
PARAGRAPHS = HEADINGS | {"p", "li", "td", "th", "dt", "dd", "pre", "blockquote", "figcaption", "caption", "summary"}
UNWANTED = {"nav", "footer", "aside", "button", "select", "dialog", "menu", "svg", "canvas", "audio", "video", "object", "template"}
CONTAINERS = {"html", "body", "div", "section", "article", "main", "header", "form", "fieldset", "figure", "details", "address", "center", "ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "tr"}
TRACKED = PARAGRAPHS | UNWANTED | CONTAINERS
#: An element that opens ends an open one of these, unless the second group stands between them.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
#: Words in the class, id or role of an element that holds no part of the article.
UNWANTED_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar",
    "footer", "contentinfo", "sidebar", "complementary", "widget", "related", "recommended", "share", "sharing", "social",
    "cookie", "cookies", "consent", "gdpr", "notice", "notification", "alert", "popup", "modal", "dialog", "overlay", "disclaimer",
    "newsletter", "subscribe", "subscription", "signup", "login", "search", "comment", "comments", "disqus", "respond", "replies",
}
HEADER_NAMES = {"header", "masthead", "banner", "topbar"}
ARTICLE_NAMES = {"article", "post", "entry", "story", "content"}
#: First words of names that say what stands beside an element, not what it is.
ASIDE_NAMES = {"has", "with", "no", "without"}


def extract_text(pages: DataFrame, id_cols: Sequence[str] = ("page_id",), html_col: str = "html") -> DataFrame:
    """The article in each page, without menus, headers, footers, adverts, forms and comments.

    Paragraphs pass points for their length and commas to the elements around them, less for those
    further out and for text in links. The container with most points is kept, or else the article
    or main element around it, together with siblings that hold text of the same kind. See
    `main_text` for how elements are told apart.

    Returns the id columns and text for each row, repeated rows included. Character references are decoded,
    white space counts as one space, blocks are joined by one. Null, empty and textless pages give
    an empty text. Pages are read whole, each by itself, so they need no shuffle.
    """
    rows = pages.select(F.struct(*id_cols).alias("id"), pages[html_col].cast("string").alias("html"))

    def extract(batches):
        for batch in slices(batches, "html"):
            texts = [main_text(page or "") for page in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return rows.mapInArrow(extract, f"id {rows.schema['id'].dataType.simpleString()}, text string").select("id.*", "text")


class _Page:
    """The elements of a page that form blocks, in the order they open, and its blocks of text."""

    def __init__(self, page: str):
        self.tags, self.parents, self.dropped, self.forms, self.article = ["html"], [0], [False], [False], [False]
        self.blocks: list[tuple[int, str, float]] = []
        self._stack, self._open, self._pieces, self._linked, self._in_link = [0], Counter(html=1), [], 0, False
        end = 0
        for found in _MARKUP.finditer(page):
            self._text(page[end : found.start()])
            end = found.end()
            if found[3]:
                self._tag(found[3].lower(), bool(found[2]), found[4])
        self._text(page[end:])
        self._end_block()

    def _text(self, text: str) -> None:
        if text:
            text = html.unescape(text)
            self._pieces.append(text)
            if self._in_link:
                self._linked += len(text)

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                self.blocks.append((self._stack[-1], text, min(1.0, self._linked / len(text))))
            self._pieces, self._linked = [], 0

    def _tag(self, tag: str, closes: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not closes
        elif tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag in TRACKED:
            self._end_block()
            if closes:
                self._close({tag}, ())
                return
            if tag not in UNWANTED or tag in ("nav", "footer", "aside", "menu"):
                self._close({"p"}, ("button",))
            if tag in ENDS:
                self._close(*ENDS[tag])
            if tag not in ("html", "body") and not (tag == "svg" and attributes.endswith("/>")):
                self._push(tag, attributes)

    def _close(self, tags: set, limits) -> None:
        """Ends the innermost open element of these kinds and all within it; none if a limit stands inside of it."""
        if not any(self._open[t] for t in tags):
            return
        for depth in range(len(self._stack) - 1, 0, -1):
            tag = self.tags[self._stack[depth]]
            if tag in limits:
                return
            if tag in tags:
                self._open.subtract(self.tags[node] for node in self._stack[depth:])
                del self._stack[depth:]
                return

    def _push(self, tag: str, attributes: str) -> None:
        parent = self._stack[-1]
        within = self.article[parent]
        self.article.append(within or tag in ("article", "main"))
        self.dropped.append(self.dropped[parent] or tag in UNWANTED or (tag == "header" and not within) or _unwanted(tag, attributes, within))
        self.forms.append(self.forms[parent] or tag == "form")
        self._stack.append(len(self.tags))
        self._open[tag] += 1
        self.tags.append(tag)
        self.parents.append(parent)


def _unwanted(tag: str, attributes: str, within: bool) -> bool:
    """Whether an element's attributes say that it holds no part of the article."""
    if len(attributes) < 4:
        return False
    if _HIDDEN.search(re.sub(r"""=\s*(?:"[^"]*"|'[^']*')""", lambda value: value[0] if "display" in value[0] else "", attributes)):
        return True
    if tag in ("article", "main"):
        names = [n for n in _NAMES.findall(attributes) if "comment" in "".join(n).lower()]
    else:
        names = _NAMES.findall(attributes)
    for name in " ".join("".join(n) for n in names).split():
        words = [w.lower() for w in _NAME_WORDS.findall(name)]
        if not words or words[0] in ASIDE_NAMES:
            continue
        words.append("".join(words))
        if not UNWANTED_NAMES.isdisjoint(words):
            return True
        if not within and not HEADER_NAMES.isdisjoint(words) and ARTICLE_NAMES.isdisjoint(words):
            return True
    return False


def main_text(page: str) -> str:
    """The text of the page's article.

    Elements go by their kind, or by words in their class, id or role, such as "sidebar". A form
    counts as unwanted unless the whole page stands in one. A header within an article stays, as it
    holds the headline.
    """
    tree = _Page(page)
    wanted = [(node, text, links) for node, text, links in tree.blocks if not tree.dropped[node] and not tree.forms[node]]
    wanted = wanted or [(node, text, links) for node, text, links in tree.blocks if not tree.dropped[node]]
    if not wanted:
        return ""
    points, size, linked = ([0.0] * len(tree.tags) for _ in range(3))
    for node, text, links in wanted:
        size[node] += len(text)
        linked[node] += len(text) * links
        worth = (1 + text.count(",") + len(text) / 100) * (1 - links)
        around = tree.parents[node] if tree.tags[node] in PARAGRAPHS else node
        for share in (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12):
            points[around] += worth * share
            if not around:
                break
            around = tree.parents[around]
    for node in range(len(tree.tags) - 1, 0, -1):
        size[tree.parents[node]] += size[node]
        linked[tree.parents[node]] += linked[node]
    density = [part / whole if whole else 0.0 for part, whole in zip(linked, size)]
    best = max(range(len(points)), key=lambda node: points[node] * (1 - density[node]))
    top = _enclosing(tree, best)
    kept = [False] * len(tree.tags)
    for node in range(len(tree.tags)):
        beside = node and tree.parents[node] == tree.parents[top] and density[node] < 0.25 and (tree.tags[node] in PARAGRAPHS or points[node] >= points[best] / 5)
        menu = not tree.article[node] and tree.tags[node] not in PARAGRAPHS and density[node] > 0.8
        kept[node] = node == top or ((beside or (node > 0 and kept[tree.parents[node]])) and not menu)
    outside = tree.parents[top]
    return " ".join(text for node, text, links in wanted if kept[node] or (node == outside != top and links < 0.25))


def _enclosing(tree: _Page, node: int) -> int:
    """The outermost article around a node, or else the innermost main element, or else the node."""
    article, main, at = None, None, node
    while at:
        if tree.tags[at] == "article":
            article = at
        elif tree.tags[at] == "main":
            main = main or at
        at = tree.parents[at]
    return article or main or node
