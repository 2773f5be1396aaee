"""Main text of web pages, by what a site's pages have in common.

The pages of one host are merged into a site style tree: elements that lie under the same tags and
classes are one node. A node matters for its presentation if pages fill it with different elements, and for its
content if they fill it with different texts; both are measured by entropy over the pages that have it. Nodes of
low importance, such as menus that every page repeats, are removed from each page. Elements that are
marked as navigation, adverts and the like go in any case, as their texts may differ on every page, and
elements marked as the article stay, also inside a form or an element marked as something else.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marquee.llm.tables import written

# Weight of content against presentation falls with this power of the number of different presentations.
DECAY = 0.9
# Nodes under this importance are removed, if such a share of the host's pages have the node.
LOW = 0.3
MIN_SHARE = 0.01
BROADCAST_NODES = 50_000

# A comment, a tag with well-formed or other attributes, or a declaration.
NODE = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+(?=>)|[^>]*)>|<[!?][^>]*>""", re.S
)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))")
VALUE = re.compile(r"=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]+)")
WORD = re.compile(r"[a-z]+")
# Elements without content, whose text is no prose, that run on in a line, and that the next one of their kind ends.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template svg".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em embed font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
ENDED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
NOT_TEXT = frozenset("head nav footer aside button select dialog menu object canvas audio video".split()) | RAW
ARTICLE = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A form around an article, or around such a share of the page's text, wraps the page; other forms are left out.
WRAPS_PAGE = 0.8
# A class such as no-sidebar or has-ads says something about the page, not about the element.
ABOUT_PAGE = frozenset("no has with without".split())
# Words in class, id and role that mark an element as something other than the article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice gdpr popup modal overlay"
    " nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead contentinfo complementary search dialog alert"
    " comment comments disqus respond replies reply share sharing social related recommended newsletter subscribe subscription signup login pagination pager widget toolbar".split()
)
# Comments are often articles of their own.
COMMENT = frozenset("comment comments reply replies respond".split())
# Whether an element is left out: no, until an article begins in it, or with all that it has.
KEPT, UNTIL_ARTICLE, LEFT_OUT = range(3)


class Page:
    """The texts of one page, each with its style node and whether it must stay, and each node's sequence of children."""

    def __init__(self, html: str):
        self.texts: list[tuple[int, str, bool]] = []
        self.children: dict[int, list[str]] = {0: []}
        # Open elements: tag, style node, whether it is left out and whether it lies in an article.
        self.open = [("", 0, KEPT, False)]
        # The place of each open form in ``open``, its first text and whether it lies in an article; texts and the latter of ended ones.
        self.forms: list[tuple[int, int, bool]] = []
        self.ended_forms: list[tuple[int, int, bool]] = []
        # The first text of each article.
        self.articles: list[int] = []
        at = 0
        while match := NODE.search(html, at):
            self._text(html[at : match.start()])
            at = match.end()
            close, tag = match[1], (match[2] or "").lower()
            if not tag:
                continue
            if close:
                self._end(tag)
            elif tag in RAW and not match[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            else:
                self._start(tag, match[3])
        self._text(html[at:])
        self._close(1)
        self._leave_out_forms()

    def _text(self, text: str) -> None:
        _, node, left_out, in_article = self.open[-1]
        if text and left_out == KEPT:
            self.texts.append((node, unescape(text), in_article))

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self.texts.append((0, " ", True))
        if tag in EMPTY:
            return
        if tag in ENDED_BY_NEXT and self.open[-1][0] == tag:
            self.open.pop()
        _, parent, left_out, in_article = self.open[-1]
        marks = {}
        if attributes.strip():
            marks = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in ATTRIBUTE.finditer(attributes)}
        style = " ".join([tag, *marks.get("class", "").split()])
        named = set(WORD.findall(" ".join(marks.get(k, "") for k in ("class", "id", "role"))))
        hidden = "hidden" in attributes.lower() and "hidden" in re.split(r"[\s/]+", VALUE.sub(" ", attributes).lower())
        hidden = hidden or "display:none" in marks.get("style", "").replace(" ", "")
        if in_article:
            # Ids here are often made from headings, and a class such as related-work belongs to the text: only whole names count.
            whole = {*marks.get("class", "").split(), *marks.get("role", "").split()}
            marked = whole & MARKS or tag not in HEADINGS and marks.get("id") in COMMENT
        else:
            marked = named & (MARKS | {"header"}) and not named & ABOUT_PAGE
        is_article = tag in ARTICLE or marks.get("role") in ARTICLE
        if left_out == UNTIL_ARTICLE and is_article and not in_article and not named & COMMENT:
            left_out = KEPT
        if hidden or tag in NOT_TEXT or tag == "header" and not in_article:
            left_out = LEFT_OUT
        elif marked and tag not in ARTICLE and tag not in ("html", "body"):
            left_out = max(left_out, UNTIL_ARTICLE)
        if tag in INLINE:
            node = parent
        else:
            node = xxhash.xxh64_intdigest(style, parent & 0xFFFFFFFFFFFFFFFF) - (1 << 63)
            self.children.setdefault(parent, []).append(style)
            self.children.setdefault(node, [])
        if tag == "form":
            self.forms.append((len(self.open), len(self.texts), in_article))
        if is_article and left_out == KEPT:
            self.articles.append(len(self.texts))
        self.open.append((tag, node, left_out, in_article or is_article))

    def _end(self, tag: str) -> None:
        if tag not in INLINE:
            self.texts.append((0, " ", True))
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self._close(i)
                break

    def _close(self, place: int) -> None:
        """End the open elements from ``place`` on."""
        del self.open[place:]
        while self.forms and self.forms[-1][0] >= place:
            _, start, in_article = self.forms.pop()
            self.ended_forms.append((start, len(self.texts), in_article))

    def _leave_out_forms(self) -> None:
        """Drop the texts of all forms that don't wrap the page."""

        def size(start: int, end: int) -> int:
            return sum(len("".join(text.split())) for _, text, _ in self.texts[start:end])

        whole = size(0, len(self.texts)) if self.ended_forms else 0
        for start, end, in_article in self.ended_forms:
            wraps = any(start <= at < end for at in self.articles) or size(start, end) >= WRAPS_PAGE * whole
            if in_article or not wraps:
                self.texts[start:end] = [(0, " ", True)] * (end - start)

    def text(self, unimportant=frozenset()) -> str:
        """All texts but those of unimportant nodes outside the article, white space as one space.

        Without an article, the node with most of the page's text is taken for it. If that node is unimportant, the site has
        near copies of this page, which say nothing about what is a menu, and all texts stay.
        """
        if unimportant and not self.has_article():
            sizes = Counter()
            for node, text, _ in self.texts:
                sizes[node] += len("".join(text.split()))
            if max(sizes, key=sizes.get, default=0) in unimportant:
                unimportant = frozenset()
        return " ".join("".join(t for node, t, stays in self.texts if stays or node not in unimportant).split())

    def has_article(self) -> bool:
        """Whether any text lies in an element that is marked as the article."""
        return any(stays and not text.isspace() for _, text, stays in self.texts)

    def features(self) -> set[tuple[int, int, int]]:
        """(node, kind, value) of the page: each node, its presentation (1) and its texts (2), as hashes."""
        found = {(node, 0, 0) for node in self.children}
        found |= {(node, 1, _hash(" ".join(styles))) for node, styles in self.children.items()}
        return found | {(node, 2, _hash(text.strip())) for node, text, _ in self.texts if not text.isspace()}


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def style_tree(pages: DataFrame) -> DataFrame:
    """(host, node, pages, importance) for each style node of each host; ``pages`` has host and html.

    With m pages that have the node, a presentation or text that n of them share has the entropy log n / log m:
    0 if it is one page's own, 1 if all have it. Content matters by how far the mean entropy of the node's texts is from 1,
    presentation by the entropy of its distribution.

    Copies of a page count once, as they would make its whole text look like a menu. Only where an article is
    marked, which stays in any case, does each copy count.
    """

    def describe(frames):
        for frame in frames:
            rows = []
            for host, html in zip(frame["host"], frame["html"]):
                page = Page(html)
                found = np.array(sorted(page.features()), dtype=np.int64)
                rows.append((host, xxhash.xxh3_128_digest(found.tobytes()), page.has_article(), *found.T))
            yield pd.DataFrame(rows, columns=["host", "page", "has_article", "node", "kind", "value"])

    columns = "host string, page binary, has_article boolean, node array<long>, kind array<long>, value array<long>"
    described = pages.select("host", "html").mapInPandas(describe, columns)
    features = F.arrays_zip("node", "kind", "value")
    distinct = described.groupBy("host", "page", "has_article").agg(F.count("*").alias("copies"), F.first(features).alias("features"))
    counts = F.when(F.col("has_article"), F.col("copies")).otherwise(1).alias("copies")
    features = distinct.select("host", counts, F.inline("features"))
    counted = features.groupBy("host", "node", "kind", "value").agg(F.sum("copies").cast("double").alias("n"))

    def over(kind: int, value):
        return F.sum(F.when(F.col("kind") == kind, value))

    nodes = counted.groupBy("host", "node").agg(
        over(0, F.col("n")).alias("pages"),
        over(1, F.lit(1.0)).alias("shapes"),
        over(1, F.col("n") * F.log("n")).alias("shape_logs"),
        over(2, F.lit(1.0)).alias("texts"),
        over(2, F.log("n")).alias("text_logs"),
    )
    most = F.log("pages")
    presentation = F.when(F.col("pages") > 1, 1 - F.col("shape_logs") / (F.col("pages") * most)).otherwise(1.0)
    content = F.when(F.col("pages") > 1, 1 - F.col("text_logs") / (F.col("texts") * most)).otherwise(1.0)
    weight = F.pow(F.lit(DECAY), F.col("shapes"))
    importance = (1 - weight) * presentation + weight * F.coalesce(content, F.lit(0.0))
    return nodes.select("host", "node", "pages", importance.alias("importance"))


def unimportant_nodes(tree: DataFrame) -> DataFrame:
    """(host, nodes): the nodes of low importance of each host that has any.

    Each of them is on a hundredth of the host's pages or more, so there are at most a hundred times as many as
    a page has on average. A node that only one page has is important, as nothing shows that it repeats.
    """
    whole = tree.filter("node = 0").select(F.col("host").alias("_host"), F.col("pages").alias("all_pages"))
    low = tree.filter((F.col("importance") < LOW) & (F.col("node") != 0))
    low = low.join(whole, F.col("host") == F.col("_host")).filter(F.col("pages") >= MIN_SHARE * F.col("all_pages"))
    return low.groupBy("host").agg(F.collect_list("node").alias("nodes"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: its id, url, text and n_chars.

    A missing page is an empty one, with an empty text. Pages whose address has no host form a site of their own.
    Repeated rows each get their text, and pages of any length are read whole.
    """
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.try_parse_url(url_col, F.lit("HOST")), F.lit("")).alias("host"),
        F.coalesce(html_col, F.lit("")).alias("html"),
    )
    tree = written(style_tree(rows), "style-tree")
    low = written(unimportant_nodes(tree), "unimportant-nodes")
    low = low.select(F.col("host").alias("_host"), "nodes")
    if (low.agg(F.sum(F.size("nodes"))).first()[0] or 0) <= BROADCAST_NODES:
        low = F.broadcast(low)

    @pandas_udf("string")
    def text_of(html: pd.Series, nodes: pd.Series) -> pd.Series:
        return pd.Series([Page(h).text(frozenset(() if n is None else n)) for h, n in zip(html, nodes)], dtype=object)

    found = rows.join(low, F.col("host") == F.col("_host"), "left").select("id", "url", text_of("html", "nodes").alias("text"))
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").alias("n_chars"))
