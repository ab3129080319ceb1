"""Main text of web pages, found with a style tree of each site."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.llm.storage import corpus_table, stored

MIN_IMPORTANCE = 0.3
MIN_PAGES = 4
# What a branch's importance is multiplied by in an article, and in an element
# whose kind or name speaks for a part of the page beside the article.
ARTICLE, BESIDE = 2.0, 0.25
# Share of the layout in a branch's importance; the rest is its content.
LAYOUT = 0.1

# Elements that hold no text of the page.
_NEVER = frozenset(
    "head title script style noscript template button select textarea iframe object svg canvas audio video".split()
)
# Elements that stand beside an article.
_PARTS = frozenset("nav footer aside form dialog menu".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on within a block of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var".split()
)
_ARTICLE = frozenset(["article", "main"])
# Words in a class, id or role that name a part of a page beside its article.
_ASIDE = frozenset(
    "ad ads adv advert adverts advertisement advertising advertisment banner sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar aside widget footer masthead "
    "cookie cookies consent gdpr notice alert popup modal overlay dialog newsletter subscribe subscription signup "
    "login comment comments respond reply replies disqus share sharing social related recommended".split()
)
# Words that make such a name say what a wrapper has, as in "has-sidebar".
_HAVING = frozenset("has have with without no open closed".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


# Elements that close by themselves when another one of their kind begins, and
# those that such an end does not reach beyond.
_ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
}


class _Element:
    """An open element: its branch in the style tree, and what speaks against its text."""

    __slots__ = ("tag", "branch", "never", "part", "aside", "inside", "wraps", "children")

    def __init__(self, tag: str, branch: str, never: bool, part: bool, aside: bool, inside: bool):
        self.tag, self.branch, self.never, self.part = tag, branch, never, part
        self.aside, self.inside = aside, inside
        self.children: list[str] = []
        # Whether it is or holds an article, so that its names say nothing about its text.
        self.wraps = tag in ("html", "body")


class _PageReader(HTMLParser):
    """Reads a page's blocks of text, each with its branch in the style tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._found: list[tuple[list[_Element], str, int]] = []
        self._open: list[_Element] = []
        self._text: list[str] = []
        self._linked = 0
        self._links = 0

    @property
    def blocks(self) -> list[tuple[str, str, int, float, int]]:
        return [
            (
                "/".join(e.branch for e in path), text, linked,
                self._evidence(path),
                zlib.crc32(" ".join(path[-2].children).encode("utf-8", "replace")) if len(path) > 1 else 0,
            )
            for path, text, linked in self._found
        ]

    @staticmethod
    def _evidence(path: list[_Element]) -> float:
        if any(e.part or e.aside and not e.wraps for e in path):
            return BESIDE
        return ARTICLE if path and path[-1].inside else 1.0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID:
            self._text.append(" ")
            if tag == "hr":
                self._end_block()
            return
        aside = self._names_aside(attrs)
        if tag in _INLINE:
            self._links += tag == "a"
            if not aside:
                return
        self._end_block()
        if self._open and self._open[-1].tag == "p" and tag not in _INLINE:
            self._open.pop()
        self._end_earlier(tag)
        over = self._open[-1] if self._open else _Element("", "", False, False, False, False)
        inside = over.inside or tag in _ARTICLE
        names = " ".join(v for k, v in attrs if k in ("class", "id") and v)
        never = over.never or tag in _NEVER
        part = over.part or tag in _PARTS or (tag == "header" and not inside)
        # An article within another is a part of it, such as a comment.
        if tag in _ARTICLE and not part and all(e.tag != "article" for e in self._open):
            for e in self._open:
                e.wraps = True
            aside = False
        branch = f"{tag}.{names}" if names else tag
        over.children.append(branch)
        self._open.append(_Element(tag, branch, never, part, aside, inside))

    def _end_earlier(self, tag: str) -> None:
        """Close what the start of ``tag`` ends, such as the list item before it."""
        ended, limits = _ENDED_BY.get(tag, ((), ()))
        outermost = len(self._open)
        for i in range(len(self._open) - 1, -1, -1) if ended else ():
            if self._open[i].tag in limits:
                break
            if self._open[i].tag in ended:
                outermost = i
        del self._open[outermost:]

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = max(0, self._links - 1)
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i].tag == tag:
                self._end_block()
                del self._open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1].never):
            self._text.append(data)
            self._linked += len(data) if self._links else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    @staticmethod
    def _names_aside(attrs: list) -> bool:
        for name in " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).split():
            parts = {x.lower() for x in _NAME_PARTS.findall(name)}
            if not _ASIDE.isdisjoint(parts) and _HAVING.isdisjoint(parts):
                return True
        return False

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self._found.append((list(self._open), text, min(self._linked, len(text))))
        self._text, self._linked = [], 0


def text_blocks(html: str | None) -> list[tuple[str, str, int, float, int]]:
    """A page's blocks of text in order.

    Each has its branch, text, characters in links, the evidence of element
    kinds and names for it, and a hash of the layout that it stands in: the
    elements beside its own.
    """
    reader = _PageReader()
    reader.feed(html or "")
    reader.close()
    return reader.blocks


_BLOCKS = "array<struct<branch:string,text:string,linked:int,evidence:double,layout:long>>"


def _read_pages(pages: DataFrame, min_importance: float) -> DataFrame:
    """Pages with their host and blocks instead of their markup.

    Blocks whose evidence alone makes them unimportant are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([
            ("branch", pa.string()), ("text", pa.string()), ("linked", pa.int32()),
            ("evidence", pa.float64()), ("layout", pa.int64()),
        ]))
        names = ["branch", "text", "linked", "evidence", "layout"]
        for b in batches:
            blocks = [
                [dict(zip(names, x)) for x in text_blocks(h) if x[3] >= min_importance] for h in b.column(2).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*b.columns[:2], pa.array(blocks, kind)], ["page_id", "url", "blocks"])

    kind = pages.schema["page_id"].dataType.simpleString()
    read = pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, blocks {_BLOCKS}")
    host = F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1)
    return read.withColumn("host", F.coalesce(host, F.lit("")))


def _share_of_entropy(n: str) -> Column:
    """Entropy of a group whose kinds occur ``n`` times, as a share of the highest possible."""
    pages = F.sum(n)
    return (F.log(pages) - F.sum(F.col(n) * F.log(n)) / pages) / F.log(F.greatest(pages, F.lit(2)))


def unimportant_branches(read: DataFrame, min_importance: float, min_pages: int) -> DataFrame:
    """Branches of each site's style tree that carry little: ``(host, branches)``.

    The style tree merges the branches of a host's pages.  The content
    importance of a branch is the entropy of its texts over the pages that
    have it, as a share of the highest possible: one if every page says
    something else there, zero if all say the same.  Its layout importance is
    the entropy of the layouts that it stands in.  Their weighted sum is
    multiplied by the evidence of element kinds and names, and by the share of
    the branch's text that stands outside links, which is low for menus.
    Pages with equal texts count once, and branches on fewer than
    ``min_pages`` pages are not judged.
    """
    sums = [F.sum("size").alias("size"), F.sum("linked").alias("linked"), F.max("evidence").alias("evidence")]
    seen = stored(
        read.select("host", F.xxhash64(F.col("blocks.text")).alias("page"), F.posexplode("blocks").alias("place", "b"))
        .groupBy("host", "page", "b.branch")
        .agg(
            # The texts in their order; copies of a page have the same ones in the same places.
            F.xxhash64(F.array_sort(F.collect_set(F.struct("place", F.xxhash64("b.text").alias("text"))))["text"])
            .alias("content"), F.max("b.layout").alias("layout"),
            F.max(F.length("b.text")).alias("size"), F.max("b.linked").alias("linked"),
            F.max("b.evidence").alias("evidence"),
        )
        .groupBy("host", "branch", "content", "layout").agg(F.count(F.lit(1)).alias("n"), *sums),
        "page-branches",
    )
    texts = (
        seen.groupBy("host", "branch", "content").agg(F.sum("n").alias("n"), *sums)
        .groupBy("host", "branch").agg(F.sum("n").alias("pages"), _share_of_entropy("n").alias("contents"), *sums)
    )
    layouts = (
        seen.groupBy("host", "branch", "layout").agg(F.sum("n").alias("n"))
        .groupBy("host", "branch").agg(_share_of_entropy("n").alias("layouts"))
    )
    importance = (
        F.col("evidence") * (1 - F.col("linked") / F.col("size"))
        * ((1 - LAYOUT) * F.col("contents") + LAYOUT * F.col("layouts"))
    )
    return (
        texts.join(layouts, ["host", "branch"])
        .filter((F.col("pages") >= min_pages) & (importance < min_importance))
        .groupBy("host").agg(F.collect_list("branch").alias("branches"))
    )


def extract_text(pages: DataFrame, min_importance: float = MIN_IMPORTANCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Main text of every page: ``(page_id, url, text)``.

    Each page loses the branches that are unimportant in the style tree of its
    host, within an article too.  Elements such as menus, forms and footers,
    and those whose class, id or role names such a part, are evidence against
    their text, and articles are evidence for it.  Names do not count on an element that is or holds an article,
    nor where they tell what a wrapper has.  What remains is joined in page
    order, with white space in a block and between blocks as one space.

    A null or empty page has an empty text.  Pages without a usable url form a
    site of their own.  Repeated rows stay repeated; other columns are ignored.
    """
    read = stored(_read_pages(pages, min_importance), "page-blocks")
    # Written first, so that the join can split the pages of a large site.
    low = stored(unimportant_branches(read, min_importance, min_pages), "site-branches")
    kept = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("branches", b["branch"]), F.lit(False)))
    return read.join(low, "host", "left").select(
        "page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), " ").alias("text")
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = extract_text(corpus_table(spark, base_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
