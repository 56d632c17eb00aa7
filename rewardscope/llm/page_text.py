"""Main text of web pages.

Boilerplate is what a host repeats.  Tasks sort the suffixes of their pages' token
streams, so that equal runs become neighbours, and only one entry for each run
leaves a task; by these the runs of a host meet, wherever its pages lie.  Long
runs that several different pages hold are removed and the unique ones kept.

Markup supports this: scripts, forms, menus, footers and the like are no text,
and what pages mark as their article is only removed if most of them also have it
around the article, as paragraphs can be shared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardscope.sources.sinks import store_once
from rewardscope.sources.tables import table_path

#: Elements whose text is not part of the article around them.
NOISE_TAGS = frozenset(
    ["aside", "button", "dialog", "footer", "head", "iframe", "nav", "noscript", "script", "select", "style", "svg", "template", "textarea"]
)
#: Classes, ids and roles that mark an element as noise, compared as a whole:
#: "with-sidebar" and "comments-open" say something about the article.
NOISE_NAMES = frozenset(
    ["ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus"]
    + ["footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sharing"]
    + ["sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"]
    + ["ad-banner", "ad-container", "ad-slot", "comment-list", "comments-area", "cookie-banner", "cookie-consent", "cookie-notice", "main-menu"]
    + ["main-nav", "nav-menu", "related-articles", "related-posts", "share-buttons", "site-footer", "site-nav", "social-links", "social-share"]
)
#: Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    ["address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3"]
    + ["h4", "h5", "h6", "header", "hr", "li", "main", "ol", "p", "pre", "section", "summary", "table", "td", "th", "tr", "ul"]
)
#: Elements without an end tag.
VOID_TAGS = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"])
#: Elements that can be left open; these can't hold others in place.
LOOSE_TAGS = frozenset(["p", "li", "td", "th", "tr", "dt", "dd", "option", "b", "i", "em", "strong", "a", "span", "font", "u", "small"])

#: Tokens in a run that is compared between pages.
RUN_TOKENS = 12
#: A run is boilerplate if at least so many different pages of its host have it;
#: a paragraph that two articles share isn't.
LEAST_PAGES = 3
#: Tokens whose suffixes a task sorts at once; a longer single page is sorted alone.
AT_ONCE = 1 << 20
#: Elements whose text no reader sees on the page.
UNSEEN_TAGS = frozenset(["head", "script", "style", "template", "title"])


class _Place(NamedTuple):
    """Where a text stands: the outermost noise element around it and the
    article inside that (numbers, 0 if none), whether it is in an article, and
    whether it is in a form."""

    holder: int = 0
    held: int = 0
    article: bool = False
    form: bool = False
    noise: bool = False


_TOP = _Place()


class _Blocks(HTMLParser):
    """Blocks of text with their places; noise has none, but articles in it do.
    The text of noise is kept apart."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, _Place]] = []
        self.blocks: list[tuple[_Place, str]] = []
        self.parts: list[str] = []
        self.noise: list[str] = []
        self.number = count(1)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![`` starts a comment in a web page, whatever follows."""
        return self.parse_bogus_comment(i)

    def _place(self) -> _Place:
        return self.open[-1][1] if self.open else _TOP

    def end_block(self) -> None:
        if block := " ".join("".join(self.parts).split()):
            self.blocks.append((self._place(), block))
        self.parts = []

    def _inside(self, tag: str, attrs: list[tuple[str, str | None]], around: _Place) -> _Place:
        """The place of what ``tag`` holds.  Whatever they are called, ``html``,
        ``body``, ``main`` and ``article`` are no noise."""
        if tag in ("html", "body"):
            return _TOP if around.noise else around
        named = attrs and any(k in ("class", "id", "role") and v and not NOISE_NAMES.isdisjoint(v.lower().replace("_", "-").split()) for k, v in attrs)
        # An article within an article is a comment on it, if it is called so.
        if tag in ("main", "article") and not (named and any(t == "article" for t, _ in self.open)):
            return _Place(around.holder, next(self.number) if around.noise else around.held, True)
        if around.noise:
            return around
        if named or tag in NOISE_TAGS or (tag == "header" and not around.article):
            return around._replace(holder=around.holder or next(self.number), noise=True)
        return around._replace(form=True) if tag == "form" else around

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        around = self._place()
        place = self._inside(tag, attrs, around)
        if place is not around:
            self.end_block()
        elif tag in LOOSE_TAGS:
            return
        self.open.append((tag, place))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.end_block()
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not self._place().noise:
            self.parts.append(data)
        elif self.open[-1][0] not in UNSEEN_TAGS:
            self.noise.append(data)


def page_parts(html: str | None) -> tuple[list[str], str]:
    """Blocks of a page's article or, without one, all text outside noise; and
    all text that isn't marked as the article.

    A form that holds more text than stands outside it wraps the page, and a
    noise element with an article longer than all other text holds the page's
    article; their text counts.  Other forms and articles in noise don't.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    sizes: Counter[_Place] = Counter()
    for place, block in parser.blocks:
        sizes[place] += len(block)
    outside = {p for p in sizes if not p.holder}
    kept = {p for p in outside if p.article} or outside
    in_forms = {p for p in kept if p.form}
    if sum(sizes[p] for p in in_forms) <= sum(sizes[p] for p in kept - in_forms):
        kept -= in_forms
    longest = max((p for p in sizes if p.holder), key=sizes.__getitem__, default=None)
    if longest and sizes[longest] > sum(sizes[p] for p in kept):
        kept = {p for p in kept if p.article} | {p for p in sizes if p.holder == longest.holder}
    text = [block for place, block in parser.blocks if place in kept]
    unmarked = [] if any(p.article for p in kept) else text
    others = [block for place, block in parser.blocks if place not in kept]
    return text, " ".join([*unmarked, *others, *" ".join(parser.noise).split()])


def page_blocks(html: str | None) -> list[str]:
    """Blocks of a page's main text, as far as its markup tells."""
    return page_parts(html)[0]


@F.arrow_udf(T.StructType().add("blocks", T.ArrayType(T.StringType())).add("outside", T.StringType()))
def parts(pages: pa.Array) -> pa.Array:
    found = [page_parts(p.as_py()) for p in pages]
    return pa.StructArray.from_arrays(
        [pa.array([b for b, _ in found], pa.list_(pa.string())), pa.array([o for _, o in found], pa.string())], ["blocks", "outside"]
    )


def codes(host: Column, text: Column) -> Column:
    """A number for every token of a text, another one on every host."""
    return F.transform(F.split(text, " "), lambda token: F.xxhash64(host, token))


def run_keys(tokens: np.ndarray) -> np.ndarray:
    """For every token that starts a whole run of ``RUN_TOKENS``, a hash of the run."""
    keys = np.zeros(max(len(tokens) - RUN_TOKENS + 1, 0), np.uint64)
    for i in range(RUN_TOKENS if len(keys) else 0):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + tokens[i : i + len(keys)].view(np.uint64)
    return keys.view(np.int64)


@F.arrow_udf(T.ArrayType(T.StructType().add("run", T.LongType()).add("around", T.BooleanType())))
def runs(blocks: pa.Array, outside: pa.Array) -> pa.Array:
    """The runs of every page's blocks, and whether the page has them outside its article too."""
    keys = [run_keys(p.values.to_numpy()) for p in blocks]
    around = [np.isin(k, run_keys(p.values.to_numpy())) for k, p in zip(keys, outside)]
    ends = np.cumsum([0, *map(len, keys)])
    flat = [pa.array(np.concatenate(x)) if x else pa.array([], kind) for x, kind in ((keys, pa.int64()), (around, pa.bool_()))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(flat, ["run", "around"]))


def suffix_ranks(tokens: np.ndarray) -> np.ndarray:
    """Rank of every suffix that has ``RUN_TOKENS`` tokens or more among all of
    these, by its first ``RUN_TOKENS``; suffixes that share them have the same rank.

    Prefix doubling: the ranks by the first tokens, of a suffix and of the one that
    starts a step later, order the suffixes by as many tokens more.
    """
    ranks, depth = np.unique(tokens, return_inverse=True)[1], 1
    while depth < RUN_TOKENS:
        step = min(depth, RUN_TOKENS - depth)
        ranks = np.unique(ranks[:-step] * len(tokens) + ranks[step:], return_inverse=True)[1]
        depth += step
    return ranks


def count_runs(tokens: np.ndarray, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run that a page has in its blocks and outside its article, as its
    hash, and on how many pages it is so.

    ``stream`` numbers the text of each token: 2 i for the blocks of page i, and
    2 i + 1 for what is outside its article.
    """
    if len(tokens) < RUN_TOKENS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ranks, last = suffix_ranks(tokens), stream[RUN_TOKENS - 1 :]
    stream = stream[: 1 - RUN_TOKENS]
    suffixes = np.lexsort((stream, ranks))
    suffixes = suffixes[(stream == last)[suffixes]]
    ranks, stream = ranks[suffixes], stream[suffixes]
    # Equal suffixes are neighbours, and among them those of a page's two texts.
    both = (ranks[1:] == ranks[:-1]) & (stream[1:] == stream[:-1] + 1) & (stream[1:] % 2 == 1)
    first, n = np.unique(ranks[1:][both], return_index=True, return_counts=True)[1:]
    return run_keys(tokens)[suffixes[1:][both][first]], n


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(0).flatten()
        sizes = texts.value_lengths().to_numpy()
        tokens, stream = texts.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
        ends = np.cumsum(sizes)[1::2]
        cuts = ends[:-1][np.diff(ends // AT_ONCE) > 0]
        for some, of in zip(np.split(tokens, cuts), np.split(stream, cuts)):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in count_runs(some, of)], ["run", "n"])


def without_runs(blocks: list[str], starts: list[int] | None) -> list[str]:
    """``blocks`` without the runs that start at the tokens ``starts``."""
    repeated = {i for start in starts or () for i in range(start, start + RUN_TOKENS)}
    place = count()
    return [text for block in blocks if (text := " ".join([w for w in block.split(" ") if next(place) not in repeated]))]


@F.arrow_udf(T.ArrayType(T.StringType()))
def unique_blocks(pages: pa.Array, starts: pa.Array) -> pa.Array:
    return pa.array([without_runs(p.as_py(), s.as_py()) for p, s in zip(pages, starts)], pa.list_(pa.string()))


def remove_repeated(pages: DataFrame) -> DataFrame:
    """``key``, ``url`` and ``blocks`` of ``pages`` without the runs that
    ``LEAST_PAGES`` different pages of the same ``host`` have, wherever these lie.

    Equal pages count as one, so copies don't turn each other into boilerplate.
    Only pages that have a run in their blocks and ``outside`` their article count,
    and they must be most of those that have it in their blocks: shared paragraphs
    stay, and so do articles that other pages announce.
    """
    pages = store_once(pages.withColumn("page", F.monotonically_increasing_id()).withColumn("same", F.xxhash64("host", "blocks")))
    texts = [codes(F.col("host"), text) for text in (F.array_join("blocks", " "), F.col("outside"))]
    counted = pages.select(F.array(*texts)).mapInArrow(_counted, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    # Stored, their size is known: if small they go to the pages, else the pages meet them by run.
    shared = store_once(counted.where(F.col("n") >= LEAST_PAGES).select("run"))
    held = pages.select("page", "same", F.posexplode(runs(*texts)).alias("start", "held")).select("page", "same", "start", "held.*")
    found = store_once(held.join(shared, "run", "left_semi"))
    counted = found.groupBy("run").agg(F.count_distinct("same").alias("n"), F.count_distinct(F.when(F.col("around"), F.col("same"))).alias("n_around"))
    repeated = counted.where((F.col("n_around") >= LEAST_PAGES) & (2 * F.col("n_around") > F.col("n")))
    starts = found.join(repeated, "run", "left_semi").groupBy("page").agg(F.collect_list("start").alias("starts"))
    return pages.join(starts, "page", "left").select("key", "url", unique_blocks("blocks", "starts").alias("blocks"))


def main_text(pages: DataFrame, html: str = "html", url: str = "url", key: str = "page_id") -> DataFrame:
    """``key``, ``url`` and the main ``text`` of every page.

    Blocks stand in page order with an empty line between them.  Null and empty
    pages have an empty text, equal pages equal texts, and broken markup is read as
    a browser would: what isn't a tag or comment is text.  Every page is compared
    with the others of its host.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\w+://([^/?#]*)", 1))
    named = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), parts(F.coalesce(html, F.lit(""))).alias("parts"))
    cleaned = remove_repeated(named.select("key", "url", "host", "parts.blocks", "parts.outside"))
    return cleaned.select(F.col("key").alias(key), F.col("url").alias(url), F.array_join("blocks", "\n\n").alias("text"))


def page_text_job(spark, data_dir: str) -> DataFrame:
    """Main text of every page, with its length."""
    return main_text(spark.read.parquet(table_path(data_dir, "pages"))).withColumn("n_chars", F.length("text").cast("long"))
