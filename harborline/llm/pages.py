"""Extract the main text of web pages.

Text inside menus, footers, adverts, forms and the like is left out by its markup.  All other
text of a site's pages, in articles and around them, is joined to one token stream.  Its
suffix array finds the long passages that several pages show: they are boilerplate unless an
article holds them, and only runs outside them are kept.  A site too large for one task is
dealt over several, and its passages are also compared by hash where that can matter.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from harborline.llm.arrow import add_columns, prepare
from harborline.llm.urls import url_parts
from harborline.session import materialize

#: Elements whose text is never content.
DROPPED = frozenset("aside button canvas datalist dialog footer form head header iframe input math menu nav noscript "
                    "object script select style svg template textarea title".split())
#: Elements whose content is raw text up to their end tag.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stay inside a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark math mfrac mi mn mo "
                   "mroot mrow msqrt msub msubsup msup mtext q s samp small span strike strong sub sup time tt u var "
                   "wbr".split())
#: Words in a class, id or role that mark an element as no content.
CHROME_WORDS = frozenset("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
                         "complementary contentinfo cookie cookies consent disqus footer header masthead menu modal nav "
                         "navbar navigation newsletter notice notices popup promo promoted related respond search share "
                         "sharing sidebar social sponsor sponsored subscribe widget".split())
#: Words that name a part of a page next to one of the above, as in ``share-buttons``.
PART_WORDS = frozenset("area bar block body box button buttons container content form icon icons inner item items link links "
                       "list panel post posts section slot unit widgets wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset(("article", "main"))
#: Dropped elements that are content inside an article.
ARTICLE_PARTS = frozenset(("header", "math"))

#: Tokens of a passage that pages must share before it counts as boilerplate.
SHARED_TOKENS = 8
#: Pages of a site whose streams are compared in one task.
POOL_PAGES = 2000

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>?|<[a-zA-Z][^>]*>?""",
                  re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_PART = re.compile(r"[a-z]+")


def _is_chrome(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element is no content, and whether that holds even if it has an article inside."""
    if tag in DROPPED:
        kept = in_article and tag in ARTICLE_PARTS
        return not kept, not kept
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    if "hidden" in values or _INVISIBLE.search(values.get("style", "")):
        return True, True
    if tag in ("html", "body"):
        return False, False
    # The id of a heading repeats its text.
    named = " ".join(values.get(n, "") for n in ("class", "role", "id") if n != "id" or tag not in HEADINGS).lower()
    surely = any(_names_chrome(name) for name in named.split())
    if in_article or tag in HEADINGS or tag in ARTICLE or tag == "section":
        return surely, surely
    return surely or not CHROME_WORDS.isdisjoint(_PART.findall(named)), surely


def _names_chrome(name: str) -> bool:
    """Whether a whole name stands for no content: ``related-posts`` does, ``related-work`` does not.

    ``header`` does not either, as an article's own header is content.
    """
    parts = set(_PART.findall(name))
    return not parts.isdisjoint(CHROME_WORDS - {"header"}) and parts <= CHROME_WORDS | PART_WORDS


def blocks_of(html: str | None) -> list[tuple[str, bool]]:
    """(text, settled) of the page's blocks that are or may be content, in page order.

    ``settled`` blocks lie inside an article.
    """
    html = html or ""
    blocks: list[tuple[str, bool]] = []
    parts: list[str] = []
    article = 0
    dropped, depth = "", 0  # the element being dropped, and how many of its name are open
    surely = True  # whether it stays dropped if an article turns up in it, as in ``has-sidebar``
    at = 0

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((text, article > 0))

    while True:
        tag = _TAG.search(html, at)
        if not dropped:
            parts.append(html[at:tag.start() if tag else len(html)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            if dropped:
                depth -= name == dropped
                if not depth:
                    dropped = ""
                continue
            if name not in INLINE:
                close_block()
            article -= name in ARTICLE and article > 0
            continue
        if dropped:
            if dropped in ("p", "li") and name == dropped:
                dropped = ""  # the next one ends it
            elif not surely and name in ARTICLE and not _is_chrome(name, tag[3] or "", False)[0]:
                dropped = ""  # it only wraps the content
            else:
                depth += name == dropped
                if name in RAW:
                    at = _raw_end(html, name, at)
                continue
        if name not in INLINE:
            close_block()
        if name in VOID:
            continue
        chrome, surely = _is_chrome(name, tag[3] or "", article > 0)
        if chrome:
            close_block()
            if name in RAW:
                at = _raw_end(html, name, at)
            elif not (tag[3] or "").endswith("/"):
                dropped, depth = name, 1
        elif name in ARTICLE:
            article += 1
    close_block()
    return blocks


def _raw_end(html: str, name: str, at: int) -> int:
    """The place after the end tag of a raw-text element that starts before ``at``."""
    end = re.compile(rf"</{re.escape(name)}[^>]*>", re.IGNORECASE).search(html, at)
    return end.end() if end else len(html)


def shared_tokens(tokens: np.ndarray, pages: np.ndarray, length: int, settled: np.ndarray | None = None) -> np.ndarray:
    """Which tokens lie in a passage of at least ``length`` tokens that two pages share.

    Passages that also stand among the ``settled`` tokens, those of articles, do not count.
    Sorts all suffixes by their first ``length`` tokens, doubling the sorted prefix in each
    step; suffixes that stay equal start the same passage.
    """
    count = len(tokens)
    covered = np.zeros(count, dtype=bool)
    starts = count - length + 1
    if starts < 2:
        return covered
    rank, width = np.unique(tokens, return_inverse=True)[1].astype(np.int64), 1
    while width < length:
        step = min(width, length - width)
        ahead = np.zeros(count, dtype=np.int64)
        ahead[:count - step] = rank[step:] + 1
        rank, width = np.unique(rank * (count + 1) + ahead, return_inverse=True)[1].astype(np.int64), width + step
    settled = np.zeros(count, dtype=bool) if settled is None else settled
    # The passage does not run into the next page, nor out of an article.
    whole = (pages[:starts] == pages[length - 1:]) & (settled[:starts] == settled[length - 1:])
    suffixes = np.flatnonzero(whole)
    suffixes = suffixes[np.argsort(rank[suffixes], kind="stable")]
    if not len(suffixes):
        return covered
    group = np.concatenate(([0], np.cumsum(np.diff(rank[suffixes]) != 0)))
    first = np.concatenate(([True], np.diff(group) != 0))
    lowest = np.minimum.reduceat(pages[suffixes], np.flatnonzero(first))
    highest = np.maximum.reduceat(pages[suffixes], np.flatnonzero(first))
    held = np.logical_or.reduceat(settled[suffixes], np.flatnonzero(first))
    repeated = suffixes[((lowest < highest) & ~held)[group]]
    edges = np.zeros(count + 1, dtype=np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + length, -1)
    return np.cumsum(edges[:-1]) > 0


def unique_runs(articles: list[list[str]], others: list[list[str]], length: int = SHARED_TOKENS) -> list[str]:
    """The text of each page outside the passages that it shares with another page.

    A page has blocks in its article and ``others``; where it has an article, the others only
    tell what the site repeats.
    """
    parts = [" ".join(blocks).split(" ") if blocks else [] for page in zip(articles, others) for blocks in page]
    flat = [word for part in parts for word in part]
    codes = {w: i for i, w in enumerate(dict.fromkeys(flat))}
    part_of = np.repeat(np.arange(len(parts)), [len(part) for part in parts])
    shared = shared_tokens(np.fromiter(map(codes.__getitem__, flat), np.int64, len(flat)), part_of // 2, length,
                           part_of % 2 == 0)
    kept: list[list[str]] = [[] for _ in parts]
    for at, part in zip(np.flatnonzero(~shared).tolist(), part_of[~shared].tolist()):
        kept[part].append(flat[at])
    return [" ".join(kept[2 * i] if blocks else kept[2 * i + 1]) for i, blocks in enumerate(articles)]


def passage_keys(blocks: list[str], length: int) -> list[int]:
    """A hash of each passage of ``length`` tokens, by its first token."""
    from xxhash import xxh64_intdigest

    words = " ".join(blocks).split(" ") if blocks else []
    return [xxh64_intdigest(" ".join(words[i:i + length])) - 2 ** 63 for i in range(len(words) - length + 1)]


def outside_passages(blocks: list[str], repeated: list[int] | None, length: int) -> str:
    """The text of a page without the passages whose hashes are ``repeated``."""
    words, gone = " ".join(blocks).split(" "), set(repeated or ())
    covered = np.zeros(len(words), dtype=bool)
    for i, key in enumerate(passage_keys(blocks, length) if gone else []):
        if key in gone:
            covered[i:i + length] = True
    return " ".join(words[i] for i in np.flatnonzero(~covered))


def unique_runs_of_large_sites(pages: DataFrame, length: int) -> DataFrame:
    """``unique_runs`` over all pages of each ``__host``, whatever their number, as column ``text``."""
    spark = pages.sparkSession
    numbered = materialize(pages.withColumn("__page", F.monotonically_increasing_id()), spark, "large-sites")

    def passages(blocks: str) -> DataFrame:
        keys = StructType([StructField("__keys", ArrayType(LongType(), False))])
        hashed = add_columns(numbered.select("__host", "__page", blocks), [blocks], keys,
                             lambda: lambda pages: [[list(set(passage_keys(p, length))) for p in pages]], drop=[blocks])
        return hashed.select("__host", "__page", F.explode("__keys").alias("__key"))

    others = materialize(passages("__others"), spark, "passages")
    shared = materialize(others.groupBy("__host", "__key").agg(F.min("__page").alias("low"), F.max("__page").alias("high"))
                         .where("low < high").select("__host", "__key"), spark, "shared-passages")
    held = passages("__article").join(shared, ["__host", "__key"], "left_semi").select("__host", "__key")
    repeated = (others.join(shared.join(held, ["__host", "__key"], "left_anti"), ["__host", "__key"])
                .groupBy("__page").agg(F.collect_list("__key").alias("__repeated")))
    text = StructType([StructField("text", StringType())])
    return add_columns(numbered.join(repeated, "__page", "left"), ["__article", "__others", "__repeated"], text,
                       lambda: lambda articles, others, gone: [[
                           " ".join(a) if a else outside_passages(o, g, length) for a, o, g in zip(articles, others, gone)]])


def _large_sites(pages: DataFrame, pool: int) -> DataFrame:
    """``__host`` and ``__pools`` of the sites with more than ``pool`` pages, and whether they are ``__mixed``.

    Those have pages without an article, whose passages must be looked for on the whole site.
    """
    sizes = pages.groupBy("__host").agg(F.ceil(F.count("*") / pool).cast("int").alias("__pools")).where("__pools > 1")
    large = materialize(sizes, pages.sparkSession, "site-sizes")
    found = StructType([StructField("__open", BooleanType())])
    opened = add_columns(pages.select("__host", "html").join(F.broadcast(large.select("__host")), "__host", "left_semi"),
                         ["html"], found, lambda: lambda htmls: [[_is_open(blocks_of(h)) for h in htmls]], drop=["html"])
    mixed = opened.where("__open").select("__host", F.lit(True).alias("__mixed")).distinct()
    return materialize(large.join(mixed, "__host", "left"), pages.sparkSession, "large-sites")


def _is_open(blocks: list[tuple[str, bool]]) -> bool:
    """Whether a page has text, but no article."""
    return bool(blocks) and not any(settled for _, settled in blocks)


def extract_text(pages: DataFrame, shared: int = SHARED_TOKENS, pool: int = POOL_PAGES) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, which is not returned.

    White space inside a block becomes one space, and blocks are joined by one.  A null or
    empty page gives an empty text.  Pages are compared with all others of their host; one task
    does so for up to ``pool`` of them, and many tasks for a larger host.  Repeated rows
    stay, and a column ``text`` is replaced.
    """
    blocks = ArrayType(StringType(), False)
    fields = StructType([StructField("__article", blocks), StructField("__others", blocks)])

    def parse(htmls: list) -> list:
        found = [blocks_of(h) for h in htmls]
        return [[[text for text, settled in page if settled == inside] for page in found] for inside in (True, False)]

    spark = pages.sparkSession
    sited = pages.withColumn("__host", url_parts(F.col("url"))[0])
    large = _large_sites(sited, pool)
    dealt = (sited.join(F.broadcast(large), "__host", "left").withColumn(
        "__pool", F.pmod(F.monotonically_increasing_id(), F.coalesce("__pools", F.lit(1)))).drop("__pools"))
    split = lambda rows: add_columns(rows.drop("__mixed"), ["html"], fields, lambda: parse, drop=["html", "text"])
    parsed = split(dealt.where("__mixed IS NULL"))
    names = [c for c in parsed.columns if not c.startswith("__")]
    schema = StructType([parsed.schema[c] for c in names] + [StructField("text", StringType())])

    def compare(group: pa.Table) -> pa.Table:
        texts = unique_runs(group.column("__article").to_pylist(), group.column("__others").to_pylist(), shared)
        return group.select(names).append_column("text", pa.array(texts, pa.string()))

    compared = parsed.groupBy("__host", "__pool").applyInArrow(compare, schema)
    if large.where("__mixed").isEmpty():
        return compared
    mixed = unique_runs_of_large_sites(split(dealt.where("__mixed")), shared)
    return compared.unionByName(mixed.select(*[f"`{c}`" for c in names], "text"))
