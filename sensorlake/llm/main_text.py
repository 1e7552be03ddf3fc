"""Extract a page's main text as its maximum-scoring run of words and tags.

A page is a sequence of words and tags.  Words score positive and tags negative, by weights
learned from pages whose own markup labels the main part (``article`` or ``main``): words in
places that usually hold main text score most, and tags that mostly stand outside it cost most.
One scan finds the run with the highest total.  What the run encloses of menus, adverts, forms and
the like is left out by its element, so its content scores nothing and only the tags at its edges
count: however long such a block is, it does not cut the text around it in two.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The weights come from at most this many labelled pages, chosen by a hash of their markup.
MOST_LABELLED = 2000

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<[!?/a-zA-Z][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements and words of class, id and role names whose content is never main text.
SIDE_ELEMENTS = frozenset("nav header footer aside form button select menu dialog head object canvas audio video".split())
SIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer "
    "header login menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies "
    "reply share sharing sidebar signup social sponsor sponsored subscribe toolbar complementary contentinfo search widget".split()
)
#: Of these, names that inside an article stand for parts of it, like the heading in ``entry-header``.
ARTICLE_NAMES = frozenset(("header", "search"))
MAIN_ELEMENTS = frozenset(("article", "main"))
#: Elements that end an open one of their own kind.
CLOSES = {"p": ("p",), "li": ("li",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th"), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}
BLOCK_ENDS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

Piece = tuple[str, str, str, bool, bool]


def pieces(page: str) -> Iterator[Piece]:
    """The page as (kind, feature, text, side, main): kind is ``text``, ``block`` or ``inline``.

    ``side`` marks what stands in an element that never holds main text, ``main`` what stands in
    an article or main element.
    """
    open_: list[tuple[str, bool, bool]] = []
    at = 0

    def state() -> tuple[str, bool, bool]:
        return open_[-1] if open_ else ("", False, False)

    def text(upto: int) -> Iterator[Piece]:
        if upto > at and (words := page[at:upto]):
            tag, side, main = state()
            yield "text", f"word {tag}", words, side, main

    for token in TOKEN.finditer(page):
        yield from text(token.start())
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        kind = "inline" if tag in INLINE else "block"
        if token["close"]:
            yield kind, f"/{tag}", "", *state()[1:]
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == tag:
                    del open_[i:]
                    break
                if tag in INLINE and open_[i][0] not in INLINE:
                    break
            continue
        if tag not in INLINE:
            ends = CLOSES.get(tag, ()) + (("p",) if tag in BLOCK_ENDS_P else ())
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] in ends:
                    del open_[i:]
                    break
                if open_[i][0] in ("table", "ul", "ol", "dl", "div", "section", *MAIN_ELEMENTS):
                    break
        names = set(re.split(r"[^a-z]+", " ".join(filter(None, sum(NAMES.findall(token["attrs"]), ()))).lower())) if "=" in token["attrs"] else set()
        _, side, main = state()
        if main:
            names -= ARTICLE_NAMES
        inner = (tag, side or (tag in SIDE_ELEMENTS and not (tag == "header" and main)) or bool(names & SIDE_NAMES and tag not in ("html", "body", *MAIN_ELEMENTS)), main or tag in MAIN_ELEMENTS)
        yield kind, tag, "", inner[1], inner[2]
        if tag not in VOID and not token["attrs"].endswith("/"):
            open_.append(inner)
    yield from text(len(page))


def _is_side(piece: Piece) -> str:
    return f"{piece[1]} {'side' if piece[3] else 'open'}"


def labelled_counts(page: str) -> Counter:
    """How often each feature stands inside and outside a labelled page's main part."""
    found = Counter()
    for p in pieces(page):
        n = len(p[2].split()) if p[0] == "text" else 1
        if n:
            found[_is_side(p), p[4]] += n
    return found


def weights_from(counts: dict[str, tuple[float, float]]) -> dict[str, float]:
    """Log odds of standing inside; open words score at least a little, side words nothing, tags never more."""
    weights = {}
    for feature, (inside, outside) in counts.items():
        odds = float(np.log((inside + 0.5) / (outside + 0.5)))
        if feature.startswith("word "):
            weights[feature] = min(max(odds, 0.1), 3.0) if feature.endswith(" open") else 0.0
        else:
            weights[feature] = max(min(odds, -0.02), -8.0)
    return weights


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest total, the longest if several; (0, 0) if none is positive."""
    best, total, start, found = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > 0 and total >= best:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The main text: one line per block, character references decoded, white space reduced."""
    parts = list(pieces(page or ""))
    scores = []
    for i, p in enumerate(parts):
        words = p[0] == "text"
        if p[3] and (words or all(x[3] for x in parts[max(i - 1, 0) : i + 2])):
            scores.append(0.0)
            continue
        weight = weights.get(_is_side(p), 1.0 if words else -2.0 if p[3] else -0.5)
        scores.append(weight * len(p[2].split()) if words else weight)
    start, end = best_run(scores)
    blocks = [[]]
    for kind, tag, text, side, _ in parts[start:end]:
        if kind == "block":
            blocks.append([])
        elif not side:
            blocks[-1].append(text if kind == "text" else " " if tag == "br" else "")
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n".join(x for x in lines if x)


def learn_weights(pages: DataFrame, markup: str = "html", most: int = MOST_LABELLED) -> dict[str, float]:
    """Weights from pages that label their main part; none if no page does."""
    labelled = pages.select(F.col(markup).alias("html")).where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    order = F.xxhash64("html")
    last = labelled.select(order.alias("order")).distinct().orderBy("order").limit(most).agg(F.max("order")).first()[0]
    chosen = labelled.where(order <= F.lit(last)).dropDuplicates(["html"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for page in batch.column(0):
                total.update(labelled_counts(page.as_py()))
        keys = list(total)
        yield pa.RecordBatch.from_pydict({"feature": pa.array([k for k, _ in keys], pa.string()), "inside": pa.array([m for _, m in keys], pa.bool_()), "n": pa.array([total[k] for k in keys], pa.int64())})

    found = chosen.mapInArrow(count, "feature string, inside boolean, n long").groupBy("feature")
    rows = found.agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)), F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n")))).collect()
    return weights_from({f: (a, b) for f, a, b in rows})


def extract_main_text(pages: DataFrame, markup: str = "html", into: str = "text", weights: dict[str, float] | None = None) -> DataFrame:
    """Add each page's main text; null, empty and text-free pages have an empty one.

    Without given ``weights`` they are learned from the pages themselves.
    """
    weights = learn_weights(pages, markup) if weights is None else weights

    @F.arrow_udf("string")
    def extract(markups: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), weights) for page in markups], pa.string())

    return pages.withColumn(into, extract(F.col(markup)))
