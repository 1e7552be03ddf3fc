"""Find personal data in texts, and terms that give it away without naming it.

E-mail addresses, IP addresses, card numbers and phone numbers follow patterns.  A term can reveal
one of them as well: if nearly every text with the term also holds the address, the term names its
owner.  How much a term reveals of an entity is their pointwise mutual information over the corpus,
as a share of all the information the entity carries.  Terms above one limit are replaced by a
general label, terms above a higher one are removed, in every text that holds them.

Only texts that hold personal data or may hold a revealing term are ever shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.components import smallest_reachable
from sensorlake.session import stage

KINDS = ("email", "ip", "card", "phone")
#: Texts are copies if one of so many bands of so many lowest term hashes agrees, as it does at 80 % common terms.
BANDS, BAND_HASHES = 20, 5
_random = np.random.default_rng(3)
FACTORS = _random.integers(0, 2**63, BANDS * BAND_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
GENERALISE, REMOVE = 0.7, 0.9
FILTER_SLOTS = 2**22
MOST_HELD = 500_000

LOCAL = "A-Za-z0-9._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(rf"[{LOCAL}]+\Z")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")

Span = tuple[str, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, leftmost first: each ``@`` is looked at once, with the run of name characters before it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and (c := text[start - 1]) < "\x80" and (c.isalnum() or c in "._%+-"):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            free = domain.end()
            yield start, free
            at = text.find("@", free)
        else:
            at = text.find("@", at + 1)


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def _digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def patterned(text: str) -> list[Span]:
    """All entities of the four kinds, by kind and position in code points."""
    spans = [("email", a, b) for a, b in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def spelled(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def terms_in(text: str) -> set[str]:
    return {w.lower() for w in set(TERM.findall(text))}


def entities(text: str, spans: list[Span]) -> list[str]:
    """The different entities of a text, spelled alike wherever they occur."""
    plain = {"email": str.lower, "ip": str}
    return sorted({f"{kind}:{plain.get(kind, _digits)(text[a:b])}" for kind, a, b in spans})


FOUND = "struct<spans:string,n_email:long,n_ip:long,n_card:long,n_phone:long,entities:array<string>>"
_ARROW = pa.struct([
    ("spans", pa.string()),
    *[(f"n_{k}", pa.int64()) for k in KINDS],
    ("entities", pa.list_(pa.string())),
])


def _detect(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        text = text.as_py() or ""
        spans = patterned(text)
        count = Counter(k for k, _, _ in spans)
        rows.append({"spans": spelled(spans), **{f"n_{k}": count[k] for k in KINDS}, "entities": entities(text, spans)})
    return pa.array(rows, _ARROW)


def bands(terms: list[str]) -> list[int]:
    """Numbers of which copies of a text, changed here and there, share at least one."""
    if not terms:
        return []
    hashes = np.array([crc32(t.encode()) for t in terms], dtype=np.uint64)
    lowest = np.array([(hashes * f >> np.uint64(32)).min() for f in FACTORS], dtype="<u8").reshape(BANDS, BAND_HASHES)
    return [int.from_bytes(blake2b(bytes([i]) + band.tobytes(), digest_size=8).digest(), "little", signed=True) for i, band in enumerate(lowest)]


def _terms_beside(texts: pa.Array) -> pa.Array:
    """The different terms of each text that stand outside its entities, and their bands."""
    rows = []
    for text in texts.to_pylist():
        parts, at = [], 0
        for _, start, end in sorted(patterned(text), key=lambda s: s[1]):
            parts.append(text[at:start] if start > at else "")
            at = max(at, end)
        terms = sorted(terms_in("0".join([*parts, text[at:]])))
        rows.append({"terms": terms, "bands": bands(terms)})
    return pa.array(rows, pa.struct([("terms", pa.list_(pa.string())), ("bands", pa.list_(pa.int64()))]))


def _term_filter(spark: SparkSession, terms: DataFrame) -> Broadcast:
    """A filter of fixed size, shared with all tasks, that lets through ``terms`` and few others."""
    slots = np.zeros(FILTER_SLOTS, dtype=np.uint8)
    slots[terms.select((F.crc32("term") % FILTER_SLOTS).alias("slot")).distinct().toPandas()["slot"]] = 1
    return spark.sparkContext.broadcast(slots.tobytes())


def _document_counts(spark: SparkSession, texts: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many of the texts each of ``terms`` occurs."""
    shared = _term_filter(spark, terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, held = shared.value, Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["term", "documents"])

        for batch in batches:
            for text in batch.column(0):
                held.update(w for w in terms_in(text.as_py() or "") if wanted[crc32(w.encode()) % FILTER_SLOTS])
            if len(held) > MOST_HELD:
                yield out()
                held.clear()
        yield out()

    counted = texts.mapInArrow(count, "term string, documents long")
    return counted.groupBy("term").agg(F.sum("documents").alias("documents")).join(terms, "term")


def revealing_terms(spark: SparkSession, rows: DataFrame, text: str) -> DataFrame:
    """``term`` and ``share``: the most that a term reveals of any entity's information.

    An entity e that occurs in a share p(e) of the texts carries -log p(e).  A term t reveals
    log p(e | t) / p(e) of it.  p(e | t) is what the other texts with t let one expect of a text:
    of k different texts with both, k - 1 speak for it, and p(e) counts as one more text.  So a
    text's own rare words are no evidence of what it holds, and two texts already are.  Copies of
    a text, also changed ones, count as one text.
    """
    holds = F.size("_found.entities") > 0
    holders = stage(spark, rows.where(holds).select("_row", F.explode("_found.entities").alias("entity")), "entities")
    repeated = holders.groupBy("entity").agg(F.count("*").alias("with_entity")).where("with_entity > 1")
    holders = stage(spark, holders.join(repeated, "entity"), "repeated-entities")
    if holders.isEmpty():
        return holders.select(F.col("entity").alias("term"), F.lit(0.0).alias("share"))
    beside = F.arrow_udf(_terms_beside, "struct<terms:array<string>,bands:array<long>>")
    said = rows.where(holds).select("_row", beside(F.col(text)).alias("x")).join(holders.select("_row").distinct(), "_row")
    said = stage(spark, said.select("_row", "x.*"), "texts-with-repeated-entities")
    banded = said.select(F.col("_row").alias("a"), F.explode("bands").alias("band"))
    links = banded.join(banded.groupBy("band").agg(F.min("a").alias("b")), "band").select("a", "b").distinct()
    copies = smallest_reachable(spark, links).withColumnRenamed("node", "_row")
    holders = holders.join(copies, "_row", "left").withColumn("root", F.coalesce("root", "_row"))
    several = holders.groupBy("entity").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("entity")
    pairs = holders.join(several, "entity").join(said, "_row").select("entity", "with_entity", "root", F.explode("terms").alias("term"))
    together = pairs.groupBy("entity", "with_entity", "term", "root").agg(F.count("*").alias("n")).groupBy("entity", "with_entity", "term")
    together = stage(spark, together.agg(F.sum("n").alias("both"), F.count("*").alias("texts")).where("texts > 1"), "terms-with-entities")
    if together.isEmpty():
        return together.select("term", F.lit(0.0).alias("share"))
    counted = together.join(_document_counts(spark, rows.select(text), together.select("term").distinct()), "term")
    entity = F.col("with_entity") / F.lit(float(max(rows.count(), 2)))
    expected = (F.col("texts") - 1 + entity) / F.col("texts") * F.col("both") / F.greatest("documents", "both")
    share = F.when(entity < 1, 1 - F.log2(expected) / F.log2(entity)).otherwise(0.0)
    return counted.select("term", share.alias("share")).groupBy("term").agg(F.max("share").alias("share"))


def _term_spans(text: str, terms: dict[str, float]) -> list[tuple[str, int, int]]:
    taken = [(a, b) for _, a, b in patterned(text)]
    named = lambda share: "removed" if share >= REMOVE else "general"
    return [(named(terms[t]), *m.span()) for m in TERM.finditer(text) if (t := m[0].lower()) in terms and not any(a < m.end() and m.start() < b for a, b in taken)]


def sanitised_text(text: str, spans: list[Span]) -> str:
    """Replace entities and general terms by labels and leave out removed terms."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], "" if kind == "removed" else "[term]" if kind == "general" else f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _sanitise(texts: pa.Array, terms: pa.Array) -> pa.Array:
    rows = []
    for text, told in zip(texts.to_pylist(), terms.to_pylist()):
        more = _term_spans(text, {x["term"]: x["share"] for x in told}) if told else []
        rows.append({"more": spelled(sorted(more)), "clean": sanitised_text(text, patterned(text) + more)})
    return pa.array(rows, pa.struct([("more", pa.string()), ("clean", pa.string())]))


def sanitise(spark: SparkSession, docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``_found`` to every row and clean its text.

    ``_found`` holds ``spans`` (``kind:start:end`` in code points, comma-joined, by kind in the
    order email, ip, card, phone and then position), the four counts and ``more``, the spans of
    terms that are ``general`` or ``removed``.  With ``keep_text`` the text column holds the
    sanitised text; else it is null.
    Null and empty texts have no spans and stay as they are.  Other columns and repeated rows
    pass through; no rows give no rows.
    """
    detect, clean_terms = F.arrow_udf(_detect, FOUND), F.arrow_udf(_sanitise, "struct<more:string,clean:string>")
    rows = stage(spark, docs.withColumns({"_row": F.monotonically_increasing_id(), "_found": detect(F.col(text))}), "personal-data")
    telling = stage(spark, revealing_terms(spark, rows, text).where(F.col("share") >= GENERALISE), "revealing-terms")
    shared = None if telling.isEmpty() else _term_filter(spark, telling)

    @F.arrow_udf("array<string>")
    def may_tell(texts: pa.Array) -> pa.Array:
        wanted = shared.value
        return pa.array([[w for w in terms_in(t or "") if wanted[crc32(w.encode()) % FILTER_SLOTS]] for t in texts.to_pylist()], pa.list_(pa.string()))

    rows = rows.withColumn("_may", may_tell(F.col(text)) if shared else F.array().cast("array<string>"))
    told = rows.select(F.col("_row").alias("_told_row"), F.explode("_may").alias("term")).join(telling, "term")
    told = told.groupBy("_told_row").agg(F.collect_list(F.struct("term", "share")).alias("_told"))

    def out(frame: DataFrame, more, clean) -> DataFrame:
        kept = {"spans": F.col("_found.spans"), **{f"n_{k}": F.col(f"_found.n_{k}") for k in KINDS}, "more": more}
        frame = frame.withColumns({"_out": F.struct(*[v.alias(k) for k, v in kept.items()]), text: clean if keep_text else F.lit(None).cast("string")})
        return frame.select(*docs.columns, F.col("_out").alias("_found"))

    touched = (F.length("_found.spans") > 0) | (F.size("_may") > 0)
    hit = rows.where(touched).join(told, F.col("_row") == F.col("_told_row"), "left").withColumn("_clean", clean_terms(F.col(text), F.col("_told")))
    return out(rows.where(~touched), F.lit(""), F.col(text)).unionByName(out(hit, F.col("_clean.more"), F.col("_clean.clean")))
