"""Words grouped with the more frequent spelling they are probably a slip of.

Words that differ by one inserted, deleted or replaced letter are found with grams of variable
length:

* a dictionary holds the grams that stand in many words.  From each position a word's gram grows
  letter by letter until the dictionary no longer holds it, so that it leads to a short list of
  words.  Whether a gram ends depends on its own letters alone;
* one changed letter therefore affects only the grams over it.  The largest number of grams over
  one letter is a word's bound: two words one change apart share at least one gram, at the same
  place, among the ``bound + 1`` rarest of each.  Only those lists are merged;
* every pair found this way is verified.

All grams of one word end before they reach the whole word, so the bound leaves at least one gram
for every change and no pair is missed, whatever the dictionary holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import stage

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A spelling is a slip of a near one that is at least this many times as frequent.
TIMES_AS_FREQUENT = 5

#: Grams that stand more often than this grow by a letter.
LONG_LIST = 100
#: The dictionary holds this many of the most frequent grams at most: it goes to every task.
MOST_GRAMS = 1 << 18
SHORTEST_GRAM, LONGEST_GRAM = 2, 12
END = "$"


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``: runs of letters, A-Z in lower case, that are long and frequent enough."""
    runs = F.regexp_extract_all(F.translate(F.col(text), CAPITALS, CAPITALS.lower()), F.lit(LETTERS), 0)
    words = docs.select(F.explode(runs).alias("word")).where(F.length("word") >= least_letters)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The dictionary: how often each frequent gram stands in the words, ``MOST_GRAMS`` of them at most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = Counter()
            for word in batch["word"]:
                ended = word + END
                for size in range(SHORTEST_GRAM, min(LONGEST_GRAM, len(ended)) + 1):
                    grams.update([ended[i : i + size] for i in range(len(ended) - size + 1)])
            yield pd.DataFrame({"gram": list(grams.keys()), "n": list(grams.values())})

    counted = words.select("word").mapInPandas(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    most = counted.where(F.col("n") > LONG_LIST).orderBy(F.desc("n"), "gram").limit(MOST_GRAMS)
    return {r.gram: r.n for r in most.collect()}


def rarest_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, str]]:
    """Places and grams of a word that a near word must share one of.

    ``longest`` limits the grams' length; both words of a pair must be read with the same limit,
    less than the length of either.
    """
    ended = word + END
    grams, over = [], [0] * (len(word) + 1)
    for i in range(len(word)):
        size = SHORTEST_GRAM
        while size < longest and i + size < len(ended) and ended[i : i + size] in frequent:
            size += 1
        gram = ended[i : i + size]
        grams.append((frequent.get(gram, 0), gram, i))
        over[i] += 1
        over[min(i + size, len(word))] -= 1
    bound = running = 0
    for change in over[:-1]:
        running += change
        bound = max(bound, running)
    return [(i, gram) for _, gram, i in sorted(grams)[: bound + 1]]


def near_words(spark: SparkSession, words: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """All pairs ``a``, ``b`` of words one letter apart, each pair once.

    ``words`` holds distinct words of at least ``least_letters`` letters (three or more).  Words
    of one length meet each other and the words that are one letter longer; the grams of the
    longer word stand where the shorter one has them, or one place on.
    """
    frequent = frequent_grams(words)

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word in batch["word"]:
                for shorter in (len(word), len(word) - 1):
                    if shorter >= least_letters:
                        for i, gram in rarest_grams(word, frequent, min(LONGEST_GRAM, shorter - 1)):
                            rows.append((word, shorter, i, xxhash.xxh64_intdigest(gram.encode()) - (1 << 63)))
            yield pd.DataFrame(rows, columns=["word", "shorter", "place", "gram"])

    index = stage(spark, words.select("word").mapInPandas(lists, "word string, shorter int, place int, gram long"), "word-grams")
    longer = F.length("word") > F.col("shorter")
    key = lambda place, of_longer: F.xxhash64("gram", "shorter", place, of_longer)
    place = F.col("place")
    keys = F.array(key(place, F.lit(False)), key(place, F.lit(True)), key(place + 1, F.lit(True)))
    left = index.where(~longer).select(F.col("word").alias("a"), F.explode(keys).alias("key"))
    right = index.select(F.col("word").alias("b"), key(place, longer).alias("key"))
    met = left.join(right, "key").where((F.length("a") < F.length("b")) | (F.col("a") < F.col("b")))
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct()


def last_forms(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends.

    Every round doubles the steps taken.  Forms must not lead back to a word.
    """
    reached = stage(spark, forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        on = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(spark, reached.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        reached = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(
    spark: SparkSession,
    docs: DataFrame,
    text: str = "text",
    least_letters: int = LEAST_LETTERS,
    least_count: int = LEAST_COUNT,
    times: int = TIMES_AS_FREQUENT,
) -> DataFrame:
    """One row per frequent word with the spelling it belongs to.

    ``n`` counts the word, ``n_near`` the words one letter away.  ``form`` is the most frequent of
    them (ties: first in code-point order) and ``form_n`` its count, both null unless it is at
    least ``times`` as frequent.  ``root`` is where following the forms ends, the word itself if it
    has none.  Null and empty texts have no words; repeated rows count again.
    """
    words = stage(spark, word_counts(docs, text, least_letters, least_count), "words")
    pairs = stage(spark, near_words(spark, words, least_letters), "near-words")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    counted = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    most = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = counted.groupBy("word").agg(F.count("*").alias("n_near"), most.alias("most"))
    found = words.join(near, "word", "left")
    slip = -F.col("most.less") >= times * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(slip, F.col("most.near")).alias("form"), F.when(slip, -F.col("most.less")).alias("form_n"),
    )
    found = stage(spark, found, "spellings")
    roots = last_forms(spark, found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
