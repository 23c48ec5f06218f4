"""Groups spelling variants: words one edit apart, each pointing at its most frequent neighbour."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.llm.shared import stored

LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
NO_LETTER = re.compile(r"[^A-Za-zÀ-ÿ]")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
# Characters of a text that are split into words at once, and distinct words counted before they are handed on.
PIECE, MOST_WORDS = 1 << 20, 200_000


def letter_runs(text: str | None) -> Iterator[list[str]]:
    """All words of a text as written, in lists of limited length. A word is never cut."""
    start = 0
    while text and start < len(text):
        cut = NO_LETTER.search(text, start + PIECE)
        end = cut.start() if cut else len(text)
        yield LETTERS.findall(text, start, end)
        start = end


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts. Only A to Z are lower-cased; null texts have no words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for words in letter_runs(text):
                    counts.update(words)
                    if len(counts) > MOST_WORDS:
                        yield as_frame(counts)
                        counts.clear()
        if counts:
            yield as_frame(counts)

    def as_frame(counts: Counter[str]) -> pd.DataFrame:
        return pd.DataFrame({"word": [w.translate(LOWER) for w in counts], "n": list(counts.values())})

    parts = documents.select("text").mapInPandas(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def pieces(words: DataFrame, length: Column) -> DataFrame:
    """Each word in four ways: ``key`` for all but one of its four chunks, and the ``rest``.

    ``length`` is that of the shorter word of a pair, and the cuts depend on it alone. Text before the missing chunk is taken
    from the word's start and text behind it from the word's end, so it still matches when an inserted letter
    has moved it by one.
    """
    word, half = F.col("word"), F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]

    def without(i: int) -> Column:
        before, behind = cuts[i], length - cuts[i + 1]
        key = F.xxhash64(length, F.lit(i), F.left(word, before), F.right(word, behind))
        return F.struct(key.alias("key"), F.substring(word, before + 1, F.length(word) - before - behind).alias("rest"))

    return words.select("word", "n", F.explode(F.array(*map(without, range(4)))).alias("_")).select("word", "n", "_.key", "_.rest")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words (``word``, ``near`` with its count ``near_n``) that exactly one edit tells apart, both ways round.

    The shorter word of a pair is cut into two disjoint chunks, of which one edit preserves one; the other chunk has
    been hit once and is cut again in the same way, so three quarters of the word stay whole. The longer word
    offers its pieces at the same places, or one further. For pairs that share such a piece, the rest is compared.
    """
    length = F.length("word").cast("int")
    shorter, longer = pieces(words, length), pieces(words, length - 1)
    offered = shorter.withColumn("longer", F.lit(False)).union(longer.withColumn("longer", F.lit(True)))
    offered = offered.select("key", "longer", *(F.col(name).alias(f"near_{name}") for name in ("word", "n", "rest")))
    once = F.col("longer") | (F.col("word") < F.col("near_word"))
    pairs = shorter.join(offered, "key").where(once & (F.levenshtein("rest", "near_rest", 1) == 1))
    pairs = pairs.select("word", "n", "near_word", "near_n").distinct()
    both_ways = F.array(
        F.struct("word", F.col("near_word").alias("near"), "near_n"),
        F.struct(F.col("near_word").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.explode(both_ways).alias("_")).select("_.*")


def spelling_variants(documents: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """For every word, the spelling it is probably a variant of.

    Words are runs of letters with at least ``shortest`` letters and ``fewest`` occurrences ``n`` in all texts.
    ``n_near`` counts the words exactly one inserted, deleted or replaced letter away. The most frequent of
    them (ties: the first in code-point order) is the word's ``form`` if it occurs at least twice as
    often, with count ``form_n``; else both are null. ``root`` is where following the forms ends, or the word itself.
    Null and empty texts and empty tables give no words; only the column ``text`` is read.
    """
    words = stored(count_words(documents).where((F.length("word") >= shortest) & (F.col("n") >= fewest)))
    nearest = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    follows = -F.col("best.less") >= 2 * F.col("n")
    found = words.join(nearest, "word", "left").select(
        "word",
        F.when(follows, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(follows, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found)
    roots = last_forms(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    whole = found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return whole.select("word", "form", "root", "n", "n_near", "form_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the end. Counts double at every step, so chains are short and never circular.

    Each round follows all links found so far at once, which doubles the distance covered.
    """
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        forms = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            return forms
