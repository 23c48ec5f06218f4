"""Quality rules: does a text read like trusted documents or like the raw corpus?

Two multinomials over hashed character n-grams, one of trusted documents and one of all of them, give
each text a mean log-likelihood ratio. Simple counts of words, symbols and repeats complete the
rules. Everything is a Spark expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.functions.joins import broadcast_if_small
from civitas.llm.shared import let

# Every run of this many characters of a text counts, hashed to this many cells.
GRAM, CELLS = 3, 1 << 16
# Cuts a text after every such run. The last character never has to occur: with it in the pattern, Java
# counts characters outside the basic plane, such as emoji, as one.
AFTER_GRAM = rf"(?s)(?<=\G.{{{GRAM}}}{chr(0x10FFFF)}{{0}})(?=.)"
# Words in this many neighbouring places form a window; windows found twice count as repeats.
WINDOW = 3


def cell(gram: Column) -> Column:
    return F.xxhash64(gram).bitwiseAND(CELLS - 1).cast("int")


def character_grams(text: Column) -> Column:
    """All runs of ``GRAM`` characters of a text, white space included; none for null or a shorter text.

    The text is cut into pieces of that length, once from each of its first characters.
    """
    none = F.array().cast("array<string>")

    def pieces(start: int) -> Column:
        length = F.floor((F.length(text) - start + 1) / GRAM).cast("int") * GRAM
        cut = F.split(F.substring(text, F.lit(start), length), AFTER_GRAM)
        return F.when(length > 0, cut).otherwise(none)

    return F.concat(*(pieces(start) for start in range(1, GRAM + 1)))


def split_words(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def likelihood_ratios(trusted: DataFrame, corpus: DataFrame, most_broadcast: int = 2_000_000) -> Column:
    """Per cell, the log of its smoothed share in trusted documents over that in the corpus.

    ``trusted`` names documents of the corpus by ``doc_id``, and every one of them counts. Both counts come from one
    scan of the corpus. Up to ``most_broadcast`` ids are sent to the texts; only more than that shuffle them.
    Every cell gets one more n-gram in the corpus and the matching fraction of one in the trusted
    documents, so a cell that is as common in both has a ratio of 0 in corpora of any size.
    Without a trusted n-gram there is nothing to compare with, and every ratio is 0.
    """
    ids = trusted.where("doc_id IS NOT NULL").select("doc_id").distinct()
    named = broadcast_if_small(ids, most_broadcast).withColumn("trusted", F.lit(True))
    marked = corpus.select("doc_id", "text").join(named, "doc_id", "left")
    grams = marked.select("trusted", F.explode(character_grams(F.col("text"))).alias("gram"))
    counts = grams.groupBy(cell(F.col("gram")).alias("cell")).agg(F.count("*"), F.count("trusted")).collect()
    raw = {cell: count for cell, count, _ in counts}
    target = {cell: count for cell, _, count in counts if count}
    if not target:
        return F.array_repeat(F.lit(0.0), CELLS)
    scale = sum(raw.values()) / sum(target.values())
    ratios = (math.log((target.get(c, 0) * scale + 1) / (raw.get(c, 0) + 1)) for c in range(CELLS))
    return F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")


def repeated_window_words(words: Column, windows: Column) -> Column:
    """How many words lie in a window that the text has twice or more, the first one included."""
    ordered = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    same = lambda rows, i, window: F.coalesce(F.get(rows, i)["window"] == window, F.lit(False))
    repeated = let(
        ordered,
        lambda rows: F.filter(rows, lambda row, i: same(rows, i - 1, row["window"]) | same(rows, i + 1, row["window"])),
    )
    places = F.sort_array(F.transform(repeated, lambda row: row["at"]))
    # A window's words count up to the next repeated window.
    new = let(
        places, lambda at: F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
    )
    counted = F.aggregate(new, F.lit(0), lambda total, n: total + n)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(counted)


def judge_documents(documents: DataFrame, ratios: Column, least_ratio: float = -1.0, least_words: int = 50) -> DataFrame:
    """Counts and verdict for every document, from its whole text.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer
    than ``least_words`` words, or over half of them in repeated windows), ratio (mean
    log-likelihood ratio of all its n-grams, 0 if it has none) and kept: not failed, and a ratio of
    ``least_ratio`` or more. A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), split_words(F.col("text")).alias("words"))
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    join = lambda left, right: F.zip_with(left, right, lambda x, y: F.xxhash64(x, y))
    windows = let(
        hashes,
        lambda h: F.slice(join(join(h, F.slice(h, 2, F.size(h))), F.slice(h, 3, F.size(h))), 1, F.greatest(F.size(h) - WINDOW + 1, F.lit(0))),
    )
    rows = rows.withColumn("windows", F.when(F.size("words") >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    total = F.aggregate(character_grams(F.col("text")), F.lit(0.0), lambda total, gram: total + F.get(ratios, cell(gram)))
    counts = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words"), F.col("windows")).cast("long").alias("n_repeat_words"),
        (total / F.greatest(F.length("text") - GRAM + 1, F.lit(1))).alias("ratio"),
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counts.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= least_ratio))
