"""Line dedup: an exact set-similarity join over the lines of a corpus.

A line is the set of its words. Similar lines must share a word among their rarest ones, so only
these prefixes are joined; position and length rule out most of the pairs that meet, and the
rest are verified word by word. Of similar lines, the first stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.functions.joins import broadcast_if_small
from civitas.llm.near_duplicates import GOLDEN, scramble
from civitas.llm.repeated_spans import hashes
from civitas.llm.shared import WORD, stored

# Word counts are kept in this many hashed cells, so their table has one size for any corpus.
CELLS = 1 << 18
# Characters of text whose words a task holds at once.
PART = 1 << 19
# The ASCII white-space characters, which end words.
BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LINE = "doc_id bigint, line int, words binary"
# Up to this many documents are looked up where their texts lie; only more than that shuffle all texts.
MOST_SOUGHT = 2_000_000
# Lines of more words than this have 128 parity bits instead of 64.
LONG = 64


def in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames of about ``PART`` characters of text, or of one longer text."""
    for batch in batches:
        part = batch["text"].str.len().fillna(0).cumsum() // PART
        for _, rows in batch.groupby(part, sort=False):
            yield rows.reset_index(drop=True)


def words_of_lines(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word of each line: its hash, its length in bytes, its row and its line number."""
    encoded = [(text or "").encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b"\n".join(encoded), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(BLANK[data], prepend=True, append=True))
    start, end = edges[::2], edges[1::2]
    # Every text starts a line too, so lines are numbered from the first of their text.
    of_text = np.cumsum([0, *(len(text) + 1 for text in encoded)])[:-1]
    of_line = np.r_[0, np.flatnonzero(data == ord("\n")) + 1]
    first = np.searchsorted(of_line, of_text)
    row = np.repeat(np.arange(len(encoded)), np.diff(first, append=len(of_line)))
    counts = np.diff(np.searchsorted(start, of_line), append=len(start))
    number = np.arange(len(of_line)) - first[row]
    return hashes(data)(start, end), end - start, np.repeat(row, counts), np.repeat(number, counts)


def word_rarity(documents: DataFrame) -> np.ndarray:
    """The frequency class of each cell of hashed words, over all documents: two for every doubling."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CELLS, dtype=np.int64)
        for batch in in_parts(batches):
            hashes, *_ = words_of_lines(batch["text"])
            total += np.bincount((hashes % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "words": total[cells]})

    counted = documents.select("text").mapInPandas(count, "cell int, words bigint")
    rarity = np.zeros(CELLS, dtype=np.uint64)
    counts = counted.groupBy("cell").agg(F.sum("words").alias("words")).toPandas()
    rarity[counts["cell"]] = np.minimum(63, 2 * np.log2(counts["words"])).astype(np.uint64)
    return rarity


def line_sets(documents: DataFrame, rarity: np.ndarray, threshold: float) -> DataFrame:
    """Each line with words: a digest of its set of words, the set's size, parity bits and prefix.

    Each word flips the bit that its last six bits name, so two sets differ in at least as many words as in bits.
    In long lines every other word flips one of 64 further bits too: of many words, chance evens out too many.
    The prefix holds the rarest words: any line similar enough shares at least one of them. Rarity
    is a word's frequency class, then its length, then its hash, the same order everywhere.
    """

    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            hashes, lengths, rows, lines = words_of_lines(batch["text"])
            if not len(hashes):
                continue
            start = np.flatnonzero(np.r_[True, (np.diff(rows) != 0) | (np.diff(lines) != 0)])
            line = np.cumsum(np.bincount(start, minlength=len(hashes))) - 1
            shortness = np.uint64(63) - np.minimum(lengths, 63).astype(np.uint64)
            token = (rarity[hashes % np.uint64(CELLS)] << np.uint64(58)) | (shortness << np.uint64(52)) | (hashes >> np.uint64(12))
            by_line = np.argsort(token)
            by_line = by_line[np.argsort(line[by_line].astype(np.min_scalar_type(line[-1])), kind="stable")]
            token, line = token[by_line], line[by_line]
            new = np.r_[True, (np.diff(line) != 0) | (token[1:] != token[:-1])]
            token, line = token[new], line[new]
            first = np.flatnonzero(np.r_[True, np.diff(line) != 0])
            size = np.diff(np.r_[first, len(token)])
            prefix = size - np.ceil(threshold * size - 1e-9).astype(np.int64) + 1
            # 32 bits are enough for candidates: they are verified by their words.
            short = scramble(token).astype(np.uint32).view(np.int32)
            flips = np.uint64(1) << (scramble(token) & np.uint64(63))
            further = np.where(short & 64, flips, np.uint64(0))
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].to_numpy()[rows[start]],
                    "line": lines[start],
                    "digest": np.add.reduceat(scramble(token + GOLDEN), first).view(np.int64),
                    "size": size,
                    "bits": np.bitwise_xor.reduceat(flips, first).view(np.int64),
                    "further": np.where(size > LONG, np.bitwise_xor.reduceat(further, first).view(np.int64), 0),
                    "prefix": [short[a : a + n] for a, n in zip(first, prefix, strict=True)],
                }
            )

    schema = "doc_id bigint, line int, digest bigint, size int, bits bigint, further bigint, prefix array<int>"
    return documents.mapInPandas(order, schema)


def by_word(sets: DataFrame) -> DataFrame:
    """A row for each word of each prefix: its place and the parity bits of the set from this word on."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            count = batch["prefix"].map(len).to_numpy()
            word, first = np.concatenate(batch["prefix"].to_numpy()), np.repeat(np.cumsum(count) - count, count)
            rows = {name: np.repeat(batch[name].to_numpy(), count) for name in ("doc_id", "line", "size", "bits", "further")}
            flips = np.int64(1) << (word & 63).astype(np.int64)
            for name, flipped in (("bits", flips), ("further", np.where(word & 64, flips, 0))):
                before = np.bitwise_xor.accumulate(flipped) ^ flipped
                rows[name] = rows[name] ^ before ^ before[first]
            rows["further"] = np.where(np.abs(rows["size"]) > LONG, rows["further"], 0)
            yield pd.DataFrame(rows | {"pos": np.arange(len(word)) - first, "word": word})

    schema = "doc_id bigint, line int, size int, bits bigint, further bigint, pos int, word int"
    return sets.select("doc_id", "line", "size", "bits", "further", "prefix").mapInPandas(spread, schema)


def words_apart(x: str, y: str) -> Column:
    """How many words at least are in only one of two lines, of those from their first common word on."""
    bits, further = (F.col(f"{x}.{name}").bitwiseXOR(F.col(f"{y}.{name}")) for name in ("bits", "further"))
    long = F.least(F.abs(F.col(f"{x}.size")), F.abs(F.col(f"{y}.size"))) > LONG
    return F.when(long, F.bit_count(further) + F.bit_count(bits.bitwiseXOR(further))).otherwise(F.bit_count(bits))


def may_match(x: str, y: str, threshold: float) -> Column:
    """Whether line x comes after line y and their sets can be similar, with this as their first common word.

    Then all words before it differ, and the parity bits tell how many of the others do at least. The sets'
    sizes limit both together. A negative size takes x out of the search.
    """
    at = lambda row: F.struct(F.col(f"{row}.doc_id"), F.col(f"{row}.line"))
    n, m = F.col(f"{x}.size"), F.abs(F.col(f"{y}.size"))
    rest = F.least(n - F.col(f"{x}.pos"), m - F.col(f"{y}.pos"))
    return (
        (F.least(n, m) >= F.greatest(n, m) * threshold - 1e-9)
        & (rest >= (n + m) * (threshold / (1 + threshold)) - 1e-9)
        & (words_apart(x, y) + F.col(f"{x}.pos") + F.col(f"{y}.pos") <= (n + m) * ((1 - threshold) / (1 + threshold)) + 1e-9)
        & (at(x) > at(y))
    )


def verify_lines(pairs: DataFrame, documents: DataFrame, threshold: float) -> DataFrame:
    """doc_id and line of the lines x that really are similar to an earlier line y, judged by their words."""
    asked = pairs.select(F.explode(F.array("x", "y")).alias("at")).distinct()
    wanted = asked.groupBy(F.col("at.doc_id").alias("doc_id")).agg(F.collect_set("at.line").alias("lines"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text, numbers in zip(batch["doc_id"], batch["text"], batch["lines"], strict=True):
                lines = (text or "").encode("utf-8", "replace").split(b"\n")
                found += [(doc_id, n, b" ".join(sorted(set(lines[n].split())))) for n in numbers if n < len(lines)]
            yield pd.DataFrame(found, columns=["doc_id", "line", "words"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            similar = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                left, right = set(left.split()), set(right.split())
                common = len(left & right)
                similar.append(common >= threshold * (len(left) + len(right) - common) - 1e-9)
            yield batch.loc[similar, ["doc_id", "line"]]

    words = stored(documents.join(broadcast_if_small(stored(wanted), MOST_SOUGHT), "doc_id").mapInPandas(extract, LINE))
    at = F.struct("doc_id", "line")
    joined = pairs.join(words.select(at.alias("x"), F.col("words").alias("left")), "x")
    joined = joined.join(words.select(at.alias("y"), F.col("words").alias("right")), "y")
    return joined.select("x.*", "left", "right").mapInPandas(compare, "doc_id bigint, line int").distinct()


def similar_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id and line (from 0) of every line that resembles an earlier one.

    Lines end at newlines. Two lines are similar if their sets of words have a Jaccard similarity of
    ``threshold`` or more; earlier means a smaller doc_id, or an earlier line of the same document.
    Every line is judged against the input, not against what other removals leave. Lines without
    words, and null texts, are never reported. Rows that repeat a doc_id count as one document.

    Lines with equal sets are found by digest and represented by the first of them. The others are
    first compared with the earliest line of equal size for each rare word; only lines that this
    leaves unmatched meet the rest. Of those they meet, the likeliest is compared word by word first, and
    the others only where it is not similar, so few pairs of a group of near copies are ever compared.
    """
    narrow = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = stored(line_sets(narrow, word_rarity(narrow), threshold))
    sets = lines.groupBy("digest").agg(F.min(F.struct("doc_id", "line", "size", "bits", "further", "prefix")).alias("head"))
    sets = stored(sets.select("digest", "head.*"))
    pair = lambda x, y: [F.struct(f"{row}.doc_id", f"{row}.line").alias(name) for row, name in ((x, "x"), (y, "y"))]

    # Of two sets of equal size, the first common word stands further up than in other pairs.
    near_top = F.col("size") - F.col("pos") >= F.col("size") * (2 * threshold / (1 + threshold)) - 1e-9
    rows = by_word(sets).where(near_top).repartition("word", "size")
    heads = rows.groupBy("word", "size").agg(F.min(F.struct("doc_id", "line", "size", "pos", "bits", "further")).alias("y"), F.count("*").alias("n"))
    first = rows.select("word", "size", F.struct("doc_id", "line", "size", "pos", "bits", "further").alias("x"))
    first = first.join(heads.where("n > 1"), ["word", "size"]).where(may_match("x", "y", threshold))
    first = stored(first.select(*pair("x", "y")).distinct())
    matched = stored(verify_lines(first, narrow, threshold).withColumn("similar", F.lit(True)))

    # Matched lines only serve as earlier ones. Both sides of the join are the same table, dealt out once.
    marked = sets.join(matched, ["doc_id", "line"], "left")
    rows = by_word(marked.withColumn("size", F.when(F.col("similar"), -F.col("size")).otherwise(F.col("size"))))
    later = rows.alias("x").join(rows.alias("y"), (F.col("x.word") == F.col("y.word")) & may_match("x", "y", threshold))
    later = later.groupBy(*pair("x", "y")).agg(F.min(words_apart("x", "y")).alias("apart"))
    later = stored(later.join(first, ["x", "y"], "left_anti"))
    # Near copies resemble many lines, and one is enough: the likeliest is tried before all others.
    likeliest = stored(later.groupBy("x").agg(F.min(F.struct("apart", "y")).alias("y")).select("x", F.col("y.y").alias("y")))
    near = stored(verify_lines(likeliest, narrow, threshold))
    others = later.join(near.select(F.struct("doc_id", "line").alias("x")), "x", "left_anti").join(likeliest, ["x", "y"], "left_anti")
    near = near.union(verify_lines(stored(others.select("x", "y")), narrow, threshold))
    matched = matched.union(near.withColumn("similar", F.lit(True)))

    kept = sets.select("digest", "doc_id", "line").join(matched, ["doc_id", "line"], "left")
    kept = kept.select("digest", F.struct("doc_id", "line").alias("first"), "similar")
    judged = lines.select("digest", "doc_id", "line").join(kept, "digest")
    later = F.struct("doc_id", "line") > F.col("first")
    return judged.where(F.col("similar").isNotNull() | later).select("doc_id", "line").distinct()


def drop_similar_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without their repeated lines; all columns but ``text`` stay as they are.

    A document none of whose words are left is dropped; one that had none to begin with is kept.
    """
    repeated = similar_lines(documents, threshold).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_lines"))
    rows = documents.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id")).join(repeated, "_id", "left")
    text = F.col("_row.text")
    lines = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_lines", i))
    left = F.when(F.col("_lines").isNull(), text).otherwise(F.array_join(lines, "\n"))
    cleaned = rows.withColumn("_left", left).where(F.col("_lines").isNull() | F.col("_left").rlike(WORD))
    return cleaned.select(*(F.col("_left").alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in documents.columns))
