"""Packing documents into training sequences as a cutting-stock problem.

A histogram of piece lengths is small however many documents there are. Column generation finds the
length patterns that fill sequences with the least padding; the patterns are then handed out to the
documents by their rank among pieces of the same length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.llm.shared import checkpointed, running_totals

# Text of about this many characters is tokenised at once.
CHUNK_CHARS = 4_000_000
# New words tokenised at once; it holds much more than their text while it runs.
NEW_WORDS = 20_000
# Words whose ids a worker remembers; it starts afresh beyond that.
KNOWN_WORDS = 500_000
# Column generation stops when the best possible number of sequences is within this share.
GAP = 1e-3
PIECE = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


class WordNumbers(dict):
    """Numbers words in the order of their first lookup, and notes the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class WordEncoder:
    """Token ids of texts, word by word, for tokenizers that drop white space and never join words.

    Most words of a corpus recur, so each distinct word is tokenised once and looked up afterwards.
    """

    def __init__(self, definition: str):
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.known = WordNumbers()
        self.counts = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def learn(self) -> None:
        """Tokenise new words, many of them as one text; each token's offset tells its word."""
        new, self.known.new = self.known.new, []
        counts, ids = [self.counts], [self.ids]
        for first in range(0, len(new), NEW_WORDS):
            texts = [word.decode() for word in new[first : first + NEW_WORDS]]
            starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
            encoding = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            offsets = np.fromiter((a for a, _ in encoding.offsets), np.int64, len(encoding.ids))
            word = np.searchsorted(starts, offsets, side="right") - 1
            counts.append(np.bincount(word, minlength=len(texts)))
            ids.append(np.array(encoding.ids, dtype=np.uint32))
        self.counts, self.ids = np.concatenate(counts), np.concatenate(ids)

    def numbers(self, text: str) -> np.ndarray:
        words = text.encode("utf-8", "replace").split()
        return np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        numbered = [self.numbers(text) for text in texts]
        if self.known.new:
            self.learn()
        starts = np.cumsum(self.counts) - self.counts
        for at in numbered:
            counts = self.counts[at]
            ends = np.cumsum(counts)
            total = int(ends[-1]) if len(ends) else 0
            yield self.ids[np.repeat(starts[at] - ends + counts, counts) + np.arange(total)]


def worker_encoder(definition: str) -> WordEncoder:
    """This Python worker's encoder. Workers run many tasks, and words learned in one serve the next.

    It is kept on the tokenizers module, because this module's own variables travel with each task.
    """
    kept = getattr(tokenizers, "worker_encoder", None)
    if kept is None or kept[0] != definition:
        kept = tokenizers.worker_encoder = (definition, WordEncoder(definition))
    return kept[1]


def cut_documents(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise whole texts, add the end id, and cut each document into full sequences and a rest."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(definition)
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            size = np.cumsum([len(text) for text in texts])
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(size // CHUNK_CHARS)) + 1):
                rows = []
                for row, ids in zip(part, encoder.encode([texts[i] for i in part]), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(ids), capacity):
                        piece = ids[start : start + capacity]
                        rows.append((batch["doc_id"].iat[row], start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    narrow = documents.select("doc_id", "text")
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInPandas(cut, f"doc_id {kind}, {PIECE}")


def size_classes(histogram: dict[int, int], most: int) -> np.ndarray:
    """At most ``most`` lengths to round up to, chosen so that rounding adds few tokens.

    Starting from every length that occurs, the one whose pieces grow least in the next one goes first.
    """
    sizes = np.array(sorted(histogram), dtype=np.int64)
    counts = np.array([histogram[size] for size in sizes], dtype=np.int64)
    while len(sizes) > most:
        least = int((counts[:-1] * np.diff(sizes)).argmin())
        counts[least + 1] += counts[least]
        sizes, counts = np.delete(sizes, least), np.delete(counts, least)
    return sizes


def fullest(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Knapsack by dynamic programming: the most valuable pattern of sizes that fits.

    Sizes are added one after the other. In a table with one size's multiples below each other, taking
    more of that size is a running maximum down the columns.
    """
    best = np.zeros(capacity + 1)
    for size, value in zip(sizes.tolist(), values.tolist(), strict=True):
        if value > 0:
            rows = capacity // size + 1
            table = np.zeros(rows * size)
            table[: capacity + 1] = best[: rows * size]
            taken = np.arange(rows)[:, None] * value
            best = (np.maximum.accumulate(table.reshape(rows, size) - taken, axis=0) + taken).ravel()[: capacity + 1]
    pattern, room = np.zeros(len(sizes)), capacity
    while best[room] > 1e-9:
        fits = np.searchsorted(sizes, room, side="right")
        top = int((best[room - sizes[:fits]] + values[:fits]).argmax())
        pattern[top] += 1
        room -= sizes[top]
    return float(best[capacity]), pattern


def generate_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that every size occurs at least ``demand`` times.

    The linear program starts from patterns of one size each; the knapsack prices further columns
    by the program's duals until none would save a sequence. Its solution is rounded down, and the
    few pieces left over are packed first-fit, largest first.
    """
    count = len(sizes)
    # Slightly uneven demands keep the simplex steps from going round in circles.
    needed = demand + np.linspace(1e-4, 2e-4, count)
    enough = sizes @ needed / capacity * (1 + GAP)
    columns = np.diag((capacity // sizes).astype(float))
    cost = np.ones(count)
    inverse = np.diag(1 / np.diag(columns))
    amount = inverse @ needed
    for _ in range(20 * count):
        if cost @ amount <= enough:
            break
        duals = cost @ inverse
        surplus = int(duals.argmin())
        if duals[surplus] < -1e-9:  # more of a size than is needed does no harm
            column, price = -np.eye(count)[surplus], 0.0
        else:
            value, column = fullest(sizes, duals, capacity)
            price = 1.0
            if value <= 1 + GAP:
                break
        direction = inverse @ column
        ratio = np.where(direction > 1e-9, amount / np.where(direction > 1e-9, direction, 1), np.inf)
        leaves = int(ratio.argmin())
        columns[:, leaves], cost[leaves] = column, price
        pivot = inverse[leaves] / direction[leaves]
        inverse = inverse - np.outer(direction, pivot)
        inverse[leaves] = pivot
        amount = np.maximum(inverse @ needed, 0)
    used = [(columns[:, i].astype(np.int64), int(amount[i] + 1e-6)) for i in range(count) if cost[i]]
    used = [(pattern, times) for pattern, times in used if times]
    left = demand - sum((pattern * times for pattern, times in used), np.zeros(count, dtype=np.int64))
    bins: list[list] = []
    for size in reversed(range(count)):
        for _ in range(max(0, int(left[size]))):
            place = next((b for b in bins if b[0] >= sizes[size]), None)
            if place is None:
                bins.append(place := [capacity, np.zeros(count, dtype=np.int64)])
            place[0] -= sizes[size]
            place[1][size] += 1
    return used + [(pattern, 1) for _, pattern in bins]


@dataclass(frozen=True)
class SequencePlan:
    """Which sequence takes the piece of a given size class and rank."""

    classes: np.ndarray
    class_starts: np.ndarray
    entry_starts: np.ndarray
    first_sequence: np.ndarray
    per_sequence: np.ndarray

    def sequences(self, size_class: np.ndarray, rank: np.ndarray) -> np.ndarray:
        at = self.class_starts[np.searchsorted(self.classes, size_class)] + rank
        entry = np.searchsorted(self.entry_starts, at, side="right") - 1
        return self.first_sequence[entry] + (at - self.entry_starts[entry]) // self.per_sequence[entry]


def plan_sequences(histogram: dict[int, int], capacity: int) -> SequencePlan:
    """Turn a histogram of size classes into patterns, and those into numbered sequences."""
    classes = np.array(sorted(histogram), dtype=np.int64)
    demand = np.array([histogram[c] for c in classes], dtype=np.int64)
    patterns = generate_patterns(classes, demand, capacity) if len(classes) else []
    first = np.cumsum([0, *(times for _, times in patterns)])
    starts, entries, at = [], [], 0
    for size in range(len(classes)):
        starts.append(at)
        for number, (pattern, times) in enumerate(patterns):
            if pattern[size]:
                entries.append((at, first[number], pattern[size]))
                at += int(pattern[size]) * times
    table = np.array(entries, dtype=np.int64).reshape(-1, 3)
    return SequencePlan(classes, np.array(starts, dtype=np.int64), *table.T)


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 1, classes: int = 160
) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    ``tokenizer`` is the file of a word-based tokenizer (default: word_bpe_49k.json in the folder
    TOKENIZER_DIR). A document is its text's ids, then ``end_id``; null texts count as empty.
    Documents are cut only where they exceed a sequence. For planning, lengths are rounded up to one of
    at most ``classes`` lengths, chosen by how often each occurs; the result has the true ones.

    Returns a row per piece: doc_id, start (in its document), length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id and offset (in the sequence). Rows that
    repeat a doc_id are packed as documents of their own.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_documents(documents, tokenizer, capacity, end_id)
    pieces = checkpointed(pieces.withColumn("_order", F.xxhash64("doc_id", "start")))
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    sizes = size_classes(lengths, classes)
    size_of = {length: int(sizes[np.searchsorted(sizes, length)]) for length in lengths}
    histogram: Counter[int] = Counter()
    for length, count in lengths.items():
        histogram[size_of[length]] += count
    plan = plan_sequences(histogram, capacity)
    rounded = F.lit(np.array([size_of.get(length, 0) for length in range(capacity + 1)]))
    pieces = pieces.withColumn("_class", rounded[F.col("length")])
    ranked = running_totals(pieces, "_class", ["_order", "doc_id", "start"], {"_rank": F.lit(1)}).drop("_order")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence = plan.sequences(batch.pop("_class").to_numpy(), batch.pop("_rank").to_numpy())
            yield batch.assign(sequence_id=sequence)

    kind = documents.schema["doc_id"].dataType.simpleString()
    placed = ranked.mapInPandas(place, f"doc_id {kind}, {PIECE}, sequence_id bigint")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start")
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
