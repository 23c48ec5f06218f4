"""Suffix-array dedup: every byte of a long passage that already occurred earlier in the corpus.

Equal windows of bytes contain the same smallest hashed gram, so texts are cut into runs that share
one, and runs with the same gram meet. Equal runs are settled by digest. What remains is settled among
suffixes: the Burrows-Wheeler transforms of two shards are merged by refining their interleaving, which
groups equal windows without sorting all suffixes together. Where very many differing runs share a gram,
as around a common footer, their windows are told apart by digest too, so that no task holds them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.llm.near_duplicates import GOLDEN, scramble
from civitas.llm.shared import stored

# Bytes hashed together to find the runs, bytes of text handled at once, and bytes merged at once.
GRAM, CHUNK, MERGE = 40, 2_000_000, 2_000_000
# Never part of UTF-8, so no window that crosses it equals one within a text.
BORDER = 0xFF
DOCUMENT = ["doc_id", "version"]
RUN = "key bigint, digest bigint, doc_id bigint, version int, start int, windows int"
SPAN = "doc_id bigint, version int, start int, windows int"
# A random-looking number for each byte.
BYTES = scramble(np.arange(256, dtype=np.uint64) + GOLDEN)
# Stands for a null doc_id, and is as early as one.
NO_ID = -(2**63)


def utf8(text: str) -> bytes:
    return text.encode("utf-8", "replace")


def powers(base: int, count: int) -> np.ndarray:
    """At least ``count + 1`` powers, from 0 on, as products of low and high ones."""
    some = lambda base, count: np.cumprod(np.r_[np.uint64(1), np.full(count, base, np.uint64)], dtype=np.uint64)
    return np.multiply.outer(some(pow(base, 1024, 2**64), count // 1024), some(base, 1023)).ravel()


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest value, the first of equal ones, in every window of ``width`` values."""
    keys = (values >> np.uint64(32) << np.uint64(32)) | np.arange(len(values), dtype=np.uint64)
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def hashes(data: np.ndarray) -> Callable[..., np.ndarray]:
    """A function of the starts and ends of some stretches of ``data`` that returns their hashes."""
    base = int(GOLDEN)
    scale, back = powers(base, len(data)), powers(pow(base, -1, 2**64), len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTES[data] * scale[: len(data)], out=total[1:])
    return lambda start, end: scramble((total[end] - total[start]) * back[start])


def runs_of_text(documents: list[tuple[int, int]], texts: list[bytes], window: int) -> pd.DataFrame:
    """Cut all windows of some texts into runs that share their smallest gram."""
    data = np.frombuffer(bytes([BORDER]).join(texts), dtype=np.uint8)
    starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    if len(data) < window:
        return pd.DataFrame({c.split()[0]: [] for c in RUN.split(", ")})
    hashed = hashes(data)
    grams = hashed(slice(0, len(data) - GRAM + 1), slice(GRAM, None))
    place = least_places(grams, window - GRAM + 1)
    at = np.arange(len(place))
    owner = np.searchsorted(starts, at, side="right") - 1
    inside = at + window < starts[owner + 1]
    first = np.flatnonzero(inside & np.r_[True, (place[1:] != place[:-1]) | ~inside[:-1] | (owner[1:] != owner[:-1])])
    change = np.flatnonzero(np.r_[(place[1:] != place[:-1]) | ~inside[1:] | (owner[1:] != owner[:-1]), True] & inside)
    doc_id, version = np.array(documents, dtype=np.int64)[owner[first]].T
    return pd.DataFrame(
        {
            "key": grams[place[first]].view(np.int64),
            "digest": hashed(first, change + window).view(np.int64),
            "doc_id": doc_id,
            "version": version,
            "start": first - starts[owner[first]],
            "windows": change - first + 1,
        }
    )


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of a circular text, ordered by the 128 bytes that follow: first by 8 of them, then by doubling the compared length."""
    key, width = np.zeros(len(text), dtype=np.uint64), 8
    for place in range(width):
        key = key << np.uint64(8) | np.roll(text, -place)
    while True:
        order = np.argsort(key)
        if width == 128:
            return order
        rank = np.empty(len(text), dtype=np.int64)
        rank[order] = np.cumsum(np.r_[False, key[order[1:]] != key[order[:-1]]])
        key = rank * len(text) + np.roll(rank, -width)
        width *= 2


def merge_transforms(shards: list[np.ndarray], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the Burrows-Wheeler transforms of two texts, up to ``window`` bytes of context.

    Returns the places of both texts in merged order (those of the second follow the first's) and a
    group number for each: places with equal numbers are followed by the same ``window`` bytes.
    Every round puts the interleaving in order by two bytes more, by a stable sort of the two bytes
    before each suffix; a group splits where these or the group of its suffix change. An odd window
    starts with a round of one byte.
    """
    orders = [suffix_order(text) for text in shards]
    one = [np.roll(text, 1)[order].astype(np.uint16) for text, order in zip(shards, orders, strict=True)]
    two = [np.roll(text, 2)[order].astype(np.uint16) << 8 | last for text, order, last in zip(shards, orders, one, strict=True)]
    second = np.repeat([False, True], [len(text) for text in shards])
    group = np.zeros(len(second), dtype=np.int32)
    previous = np.empty(len(second), dtype=np.uint16)
    for before in [one] * (window % 2) + [two] * (window // 2):
        previous[~second], previous[second] = before
        step = np.argsort(previous, kind="stable")
        second, group, previous = second[step], group[step], previous[step]
        group = np.cumsum(np.r_[False, (previous[1:] != previous[:-1]) | (group[1:] != group[:-1])], dtype=np.int32)
    places = np.empty(len(second), dtype=np.int64)
    places[~second], places[second] = orders[0], orders[1] + len(shards[0])
    return places, group


def with_counterpart(runs: pd.DataFrame, window: int) -> pd.DataFrame:
    """Cut runs of bytes down to the windows whose hash occurs at least twice; the others are unique."""
    texts = runs["bytes"].tolist()
    data = np.frombuffer(bytes([BORDER]).join(texts), dtype=np.uint8)
    lengths = np.array([len(text) + 1 for text in texts])
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(texts)), lengths)[: len(data) - window + 1]
    whole = np.flatnonzero(np.arange(len(owner)) - starts[owner] + window < lengths[owner])
    _, group, count = np.unique(hashes(data)(whole, whole + window), return_inverse=True, return_counts=True)
    places = whole[count[group] > 1]
    first = places[np.diff(places, prepend=-2) != 1]
    last = places[np.diff(places, append=len(data) + 1) != 1]
    pieces = runs.iloc[owner[first]]
    return pieces.assign(
        start=pieces["start"].to_numpy() + first - starts[owner[first]],
        bytes=[data[a : b + window].tobytes() for a, b in zip(first, last, strict=True)],
    )


def later_windows(runs: pd.DataFrame, window: int) -> pd.DataFrame:
    """Spans of windows that occur earlier in one of the given runs of bytes."""
    runs = with_counterpart(runs.drop_duplicates([*DOCUMENT, "start"]), window)
    if not len(runs):
        return pd.DataFrame({c.split()[0]: [] for c in SPAN.split(", ")})
    texts, border = runs["bytes"].tolist(), bytes([BORDER])
    half = max(1, len(texts) // 2)
    shards = [np.frombuffer(border.join(part) + border, dtype=np.uint8) for part in (texts[:half], texts[half:])]
    places, group = merge_transforms(shards, window)
    lengths = np.array([len(text) + 1 for text in texts])
    starts = np.cumsum(lengths) - lengths
    shared = np.flatnonzero(np.bincount(group)[group] > 1)
    places, group = places[shared], group[shared]
    owner = np.searchsorted(starts, places, side="right") - 1
    offset = places - starts[owner]
    whole = offset + window < lengths[owner]
    owner, offset, group = owner[whole], offset[whole], group[whole]
    found = runs[[*DOCUMENT, "start"]].iloc[owner].assign(group=group)
    found["start"] += offset
    found = found.sort_values(["group", *DOCUMENT, "start"])
    found = found[found["group"].duplicated()].sort_values([*DOCUMENT, "start"])
    new = found[DOCUMENT].ne(found[DOCUMENT].shift()).any(axis=1) | found["start"].diff().ne(1)
    first = np.flatnonzero(new)
    return found.iloc[first].drop(columns="group").assign(windows=np.diff(np.r_[first, len(found)]))


def in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows and their texts as bytes, some CHUNK bytes at a time."""
    for batch in batches:
        first, texts, held = 0, [], 0
        for row, text in enumerate(map(utf8, batch["text"]), 1):
            texts.append(text)
            held += len(text)
            if held > CHUNK or row == len(batch):
                yield batch.iloc[first:row], texts
                first, texts, held = row, [], 0


def packed(rows: DataFrame, sign: int) -> DataFrame:
    """Spans as single numbers, so that a document's spans travel as one array.

    Spans of sign -1 take back windows that spans of sign 1 declare repeated.
    """
    span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("windows") * 2 + int(sign < 0)
    return rows.select(*DOCUMENT, span.alias("span"))


def repeated_windows(spans: np.ndarray, length: int) -> np.ndarray:
    """Where, in a text of ``length`` bytes, the windows start that packed spans leave declared repeated."""
    start, windows = spans >> 32, (spans & 0xFFFFFFFF) >> 1
    sign = 1 - 2 * (spans & 1)
    edges = np.zeros(length + 1, dtype=np.int64)
    np.add.at(edges, start, sign)
    np.add.at(edges, start + windows, -sign)
    return np.flatnonzero(np.cumsum(edges) > 0)


def repeated_spans(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    """The packed spans of every document that has any: doc_id, version and ``spans``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, data in in_parts(batches):
            yield runs_of_text(list(zip(rows["doc_id"], rows["version"], strict=True)), data, window)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, data in in_parts(batches):
            pieces = [
                (r["key"], doc_id, version, r["start"], text[r["start"] : r["start"] + r["windows"] + window - 1])
                for doc_id, version, runs, text in zip(rows["doc_id"], rows["version"], rows["runs"], data, strict=True)
                for r in runs
            ]
            yield pd.DataFrame(pieces, columns=["key", *DOCUMENT, "start", "bytes"])

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pieces in extract(batches):
            for _, doc_id, version, start, data in pieces.itertuples(index=False):
                at = np.arange(len(data) - window + 1)
                found = hashes(np.frombuffer(data, dtype=np.uint8))(at, at + window)
                yield pd.DataFrame({"digest": found.view(np.int64), "doc_id": doc_id, "version": version, "start": start + at})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            # The last gram's runs may go on in the next batch.
            done = held["key"] != held["key"].iat[-1] if len(held) else []
            if len(held) and held["bytes"].map(len).sum() > MERGE and done.any():
                yield later_windows(held[done].reset_index(drop=True), window)
                held = held[~done].reset_index(drop=True)
        if held is not None and len(held):
            yield later_windows(held, window)

    def with_runs(runs: DataFrame) -> DataFrame:
        runs = runs.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("key", "start", "windows")).alias("runs"))
        return texts.join(runs, DOCUMENT)

    # One sort by gram, digest and place serves both windows. Equal places tie: those are repeated rows.
    equal, gram = Window.partitionBy("key", "digest").orderBy(*DOCUMENT, "start"), Window.partitionBy("key")
    runs = texts.mapInPandas(cut, RUN).repartition("key").withColumn("copy", F.rank().over(equal) > 1)
    runs = runs.withColumns(
        {"differ": F.min("digest").over(gram) != F.max("digest").over(gram), "n": F.count_if(~F.col("copy")).over(gram)}
    )
    runs = stored(runs.where("copy OR differ").select("key", *DOCUMENT, "start", "windows", "copy", (F.col("n") > crowd).alias("crowded")))

    pieces = with_runs(runs.where("NOT copy AND NOT crowded"))
    pieces = pieces.mapInPandas(extract, "key bigint, doc_id bigint, version int, start int, bytes binary")
    merged = pieces.repartition("key").sortWithinPartitions("key", *DOCUMENT, "start").mapInPandas(merge, SPAN)
    crowded = runs.where("NOT copy AND crowded")
    single = with_runs(crowded).mapInPandas(digests, "digest bigint, doc_id bigint, version int, start int")
    single = single.groupBy("digest").agg(F.min(F.struct(*DOCUMENT, "start")).alias("first")).select("first.*", F.lit(1).alias("windows"))

    spans = packed(runs.where("copy"), 1).union(packed(merged, 1)).union(packed(crowded, 1)).union(packed(single, -1))
    return spans.groupBy(*DOCUMENT).agg(F.collect_set("span").alias("spans"))


def remove_repeated_spans(documents: DataFrame, window: int = 100, crowd: int = 4096) -> DataFrame:
    """What is left of every document: doc_id, n_bytes, n_removed, n_spans and kept (binary).

    Every byte goes that is part of a string of ``window`` bytes which also starts earlier: in a document
    with a smaller doc_id (null is smallest), or further up in the same one. Texts are whole and judged as
    they are; null texts are empty, and no string crosses from one document into another. Rows that share
    only a doc_id are documents of their own, in a fixed order; rows that also share the text are one
    document and have the same result. Grams shared by more than ``crowd`` runs are settled window by window.
    """
    if not GRAM <= window <= 128:
        raise ValueError(f"the window must have {GRAM} to 128 bytes")
    text = F.coalesce("text", F.lit(""))
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    # No column can be null, so both joins below read the texts from one and the same shuffle.
    texts = documents.select(doc_id.alias("doc_id"), F.hash(text).alias("version"), text.alias("text"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, data in in_parts(batches):
            rows = []
            for doc_id, text, spans in zip(part["doc_id"], data, part["spans"], strict=True):
                gone = np.zeros(len(text), dtype=bool)
                if spans is not None:
                    places = repeated_windows(np.asarray(spans, dtype=np.int64), len(text))
                    edges = np.zeros(len(text) + 1, dtype=np.int64)
                    edges[places] += 1
                    edges[places + window] -= 1
                    gone = np.cumsum(edges)[:-1] > 0
                kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
                n_spans = np.count_nonzero(np.diff(gone, prepend=False) & gone)
                rows.append((doc_id, len(text), len(text) - len(kept), n_spans, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    left = texts.join(repeated_spans(texts, window, crowd), DOCUMENT, "left").mapInPandas(remove, schema)
    return left.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
