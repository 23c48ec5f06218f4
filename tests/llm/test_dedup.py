"""Duplicate lines, documents and passages against brute force, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitas.llm import line_dedup
from civitas.llm.line_dedup import by_word, drop_similar_lines, line_sets, may_match, similar_lines, word_rarity
from civitas.llm.near_duplicates import drop_near_duplicates, near_duplicates
from civitas.llm.repeated_spans import merge_transforms, remove_repeated_spans

SCHEMA = "doc_id long, text string, lang string, _lines string"


def varied_copies(count: int, words: int, edits: int) -> list[str]:
    """Made-up texts: copies of one text in which a few words are replaced."""
    draw = random.Random(5)
    texts = []
    for _ in range(count):
        text = [f"w{i}" for i in range(words)]
        for _ in range(draw.randint(0, edits)):
            text[draw.randrange(words)] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(text[: words // 2]) + "\n" + " ".join(text[words // 2 :]))
    return texts


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    odd = [None, "", " \n\t", "one", "one", "ein\nein", "é ö ü", "ab" * 400, "long " * 3000]
    return odd + varied_copies(260, 120, 6) + [f"quite another text {i} " * 5 for i in range(5)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, text, None, "kept") for i, text in enumerate(texts)], SCHEMA)


def similar(a: set, b: set) -> bool:
    return bool(a and b) and len(a & b) >= 0.8 * len(a | b) - 1e-9


def test_similar_lines_match_brute_force(documents, texts):
    seen, expected = [], set()
    for doc_id, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            words = set(line.split())
            if any(similar(words, other) for other in seen):
                expected.add((doc_id, number))
            seen.append(words)
    assert {tuple(row) for row in similar_lines(documents).collect()} == expected
    left = {row["doc_id"]: row for row in drop_similar_lines(documents).collect()}
    assert left[5]["text"] == "ein" and left[5]["_lines"] == "kept"
    assert left[0]["text"] is None and left[1]["text"] == "" and 4 not in left


def test_long_lines_that_only_share_common_words_are_no_candidates(spark):
    # Made-up lines: all draw their words from the same few hundred, and only the last resembles another.
    draw = random.Random(3)
    lines = [" ".join(f"w{i}" for i in draw.sample(range(600), 150)) for _ in range(120)]
    lines.append(lines[7].replace(" w", " x", 3))
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    sets = line_sets(documents, word_rarity(documents), 0.8)
    rows = by_word(sets)
    met = rows.alias("x").join(rows.alias("y"), (F.col("x.word") == F.col("y.word")) & may_match("x", "y", 0.8))
    pairs = {tuple(row) for row in met.select("x.doc_id", "y.doc_id").collect()}
    assert (120, 7) in pairs and len(pairs) < 10


def test_few_pairs_of_near_copies_are_compared_word_by_word(spark, monkeypatch):
    # Made-up lines: copies of one line that lack different words, so that most resemble each other.
    draw = random.Random(8)
    lines = [" ".join(f"w{i}" for i in sorted(draw.sample(range(60), draw.randint(52, 57)))) for _ in range(200)]
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    compared, verify = [], line_dedup.verify_lines
    monkeypatch.setattr(line_dedup, "verify_lines", lambda pairs, *rest: compared.append(pairs.count()) or verify(pairs, *rest))
    words = [set(line.split()) for line in lines]
    expected = {i for i in range(200) if any(similar(words[i], other) for other in words[:i])}
    assert {row["doc_id"] for row in similar_lines(documents).collect()} == expected
    assert sum(compared) < 5 * len(lines)


def test_near_duplicate_classes_match_brute_force(documents, texts):
    words = [(text or "").split() for text in texts]
    shingles = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if root[i] != root[j] and similar(shingles[i], shingles[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert {row["doc_id"]: row["class_id"] for row in near_duplicates(documents).collect()} == dict(enumerate(root))
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns and {r["doc_id"] for r in kept.collect()} == set(root)


def test_near_duplicates_that_repeat_a_passage(spark):
    # Made-up pairs: the second text says half of the first one a hundred times, which adds only four shingles.
    texts = []
    for pair in range(12):
        words = [f"p{pair}w{i}" for i in range(60)]
        texts += [" ".join(words), " ".join(words[:30] * 100 + words[30:])]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates(documents).collect()} == {i: i - i % 2 for i in range(24)}


def what_remains(texts: list[str | None], window: int = 100) -> list[tuple]:
    """Brute force: bytes, removed bytes, removed runs and what is left of each text, in order."""
    seen, left = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                gone[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept = bytes(byte for byte, flag in zip(data, gone, strict=True) if not flag)
        left.append((len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), kept))
    return left


@pytest.mark.parametrize("crowd", [4096, 20])
def test_removed_spans_match_brute_force(documents, texts, crowd):
    got = {row["doc_id"]: tuple(row)[1:] for row in remove_repeated_spans(documents, crowd=crowd).collect()}
    assert got == dict(enumerate(what_remains(texts)))


@pytest.mark.parametrize("window", [41, 100])
def test_merged_transforms_group_equal_windows(window):
    shards = [("\n".join(varied_copies(3, 40, 2)[i:]) + "\n").encode() for i in (0, 1)]
    places, group = merge_transforms([np.frombuffer(shard, dtype=np.uint8) for shard in shards], window)
    # Texts are circular here, and those of the second shard follow the first's.
    following = [(shard * 2)[i : i + window] for shard in shards for i in range(len(shard))]
    ordered = [following[place] for place in places]
    assert sorted(places) == list(range(len(following))) and ordered == sorted(following)
    assert [a == b for a, b in zip(ordered, ordered[1:])] == (np.diff(group) == 0).tolist()


@pytest.mark.parametrize("crowd", [4096, 20])
def test_a_footer_in_a_third_of_all_documents(spark, crowd):
    # Made-up texts; a footer of 60 bytes alone is too short to go, one of 130 bytes is removed.
    draw = random.Random(9)
    some = lambda: " ".join(f"{draw.randrange(10**8)}" for _ in range(12))
    short, long = "the same sixty bytes stand at the end of very many documents", "all rights are reserved by those who wrote this. " * 3
    texts = [some() + (short, long, "")[i % 3] + some() for i in range(300)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row["doc_id"]: tuple(row)[1:] for row in remove_repeated_spans(documents, crowd=crowd).collect()}
    assert got == dict(enumerate(what_remains(texts)))


def test_spans_of_rows_without_an_id_or_with_a_repeated_one(spark):
    # Made-up texts: the null id comes first, equal rows are one document.
    passage, other = "".join(f"{i} passage " for i in range(20)), "".join(f"{i} other " for i in range(30))
    rows = [(3, passage), (None, passage + "x"), (1, other), (1, other), (2, None), (5, "y" + other), (5, "short")]
    got = remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = sorted((row["doc_id"] or 0, row["kept"].decode()) for row in got)
    assert left == [(0, passage + "x"), (1, other), (1, other), (2, ""), (3, ""), (5, "short"), (5, "y")]


def test_empty_tables_give_empty_results(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert similar_lines(nothing).count() == near_duplicates(nothing).count() == remove_repeated_spans(nothing).count() == 0
