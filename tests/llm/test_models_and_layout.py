"""Search, mixing, sharding, packing and the three classifiers, on small tables."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civitas.llm import packing
from civitas.llm.language import fit_languages, identify_languages
from civitas.llm.mixing import draw_documents, mix_documents, share_out, text_version
from civitas.llm.nearest import nearest_neighbours
from civitas.llm.packing import WordEncoder, pack_documents, size_classes
from civitas.llm.quality_rules import fit_rules, score_quality
from civitas.llm.sharding import number_within_shards, rendezvous_shard
from civitas.llm.target_likelihood import character_grams, judge_documents, likelihood_ratios


@pytest.fixture(scope="module")
def odd_documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/documents.parquet")


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    random = np.random.default_rng(1)
    points = random.normal(size=(1500, 12)) * random.uniform(0.5, 2, size=(1500, 1))
    points[700:900] = points[3]  # a large group of copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=10, leaf_rows=60, calibration_queries=30).toPandas()
    hits = 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        order = np.lexsort((np.arange(1500), -scores.round(9)))[:10]
        hits += len(set(order) & set(own["vec_id"]))
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own["score"], scores[own["vec_id"]])
    assert found["query_id"].max() < 2000 and hits >= 0.9 * len(found) and len(found) == 300


def test_share_out_reshares_what_small_sources_cannot_take():
    assert share_out(100, [1, 50, 49], [1, 1, 1], 3) == pytest.approx([3, 48.5, 48.5])


@pytest.mark.parametrize("most_broadcast", [2_000_000, 100])
def test_every_trusted_document_counts(spark, most_broadcast):
    # Made-up numbers as texts. All are trusted, so no n-gram is more common in trusted ones than in the corpus.
    documents = spark.range(60_000).select(F.col("id").alias("doc_id"), F.sha1(F.col("id").cast("string")).alias("text"))
    ratios = spark.range(1).select(likelihood_ratios(documents, documents, most_broadcast)).first()[0]
    assert set(ratios) == {0.0}


def test_mix_hits_its_targets_and_repeats(odd_documents, spark):
    sized = odd_documents.withColumn("size", F.size(F.split("text", " ")))
    mix = mix_documents(sized)
    rows = mix.join(odd_documents.select("doc_id", "source"), "doc_id").toPandas()
    by_source = rows.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert (by_source["target"] - by_source["taken"]).abs().max() <= 0.5 and (rows["taken"] <= 3 * rows["size"]).all()
    assert sorted(mix.drop("draws").collect()) == sorted(mix_documents(sized).drop("draws").collect())
    drawn = draw_documents(odd_documents, mix)
    assert drawn.columns == odd_documents.columns and drawn.count() == mix.agg(F.sum(F.size("draws"))).first()[0]
    assert mix_documents(sized.limit(0)).count() == 0


def test_a_new_shard_only_wins_keys(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "doc_id")
    rows = keys.select("doc_id", rendezvous_shard(F.col("doc_id"), [1, 1, 2]).alias("old"), rendezvous_shard(F.col("doc_id"), [1, 1, 2, 1]).alias("new"))
    assert rows.where("old <> new AND new <> 3").count() == 0
    assert rows.where("old = 2").count() == pytest.approx(10_000, rel=0.05)
    slots = number_within_shards(rows.select("doc_id", "old"), "old", "doc_id").toPandas()
    assert all(sorted(part) == list(range(len(part))) for _, part in slots.groupby("old")["slot"])


def test_null_and_repeated_ids_keep_their_own_draws(spark):
    # Made-up rows: no id, an id used twice, and one row delivered twice.
    rows = [(None, "a a a", "x"), (None, "b b b", "x"), (1, "c c c", "y"), (1, "d d d", "y"), (2, "e e e", "y"), (2, "e e e", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = documents.select("doc_id", "source", F.lit(3).alias("size"), text_version(F.col("text")).alias("version"))
    mix = mix_documents(sized, weights=[1], max_repeats=1, cut_last=False)
    assert sorted(r["text"] for r in draw_documents(documents, mix).collect()) == sorted(text for _, text, _ in rows)


def test_packing_places_each_token_once(odd_documents, spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    special = spark.createDataFrame([(10**6, "x<|endoftext|> \x1c   it's"), (10**6 + 1, None)], "doc_id long, text string")
    documents = odd_documents.select("doc_id", "text").limit(300).union(special)
    tokenizer = Tokenizer.from_file(file)
    ids = {r["doc_id"]: np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4") for r in documents.collect()}
    pieces = pack_documents(documents, file).toPandas().sort_values(["sequence_id", "offset"])
    for piece in pieces.itertuples():
        assert zlib.crc32(ids[piece.doc_id][piece.start : piece.start + piece.length].tobytes()) == piece.ids_crc32
    sequences = pieces.groupby("sequence_id")["length"]
    assert pieces["length"].sum() == sum(map(len, ids.values())) and sequences.sum().max() <= 2048
    assert (sequences.cumsum() - pieces["length"] == pieces["offset"]).all()
    assert pieces["length"].sum() > 0.97 * 2048 * len(sequences)


def test_new_words_are_tokenised_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(packing, "NEW_WORDS", 3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    tokenizer, encoded = encoder.tokenizer, []

    class Watched:
        def encode(self, text, **options):
            encoded.append(text)
            return tokenizer.encode(text, **options)

    encoder.tokenizer = Watched()
    texts = ["one unbelievable thing and another unbelievable one", "", "a thing, lastly"]
    ids = [found.tolist() for found in encoder.encode(texts)]
    assert ids == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert len(encoded) == 3 and max(len(text.split()) for text in encoded) == 3


def test_packing_short_documents_leaves_little_padding(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.range(20 * 227).select(F.col("id").alias("doc_id"), F.lit("the " * 8).alias("text"))
    pieces = pack_documents(documents, file).toPandas()
    assert (pieces["length"] == 9).all() and pieces.groupby("sequence_id")["length"].sum().max() <= 2048
    assert pieces["length"].sum() > 0.95 * 2048 * pieces["sequence_id"].nunique()
    assert pack_documents(documents.limit(0), file).count() == 0


def test_rounded_lengths_cover_all_and_keep_frequent_ones():
    sizes = size_classes({1: 5, 9: 3000, 10: 2, 11: 40, 2048: 7}, 3)
    assert sizes.tolist() == [9, 11, 2048]


def test_languages_of_held_out_documents(odd_documents):
    model = fit_languages(odd_documents.where("doc_id % 3 > 0"))
    rows = identify_languages(odd_documents, model).join(odd_documents.select("doc_id", "lang", "text"), "doc_id").toPandas()
    known = rows[rows["lang"].notna() & rows["text"].notna() & (rows["doc_id"] % 3 == 0)]
    assert (known["lang_pred"] == known["lang"]).mean() > 0.97 and (rows[rows["text"].isna()]["lang_pred"] == "und").all()


def test_quality_of_held_out_documents(spark, odd_documents, data_dir):
    labels = spark.read.parquet(f"{data_dir}/odd/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    labelled = odd_documents.select("doc_id", "text").join(labels.dropDuplicates(["doc_id"]), "doc_id")
    model = fit_rules(labelled.where("doc_id % 3 > 0"), trees=4)
    held_out = score_quality(labelled.where("doc_id % 3 = 0"), model).where("label IS NOT NULL").toPandas()
    assert ((held_out["score"] >= 0.5) == (held_out["label"] == 1)).mean() > 0.95
    assert fit_rules(labelled.limit(0)).rules == ()


def test_likelihood_rules_on_made_up_texts(spark):
    good = [f"the quick fox {i} jumps over lazy dogs number {i * 7} near river {i * 3}, " * 1 + " ".join(f"word{i}{j}" for j in range(50)) for i in range(40)]
    junk = [" ".join(f"zz{i}{j}###" for j in range(60)) for i in range(10)]
    texts = [*good, *junk, None, "a b c a b c", "x\nx\n \n"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = judge_documents(documents, likelihood_ratios(documents.where("doc_id < 20"), documents)).toPandas().set_index("doc_id")
    assert rows["kept"][:40].all() and not rows["kept"][40:].any() and not rows["base_failed"][40:50].any()
    assert rows.loc[51, "n_repeat_words"] == 6 and rows.loc[52, "n_dup_lines"] == 1 and rows.loc[50, "n_words"] == 0


def test_character_grams_cover_the_whole_text(spark):
    texts = [None, "", "ab", "abc", "a\nb \U0001f600é\U0001f601z", "  twelve char"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: sorted(r["grams"] or []) for r in rows.select("doc_id", character_grams(F.col("text")).alias("grams")).collect()}
    assert found == {i: sorted((t or "")[at : at + 3] for at in range(len(t or "") - 2)) for i, t in enumerate(texts)}


def test_likelihood_sees_more_than_the_ends_of_words(spark):
    # Made-up texts: the junk has the same word endings as the good ones, and its marks stand before or inside words.
    good = [" ".join(f"word{i}{j}" for j in range(60)) for i in range(40)]
    junk = [" ".join(f"###word{i}{j}" if i % 2 else f"wo$$$rd{i}{j}" for j in range(60)) for i in range(10)]
    documents = spark.createDataFrame(list(enumerate([*good, *junk])), "doc_id long, text string")
    rows = judge_documents(documents, likelihood_ratios(documents.where("doc_id < 20"), documents)).toPandas().set_index("doc_id")
    assert rows["kept"][:40].all() and not rows["kept"][40:].any() and not rows["base_failed"].any()


def test_likelihood_of_labelled_documents_that_are_not_trusted(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").select("doc_id", "quality")
    trusted = documents.join(labels.where("quality = 1 AND doc_id % 3 > 0"), "doc_id", "left_semi")
    judged = judge_documents(documents, likelihood_ratios(trusted, documents)).join(labels, "doc_id")
    rows = judged.where("NOT (quality = 1 AND doc_id % 3 > 0)").toPandas()
    good = rows[(rows["quality"] == 1) & ~rows["base_failed"]]
    bad = rows[rows["quality"] == 0]
    assert good["kept"].mean() > 0.98 and bad["kept"].mean() < 0.05, (good["kept"].mean(), bad["kept"].mean(), len(good), len(bad))
