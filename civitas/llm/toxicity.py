"""Toxicity: abusive terms, also misspelled ones, weighed by the words around them.

The terms are learned from labelled documents. A lexicon trie run through a Levenshtein automaton then
decides for each distinct word whether it is one of them or a misspelling, and each find is scored within its
context: terms that stand together weigh more, terms inside quotation marks less, as far as the labels bear that out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.llm.shared import labelled_sample, stored

WORD = re.compile(r"[^\W\d_]+")
SPACE = re.compile(r"\s")
PIECE = 1 << 20
# Terms are at least this long. Only whole words of five letters and more may be misspelled, by one edit.
SHORTEST, SHORTEST_MISSPELLED = 4, 5
LONGEST = 12
# Finds up to this many characters apart share a context.
CONTEXT = 120
OPENING, CLOSING = "\"“„«‚‘", "\"”“»‘’"
# Words already judged that a task remembers.
REMEMBERED = 1_000_000
END = "$"


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms with their weights. A term ending in ``$`` is a whole word, any other the start of words.

    ``innocent`` has words that resemble a term but occur in harmless documents.
    """

    terms: dict[str, float]
    innocent: frozenset[str] = frozenset()
    trie: dict = field(init=False, compare=False, repr=False)

    def __post_init__(self) -> None:
        trie: dict = {}
        for term, weight in self.terms.items():
            node = trie
            for letter in term:
                node = node.setdefault(letter, {})
            node["weight"] = weight
            if len(term) > SHORTEST_MISSPELLED and term.endswith(END):
                self._allow_edit(trie, term)
        object.__setattr__(self, "trie", trie)

    @staticmethod
    def _allow_edit(trie: dict, term: str) -> None:
        """Mark the branches in which a misspelling can end, so that the automaton skips all others."""
        node = trie
        for letter in term:
            node["fuzzy"] = True
            node = node[letter]
        node["fuzzy"] = True

    def find(self, word: str) -> tuple[float, bool]:
        """Weight of the term that ``word`` is, and whether it is misspelled; 0 for other words."""
        node = self.trie
        best = 0.0
        for letter in word + END:
            node = node.get(letter)
            if node is None:
                break
            best = max(best, node.get("weight", 0.0))
        if best or len(word) < SHORTEST_MISSPELLED - 1 or word in self.innocent:
            return best, False
        return self._misspelled(word + END), True

    def _misspelled(self, word: str) -> float:
        """Best weight of the whole-word terms within one edit.

        The automaton's states are (place in the trie, edit used); all reachable ones are followed letter by letter.
        """
        exact, edited = self.trie, []
        best = 0.0
        for letter in [*word, None]:
            after = []
            for node in edited:
                if letter is None:
                    best = max(best, node.get("weight", 0.0))
                elif letter in node and node[letter].get("fuzzy"):
                    after.append(node[letter])
            if exact is not None and letter != END:
                for known, child in exact.items():
                    if len(known) == 1 and known != END and child.get("fuzzy"):
                        if letter is not None:
                            after.append(child)  # replaced
                        if letter in child and child[letter].get("fuzzy"):
                            after.append(child[letter])  # left out of the word
                after.append(exact)  # added to the word
            elif exact is not None:
                # The word ends; the term may have one more letter.
                after += [child[END] for known, child in exact.items() if len(known) == 1 and known != END and END in child]
            exact = exact.get(letter) if exact is not None and letter is not None else None
            if exact is not None and not exact.get("fuzzy"):
                exact = None
            edited = after
            if exact is None and not edited:
                break
        return best


FEATURES = ["strongest_context", "all_finds", "misspelled", "quoted"]


class Reader:
    """Finds terms in texts and sums up each text's finds. Distinct words are judged once per task."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.seen: set[str] = set()
        self.terms: dict[str, tuple[float, bool]] = {}

    def learn(self, words: set[str]) -> None:
        new = words - self.seen
        if len(self.seen) + len(new) > REMEMBERED:
            self.seen, self.terms, new = set(), {}, words
        for word in new:
            weight, misspelled = self.lexicon.find(word)
            if weight:
                self.terms[word] = weight, misspelled
        self.seen |= new

    def finds(self, text: str) -> Iterator[tuple[int, int, float, bool]]:
        """Start, end, weight and whether misspelled, of every term in a text."""
        start = 0
        while start < len(text):
            cut = SPACE.search(text, start + PIECE)
            end = cut.start() if cut else len(text)
            part = text[start:end].lower()
            words = set(WORD.findall(part))
            self.learn(words)
            if not self.terms.keys().isdisjoint(words):
                for found in WORD.finditer(part):
                    if found[0] in self.terms:
                        yield start + found.start(), start + found.end(), *self.terms[found[0]]
            start = end

    def features(self, text: str | None) -> list[float]:
        """The numbers in FEATURES, all 0 for a text without terms."""
        strongest = total = misspelled = quoted = 0.0
        window: list[tuple[int, float]] = []
        for start, end, weight, inexact in self.finds(text or ""):
            if is_quoted(text, start, end):
                quoted += weight
                continue
            window = [(s, w) for s, w in window if start - s <= CONTEXT] + [(start, weight)]
            strongest = max(strongest, sum(w for _, w in window))
            total += weight
            misspelled += inexact
        return [np.log1p(strongest), np.log1p(total), np.log1p(misspelled), np.log1p(quoted)]


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether a quotation opens before and closes behind a find, both within its context and its line."""
    before = text[max(0, start - CONTEXT) : start].rpartition("\n")[2]
    behind = text[end : end + CONTEXT].partition("\n")[0]
    opened = max(before.rfind(mark) for mark in OPENING)
    if opened < 0 or not any(mark in behind for mark in CLOSING):
        return False
    # A straight mark both opens and closes: it opens only if the marks before are odd in number.
    return before[opened] != '"' or before.count('"') % 2 == 1


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    intercept: float
    weights: tuple[float, ...]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + features @ np.array(self.weights))))


def words_of(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), F.lit(1)))


def fit_lexicon(labelled: DataFrame, most_terms: int = 2_000, evidence: float = 25.0) -> Lexicon:
    """Words and beginnings of words that mark documents with label 1.

    Each is judged by the log-likelihood ratio of how often it occurs under either label, at least
    ``evidence``. Of a word and its beginnings only the best judged stays: the longest, if
    they occur equally often. So a word that comes with many endings is found by its stem.
    """
    found = labelled.select("label", F.explode(words_of(F.col("text"))).alias("word")).where(F.length("word") >= SHORTEST)
    words = stored(
        found.groupBy("word").agg(F.sum("label").cast("double").alias("bad"), F.sum(1 - F.col("label")).cast("double").alias("good"))
    )
    all_bad, all_good = words.agg(F.sum("bad"), F.sum("good")).first()
    if not all_bad or not all_good:
        return Lexicon({})
    marked = F.concat(F.substring("word", 1, LONGEST), F.when(F.length("word") <= LONGEST, END).otherwise(""))
    lengths = F.sequence(F.lit(SHORTEST), F.length("marked"))
    starts = words.withColumn("marked", marked).select("bad", "good", F.explode(F.transform(lengths, lambda n: F.left("marked", n))).alias("term"))
    counts = starts.groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    share = all_bad / (all_bad + all_good)
    both = F.col("bad") + F.col("good")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    ratio = 2 * (part(F.col("bad"), both * share) + part(F.col("good"), both * (1 - share)))
    judged = counts.withColumn("ratio", ratio).where((F.col("bad") > 2 * both * share) & (F.col("ratio") >= evidence) & (F.col("bad") > F.col("good")))
    best = judged.orderBy(F.desc("ratio"), F.length("term").desc(), "term").limit(most_terms).collect()
    terms: dict[str, float] = {}
    for row in best:
        if not any(row["term"].startswith(term) or term.startswith(row["term"]) for term in terms):
            terms[row["term"]] = float(np.log((row["bad"] + 0.5) / (row["good"] + 0.5) * all_good / all_bad))
    similar = Lexicon(terms)

    def resembling(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[similar.find(word)[1] and similar.find(word)[0] > 0 for word in batch["word"]]]

    innocent = words.where("good > 0").select("word").mapInPandas(resembling, "word string")
    return Lexicon(terms, frozenset(row[0] for row in innocent.collect()))


def fit_toxicity(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, label 0 or 1) of documents (doc_id, text).

    At most ``most_rows`` labels are used, those with the smallest hashed ids: they are chosen before any text is read.
    Three quarters teach the terms, the rest how to weigh finds in context. Rows with a null label or doc_id
    are left out. Without both labels among them, every document scores the smoothed share of label 1.
    """
    sample = stored(labelled_sample(documents, labels, most_rows))
    weighs = F.pmod(F.xxhash64("doc_id", F.lit("context")), F.lit(4)) == 0
    lexicon = fit_lexicon(sample.where(~weighs))
    numbers = with_features(sample.where(weighs).select("label", "text"), lexicon, "label int").toPandas()
    labels_of, features = numbers["label"].to_numpy(float), numbers[FEATURES].to_numpy(float)
    if len(set(labels_of)) < 2:
        ones, rows = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
        return ToxicityModel(lexicon, float(np.log((ones + 1) / (rows - ones + 1))), (0.0,) * len(FEATURES))
    intercept, *weights = fit_logistic(features, labels_of)
    return ToxicityModel(lexicon, intercept, tuple(weights))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1, steps: int = 50) -> list[float]:
    """Intercept and weights of a ridge logistic regression, by Newton's method."""
    rows = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([1e-6] + [ridge] * features.shape[1])
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        likely = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - likely) - penalty @ weights
        curve = (rows * (likely * (1 - likely))[:, None]).T @ rows + penalty
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return [float(w) for w in weights]


def with_features(rows: DataFrame, lexicon: Lexicon, kept: str) -> DataFrame:
    """The columns in ``kept`` (name and type) with the features of each row's text."""
    names = [column.split()[0] for column in kept.split(", ")]

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(lexicon)
        for batch in batches:
            found = np.array([reader.features(text) for text in batch["text"]]).reshape(-1, len(FEATURES))
            yield pd.concat([batch[names].reset_index(drop=True), pd.DataFrame(found, columns=FEATURES)], axis=1)

    return rows.mapInPandas(each, f"{kept}, " + ", ".join(f"{name} double" for name in FEATURES))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every document, from its whole text.

    Null and empty texts score like any text without abusive terms. Rows with repeated or null ids are kept.
    """
    found = with_features(documents.select("doc_id", "text"), model.lexicon, "doc_id long")
    total = F.lit(model.intercept)
    for name, weight in zip(FEATURES, model.weights, strict=True):
        total = total + F.col(name) * weight
    return found.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
