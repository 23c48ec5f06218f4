"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Trees grown on labelled documents supply conjunctive rules, a lasso logistic regression keeps the
few that matter, and the result is one Spark column expression that scores any number of documents.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.llm.shared import checkpointed, let, word_count

# A condition is (statistic, is_upper, threshold): statistic <= threshold, or > threshold if is_upper.
Condition = tuple[str, bool, float]

STATISTICS = [
    "words", "word_length", "upper_share", "symbol_share", "exclaim_share", "digit_share",
    "stop_share", "distinct_words", "distinct_lines",
]


def text_statistics(text: Column) -> Column:
    """A struct of the statistics of a whole text; a null text counts as empty.

    One expression that reads the text once for each count, also where Spark moves it into a filter.
    """
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    distinct = lambda pattern: let(F.split(text, pattern), lambda parts: F.size(F.array_distinct(parts)) / F.size(parts))
    counts = F.struct(
        word_count(text).alias("words"),
        F.length(text).alias("word_length"),
        count(r"\p{Lu}").alias("upper_share"),
        count(r"[#*$%&|<>{}\[\]\\^~=+@_]").alias("symbol_share"),
        count("[!?]").alias("exclaim_share"),
        count("[0-9]").alias("digit_share"),
        count("[.,;:]").alias("stop_share"),
        distinct(r"[\x20\x09-\x0D]+").alias("distinct_words"),
        distinct("\n").alias("distinct_lines"),
    )
    whole = {"words", "distinct_words", "distinct_lines"}
    per_word = lambda row, name: row[name] if name in whole else row[name] / F.greatest(row["words"], F.lit(1))
    return let(counts, lambda row: F.struct(*(per_word(row, name).alias(name) for name in STATISTICS)))


def tree_paths(description: str) -> list[tuple[Condition, ...]]:
    """The conjunction that leads to each node below the root, from a tree's printed form."""
    paths: list[tuple[Condition, ...]] = []
    above: list[Condition] = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1]) - 2
            del above[depth:]
            above.append((STATISTICS[int(found[2])], found[3] == ">", float(found[4])))
            paths.append(tuple(above))
    return paths


def rule_column(rule: tuple[Condition, ...], statistics: Column) -> Column:
    """1.0 where a struct of statistics meets every condition of the rule, else 0.0."""
    holds = F.lit(True)
    for statistic, is_upper, threshold in rule:
        column = statistics[statistic]
        holds = holds & (column > threshold if is_upper else column <= threshold)
    return holds.cast("double")


@dataclass(frozen=True)
class RuleModel:
    """A logistic score over weighted rules."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, text: Column) -> Column:
        """Probability of label 1, from the whole text."""

        def logistic(statistics: Column) -> Column:
            total = F.lit(self.intercept)
            for rule, weight in self.rules:
                total = total + rule_column(rule, statistics) * weight
            return 1 / (1 + F.exp(-total))

        return let(text_statistics(text), logistic)


def fit_rules(
    labelled: DataFrame, max_rows: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 7
) -> RuleModel:
    """Learn rules from doc_id, text and a 0/1 ``label``.

    At most ``max_rows`` labelled rows, those with the smallest hashed ids, are learned from.
    Rows with a null label are left out. Without labels every document scores 0.5; where all labels
    agree, it scores that label's smoothed share.
    """
    known = labelled.where(F.col("label").isNotNull())
    chosen = known.select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = known.drop("label").join(F.broadcast(chosen), "doc_id")
    sample = sample.select(F.col("label").cast("double").alias("label"), text_statistics(F.col("text")).alias("statistics"))
    sample = checkpointed(sample.repartition(8))
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        ones, rows = counts.get(1.0, 0), sum(counts.values())
        return RuleModel(math.log((ones + 1) / (rows - ones + 1)), ())
    features = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(sample.select("label", "statistics.*"))
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=seed
    ).fit(features)
    rules = list(dict.fromkeys(path for tree in forest.trees for path in tree_paths(tree.toDebugString)))
    if not rules:
        return RuleModel(math.log((counts[1.0] + 1) / (counts[0.0] + 1)), ())
    names = [f"rule_{i}" for i in range(len(rules))]
    fired = sample.select("label", *(rule_column(rule, F.col("statistics")).alias(name) for name, rule in zip(names, rules, strict=True)))
    fired = VectorAssembler(inputCols=names, outputCol="features").transform(fired).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(fired.cache())
    fired.unpersist()
    weights = lasso.coefficients.toArray()
    kept = tuple((rule, float(w)) for rule, w in zip(rules, weights, strict=True) if w)
    return RuleModel(float(lasso.intercept), kept)


def score_quality(documents: DataFrame, model: RuleModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every document, from its whole text.

    Null and empty texts are scored like any other. A column named score is replaced.
    """
    return documents.withColumn("score", model.score(F.col("text")))
