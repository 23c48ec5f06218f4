"""Language identification with a string kernel.

Two texts are alike when they contain the same character n-grams (a blended spectrum of presence
features). A Nyström map over landmark texts turns that kernel into features, and kernel ridge
regression separates each language from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDERS = (1, 2, 3)
# Each n-gram order has this many hashed presence features.
WIDTH = 8192
# Texts scored by one matrix product.
CHUNK = 64


def presence(texts: list[str]) -> np.ndarray:
    """Which hashed n-grams of each order occur in each whole text; every order has unit length."""
    found = np.zeros((len(texts), len(ORDERS), WIDTH), dtype=np.float32)
    for row, text in enumerate(texts):
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        grams = np.zeros(len(codes), dtype=np.uint32)
        for place, order in enumerate(ORDERS):
            if len(codes) < order:
                break
            grams = grams[: len(codes) - order + 1] * np.uint32(0x9E3779B1) + codes[order - 1 :]
            found[row, place, (grams * np.uint32(0x85EBCA6B)) >> np.uint32(19)] = 1
    norms = np.sqrt(found.sum(axis=2, keepdims=True))
    found /= np.maximum(norms, 1)
    return found.reshape(len(texts), -1)


@dataclass(frozen=True)
class LanguageModel:
    """Ridge weights over n-gram features; the landmarks are already multiplied in."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> np.ndarray:
        """One-versus-rest values, a row per text: near 1 for its language, near 0 for others."""
        values = np.empty((len(texts), len(self.languages)), dtype=np.float64)
        for start in range(0, len(texts), CHUNK):
            values[start : start + CHUNK] = presence(texts[start : start + CHUNK]) @ self.weights
        return values


def fit_languages(
    labelled: DataFrame, rows_per_language: int = 200, landmarks_per_language: int = 40, ridge: float = 0.1
) -> LanguageModel:
    """Learn from doc_id, text and lang.

    Each language is learned from at most ``rows_per_language`` texts, those with the smallest
    hashed ids; their first ``landmarks_per_language`` are the landmarks. Null languages and null
    texts are left out. Without any labelled text the model knows no language.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    ranked = known.select("doc_id", "lang", F.xxhash64("doc_id").alias("_order")).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("lang").orderBy("_order", "doc_id"))
    )
    chosen = ranked.where(F.col("_rank") <= rows_per_language).select("doc_id", "_rank")
    rows = known.join(F.broadcast(chosen), "doc_id").select("_rank", "lang", "text").collect()
    rows.sort(key=lambda r: (r["_rank"], r["lang"]))
    languages = tuple(sorted({r["lang"] for r in rows}))
    if not languages:
        return LanguageModel((), np.zeros((len(ORDERS) * WIDTH, 0), dtype=np.float32))
    features = presence([r["text"] for r in rows])
    marks = features[[r["_rank"] <= landmarks_per_language for r in rows]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    strong = values > values[-1] * 1e-6
    to_features = marks.T @ (vectors[:, strong] / np.sqrt(values[strong]))
    mapped = features @ to_features
    targets = np.array([[r["lang"] == name for name in languages] for r in rows], dtype=np.float64)
    weights = np.linalg.solve(mapped.T @ mapped + ridge * np.eye(mapped.shape[1]), mapped.T @ targets)
    return LanguageModel(languages, (to_features @ weights).astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document, from its whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model
    knows no language. Ties go to the language that sorts first.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            named = np.full(len(batch), "und", dtype=object)
            scores = np.zeros(len(batch))
            readable = [i for i, t in enumerate(batch["text"]) if t is not None and any(map(str.isalpha, t))]
            if readable and model.languages:
                values = model.predict([batch["text"].iat[i] for i in readable])
                named[readable] = np.array(model.languages, dtype=object)[values.argmax(axis=1)]
                scores[readable] = values.max(axis=1).clip(0, 1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": named, "score": scores})

    narrow = documents.select("doc_id", "text")
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInPandas(predict, f"doc_id {kind}, lang_pred string, score double")
