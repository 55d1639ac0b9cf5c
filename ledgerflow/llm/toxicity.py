"""Toxicity scores from restored text.

Words are first restored from disguised spellings (see ``characters``). A lexicon then gives each
word the strongest evidence that the labelled documents hold for it or for its first letters, and a
small logistic model turns a document's strongest words into a score. The lexicon and the
logistic model learn from different labelled rows, so that rare words of the lexicon's own
documents don't look more telling than they are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import characters
from ledgerflow.llm.characters import Restorer
from ledgerflow.llm.common import fold, id_and_text, ship_by_value

STEMS = range(3, 8)  # lengths of the word beginnings that carry evidence
MIN_DOCS = 3  # toxic documents in which a word or stem must occur
PRIOR = np.array([-6.0, 0.6, 0.3, 0.5])  # weights of the logistic model before it sees labels
CACHE = 500_000  # words remembered per task


@dataclass
class ToxicityModel:
    letters: np.ndarray  # log-probabilities of the character model
    lexicon: dict[str, float]  # evidence of words (``=word``) and stems
    weights: np.ndarray  # of the logistic model


def _marks(word: str) -> list[str]:
    return ["=" + word] + [word[:n] for n in STEMS if n <= len(word)]


class _Reader(dict):
    """Evidence by token; a token is restored when it is first looked up."""

    def __init__(self, letters: np.ndarray, lexicon: dict[str, float]):
        super().__init__()
        self.restorer, self.lexicon = Restorer(letters), lexicon
        self.starts = {mark.removeprefix("=")[:STEMS[0]] for mark in lexicon}  # others hold no evidence

    def __missing__(self, token: str) -> float:
        if len(self) >= CACHE:
            self.clear()
        found = self[token] = max((self.lexicon.get(m, 0.0) for word in self.restorer.words(token)
                                   if word[:STEMS[0]] in self.starts for m in _marks(word)), default=0.0)
        return found

    def features(self, text: str) -> list[float]:
        """Constant, strongest evidence, second strongest, and how many words have any."""
        found = sorted(filter(None, map(self.__getitem__, set(self.restorer.tokens(text)))))
        top, second = (found[-1] if found else 0.0), (found[-2] if len(found) > 1 else 0.0)
        return [1.0, top, second, float(np.log1p(len(found)))]


def _lexicon(rows: DataFrame, letters: np.ndarray, size: int) -> dict[str, float]:
    """Log-odds of words and stems by the documents that hold them, toxic against clean."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(letters)
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = set().union(*map(restorer.words, set(restorer.tokens(text))))
                seen[int(toxic)].update({m for w in words for m in _marks(w)})
            marks = list(seen[0] | seen[1])
            yield pd.DataFrame({"mark": marks, "clean": [seen[0][m] for m in marks],
                                "toxic": [seen[1][m] for m in marks]})

    totals = {bool(r["toxic"]): r["count"] for r in rows.groupBy("toxic").count().collect()}
    balance = float(np.log((totals.get(False, 0) + 1) / (totals.get(True, 0) + 1)))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) + balance
    counts = rows.mapInPandas(run, "mark string, clean long, toxic long").groupBy("mark").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    top = (counts.filter(F.col("toxic") >= MIN_DOCS).select("mark", "toxic", odds.alias("odds"))
           .filter("odds > 1").orderBy(F.desc(F.col("odds") * F.col("toxic")), "mark").limit(size))
    return {r["mark"]: r["odds"] for r in top.collect()}


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton steps on the logistic loss, drawn towards ``PRIOR`` where labels are few."""
    weights = PRIOR.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + (weights - PRIOR)
        weights = weights - np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(x.shape[1]), slope)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000,
                 lexicon_size: int = 20_000) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) of documents (doc_id, text).

    The character model counts every document. The classifier learns from at most ``max_rows``
    labelled rows, picked by a hash of their id; rows with a null label are left out. A fifth of
    them calibrates the score. Without labels all scores stay low.
    """
    ship_by_value(characters.__name__, __name__)
    texts = id_and_text(docs)
    letters = characters.log_probabilities(characters.count_characters(texts))
    picked = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("boolean"))
              .dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = texts.join(picked, "doc_id").select("doc_id", "text", "toxic").checkpoint()
    tuning = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    lexicon = _lexicon(rows.filter(~tuning).select("text", "toxic"), letters, lexicon_size)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = _Reader(letters, lexicon)
        for batch in batches:
            yield pd.DataFrame({"x": [reader.features(t) for t in batch["text"]],
                                "toxic": batch["toxic"]})

    sample = rows.filter(tuning).select("text", "toxic").mapInPandas(
        run, "x array<double>, toxic boolean").collect()
    x = np.array([r["x"] for r in sample]).reshape(-1, len(PRIOR))
    y = np.array([r["toxic"] for r in sample], dtype=float)
    return ToxicityModel(letters, lexicon, _fit_logistic(x, y))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column; a null text scores like an empty one."""
    ship_by_value(characters.__name__, __name__)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = _Reader(model.letters, model.lexicon)
        for batch in batches:
            x = np.array([reader.features(t) for t in batch]).reshape(-1, len(PRIOR))
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30))))

    return score(F.coalesce(text, F.lit("")))


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels of the rows that may be learned from; fold 0 of 5 is held out."""
    return labels.filter(fold("doc_id", 5) != 0)
