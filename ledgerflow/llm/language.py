"""Language of whole texts, from the labels that a byte network gives to every position."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import byte_network
from ledgerflow.llm.byte_network import PAD, ByteNetwork, windows
from ledgerflow.llm.common import pick_rows, ship_by_value

UNKNOWN = "und"
UNITS = 8
EXCERPTS = 8  # spread evenly over each text that the network learns from
EXCERPT_CHARS = 64
AT_ONCE = 2048  # windows labelled together
LETTER = re.compile(r"[^\W\d_]")


@dataclass
class LanguageModel:
    names: list[str]
    network: ByteNetwork | None


def _excerpts(text: Column) -> Column:
    """Pieces from the beginning to the end of a text; a short text as a whole."""
    room = F.length(text) - EXCERPT_CHARS
    starts = [F.floor(room * i / (EXCERPTS - 1)).cast("int") + 1 for i in range(EXCERPTS)]
    pieces = F.array(*[F.substring(text, start, F.lit(EXCERPT_CHARS)) for start in starts])
    return F.when(room <= EXCERPT_CHARS * (EXCERPTS - 1), F.array(text)).otherwise(pieces)


def fit_language(docs: DataFrame, max_rows: int = 6000, steps: int = 300) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang) with a language and a text.

    At most ``max_rows`` documents are learned from, chosen by a hash of their id, and of each
    ``EXCERPTS`` pieces from all over the text. Without any such row nothing can be told apart.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").filter(
        F.length("text") > 0).filter(F.col("lang").isNotNull())
    rows = (pick_rows(known, max_rows).select(_excerpts(F.col("text")).alias("pieces"), "lang", "doc_id")
            .orderBy("doc_id", "pieces").limit(2 * max_rows).collect())
    names = sorted({row["lang"] for row in rows})
    if not names:
        return LanguageModel([], None)
    pieces = [(piece.encode(), names.index(row["lang"])) for row in rows for piece in row["pieces"]]
    codes, owner = windows([piece for piece, _ in pieces])
    labels = np.array([label for _, label in pieces])[owner]
    network = ByteNetwork.random(len(names), UNITS)
    network.train(codes, labels, steps)
    return LanguageModel(names, network)


def _pooled(texts: list[bytes], network: ByteNetwork, labels: int) -> np.ndarray:
    """Mean label probabilities over all positions of each text."""
    sums = np.zeros((len(texts), labels))
    codes, owner = windows(texts)
    for at in range(0, len(owner), AT_ONCE):
        part = codes[:, at:at + AT_ONCE]
        found = np.einsum("tls,ts->sl", network.label(part), (part != PAD).astype(np.float32))
        np.add.at(sums, owner[at:at + AT_ONCE], found)
    return sums / np.maximum(1, np.array([len(t) for t in texts]))[:, None]


def language(text: Column, model: LanguageModel) -> Column:
    """(lang, score) of a text column: the likeliest learned language and its probability.

    A null text, one without a letter, and any text under a model that knows no language are
    ``und`` with score 0.
    """
    ship_by_value(byte_network.__name__, __name__)

    @F.pandas_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
            told = [i for i, t in enumerate(batch) if t and LETTER.search(t)] if model.network else []
            for at in range(0, len(told), 256):
                part = told[at:at + 256]
                found = _pooled([batch.iloc[i].encode() for i in part], model.network, len(model.names))
                names[part] = np.array(model.names, dtype=object)[found.argmax(axis=1)]
                scores[part] = np.minimum(1.0, found.max(axis=1))
            yield pd.DataFrame({"lang": names, "score": scores})

    return predict(text)
