"""A learned quality score from document statistics.

Each whole text is reduced to a few statistics (characters by class, word
lengths, repetition of words, phrases and lines). Histogram gradient-boosted
trees learn from labelled documents how they relate to quality; the flat model
then scores every document in batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.boosting import BoostedTrees, fit_trees

# Labelled documents that a model is fitted on at most (as an expected number).
TRAINING_DOCUMENTS = 30_000

_CLASSES = [
    range(65, 91),  # capitals
    range(97, 123),  # small letters
    range(48, 58),  # digits
    range(128, 256),  # bytes of characters outside ASCII
    b"#*$%&|<>",
    b"!?",
    b".,;:",
    b"\n",
]
_OF_CLASS = np.zeros((256, len(_CLASSES)))
for _i, _class in enumerate(_CLASSES):
    _OF_CLASS[list(_class), _i] = 1


def statistics(text: bytes | None) -> list[float]:
    """Statistics of one UTF-8 text; all are 0 for an empty or null one."""
    text = text or b""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    n = max(1, len(words))
    by_class = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _OF_CLASS
    return [
        np.log1p(len(words)),
        len(text) / n,
        by_class[0] / max(1, by_class[0] + by_class[1]),
        *(by_class[2:] / n),
        len(set(words)) / n,
        len(set(zip(words, words[1:]))) / n,
        len(set(lines)) / max(1, len(lines)),
        len(words) / max(1, len(lines)),
        sum(len(word) <= 3 for word in words) / n,
    ]


def add_statistics(documents: DataFrame, text: str = "text", output: str = "statistics") -> DataFrame:
    """Add the statistics of a text column as an array."""

    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return documents.withColumn(output, F.arrow_udf(measure, "array<double>")(F.col(text).cast("binary")))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    training_documents: int = TRAINING_DOCUMENTS,
) -> BoostedTrees:
    """Fit a model to labelled documents (label 1: good).

    Where there are more than ``training_documents`` labels, about that many
    are drawn by a hash of the key. Null labels aren't used.
    """
    labels = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label)
    share = min(1.0, training_documents / max(1, labels.count()))
    drawn = labels.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most the drawn keys and labels, so small enough to send to every worker.
    rows = add_statistics(documents.select(key, text).join(F.broadcast(drawn), key), text).select("statistics", label)
    rows = rows.toArrow()
    features = np.array(rows.column(0).to_pylist(), float).reshape(rows.num_rows, len(statistics(b"")))
    return fit_trees(features, rows.column(1).to_numpy())


def score_quality(documents: DataFrame, model: BoostedTrees, text: str = "text", output: str = "score") -> DataFrame:
    """Add the probability that a text is good; an empty or null text gets one too."""

    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(t) for t in texts.to_pylist()], float).reshape(len(texts), -1)
        return pa.array(model.predict(rows) if len(rows) else [], pa.float64())

    return documents.withColumn(output, F.arrow_udf(score, "double").asNondeterministic()(F.col(text).cast("binary")))
