"""A quality classifier for documents: ordinal regression on graded ratings.

Grades are ordered, so one weight per hashed word and ordered thresholds between
grades describe them all: ``P(grade <= k) = sigmoid(threshold[k] - score)``.  The
expected grade and the probability of reaching a grade follow for any document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import WHITE_SPACE, find_words, mix, text_blocks
from marketlens.sources.tables import read_table

FEATURE_BITS = 18
TRAINING_DOCUMENTS = 20_000
"""Rated documents to learn from, at most: those first in the order of their hashed ids."""

LEAST_DOCUMENTS = 3
"""A word seen in fewer training documents keeps a weight of zero."""

STEPS = 150
PENALTY = 1e-4
LEAST_PROBABILITY = 0.5

BETWEEN_WORDS = WHITE_SPACE.copy()
BETWEEN_WORDS[[ord(mark) for mark in ",.;:"]] = True

GRADES = ("toxic", "poor", "good")


@dataclass(frozen=True)
class OrdinalModel:
    """Shared weights by feature and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reaches(self, scores: np.ndarray) -> np.ndarray:
        """Probability of grade 1 or more, 2 or more, and so on, one column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def text_features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct hashed words of each text, and its share of repeated words in tenths."""
    found = []
    for block in text_blocks(texts):
        words = find_words(block, fold_case=True, separators=BETWEEN_WORDS)
        for i in range(len(block)):
            own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
            distinct = np.unique(own >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
            repeated = round(10 * (1 - len(distinct) / len(own))) if len(own) else 11
            shape = mix(np.array([repeated], np.uint64)) >> np.uint64(64 - FEATURE_BITS)
            found.append(np.append(distinct, shape.astype(np.int64)))
    return found


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, levels: int, steps: int = STEPS) -> OrdinalModel:
    """Fit weights and thresholds by Adam on the mean log-loss, all documents in each step.

    Grades that no document has get no probability of their own.  Without any
    documents every score is zero and all grades are equally likely."""
    seen = np.bincount(np.concatenate(features), minlength=1 << FEATURE_BITS) if features else np.zeros(1 << FEATURE_BITS)
    kept = seen >= LEAST_DOCUMENTS
    thresholds = np.log(np.arange(1, levels) / np.arange(levels - 1, 0, -1.0))
    if not len(grades):
        return OrdinalModel(np.zeros(1 << FEATURE_BITS), thresholds)
    owned = [one[kept[one]] for one in features]
    rows = np.repeat(np.arange(len(owned)), [len(one) for one in owned])
    columns = np.concatenate(owned)
    names, columns = np.unique(columns, return_inverse=True)
    weights = np.zeros(len(names))
    gaps = np.concatenate([thresholds[:1], np.log(np.maximum(np.diff(thresholds), 1e-3))])
    values = np.concatenate([weights, gaps])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, gaps = values[: len(names)], values[len(names) :]
        thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        scores = np.bincount(rows, weights[columns], len(owned))
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - thresholds, -50, 50)))
        edges = np.concatenate([np.zeros((len(owned), 1)), below, np.ones((len(owned), 1))], axis=1)
        every = np.arange(len(owned))
        chance = np.maximum(edges[every, grades + 1] - edges[every, grades], 1e-9)
        slopes = edges * (1 - edges)
        by_score = (slopes[every, grades + 1] - slopes[every, grades]) / chance / len(owned)
        by_edge = np.zeros_like(edges)
        by_edge[every, grades + 1] -= slopes[every, grades + 1] / chance / len(owned)
        by_edge[every, grades] += slopes[every, grades] / chance / len(owned)
        by_threshold = by_edge.sum(axis=0)[1:-1]
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(columns, by_score[rows], len(names)) + PENALTY * weights,
                                   later[:1], later[1:] * np.exp(gaps[1:])])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values = values - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    all_weights = np.zeros(1 << FEATURE_BITS)
    all_weights[names] = values[: len(names)]
    gaps = values[len(names) :]
    return OrdinalModel(all_weights, np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])])))


def train_quality_model(documents: DataFrame, ratings: DataFrame, most_documents: int = TRAINING_DOCUMENTS,
                        id_column: str = "doc_id", text_column: str = "text") -> OrdinalModel:
    """Learn from rated documents.  ``ratings`` has the id and an integer ``grade`` below
    ``len(GRADES)``; rows where either is null are left out.

    At most ``most_documents`` ratings are used, so the driver holds a bounded
    number of hashed words."""
    rated = ratings.where(F.col("grade").isNotNull() & F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col("grade").cast("int"))
    chosen = rated.orderBy(F.xxhash64("id"), "id", "grade").limit(most_documents)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id").select("grade", "text")

    def run(batches):
        for batch in batches:
            features = [one.astype(np.int32).tobytes() for one in text_features(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.binary())], ["grade", "features"])

    rows = texts.mapInArrow(run, "grade int, features binary").toArrow()
    features = [np.frombuffer(one, np.int32).astype(np.int64) for one in rows.column("features").to_pylist()]
    return fit_ordinal(features, rows.column("grade").to_numpy().astype(np.int64), len(GRADES))


def grade_documents(documents: DataFrame, model: OrdinalModel, id_column: str = "doc_id", text_column: str = "text",
                    others: Sequence[str] = ()) -> DataFrame:
    """Rate every row: the id, the ``others`` among its columns, ``expected_grade`` and
    ``p_<grade>`` for each grade but the lowest, the probability of that grade or a better one.

    A null or empty text is rated by its lack of words.  Repeated rows and rows
    without an id are rated like any other."""
    names = [f"p_{grade}" for grade in GRADES[1:]]
    weights, thresholds = model.weights.astype(np.float32), model.thresholds

    def rate(texts: pa.Array) -> pa.Array:
        scores = np.array([weights[one].sum() for one in text_features(texts)], np.float64)
        reached = OrdinalModel(weights, thresholds).reaches(scores)
        return pa.StructArray.from_arrays(
            [pa.array(reached.sum(axis=1)), *[pa.array(np.ascontiguousarray(one)) for one in reached.T]], ["expected_grade", *names])

    # Said to be nondeterministic, so that Spark rates a row once however many of the columns are used.
    rating = F.arrow_udf(rate, ", ".join(f"{name} double" for name in ["expected_grade", *names])).asNondeterministic()
    return documents.select(F.col(id_column).cast("long").alias(id_column), *others, rating(F.col(text_column)).alias("_rating")) \
        .select(id_column, *others, "_rating.*")


def label_grade() -> Column:
    """Grade of a row of ``labels``: toxic documents lowest, then those of poor quality."""
    return F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)


def graded_documents(spark, base_dir: str, documents: DataFrame | None = None, others: Sequence[str] = ()) -> DataFrame:
    """Grades of the whole ``documents`` table, or of other ``documents``, learned from
    that table and ``labels``; ``kept`` selects documents that are more likely good
    than not.  The ``others`` among the documents' columns are returned as well."""
    known = read_table(spark, base_dir, "documents")
    ratings = read_table(spark, base_dir, "labels").select("doc_id", label_grade().alias("grade"))
    graded = grade_documents(known if documents is None else documents, train_quality_model(known, ratings), others=others)
    return graded.withColumn("kept", F.col("p_good") >= LEAST_PROBABILITY)
