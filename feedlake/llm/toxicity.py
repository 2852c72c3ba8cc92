"""Toxicity scores from a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Each text becomes the set of its hashed character n-grams. A feature's value is the log
ratio of its frequency in toxic and in other training texts, so a logistic regression
starts from what naive Bayes knows and corrects it for n-grams that occur together.
Training reads a bounded sample of labelled rows; every text is scored in the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.steps import saved
from feedlake.llm.words import mix, slices

GRAM_LENGTHS = (4, 6)
FEATURE_BITS = 20
# Labelled rows of each class that training may read.
TRAINING_ROWS = 6000
# Tasks that count the n-grams of the training texts.
TRAINING_PARTS = 16
# Least chi-squared statistic of a feature's split between the classes.
CHI_SQUARED = 20


def gram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct hashed n-grams of each lower-cased text, with one space around it; a null is an empty text."""
    seen = np.zeros(1 << FEATURE_BITS, np.int32)
    for text in texts:
        chars = np.frombuffer(f" {(text.as_py() or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
        chars = np.where(chars < 33, 32, chars).astype(np.uint64)
        found = []
        for length in GRAM_LENGTHS:
            size = len(chars) - length + 1
            if size > 0:
                value = np.full(size, length, np.uint64)
                for step in range(length):
                    value = value * np.uint64(0x100000001B3) + chars[step: step + size]
                found.append((mix(value) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))
        grams = np.concatenate(found) if found else np.zeros(0, np.int32)
        order = np.arange(len(grams), dtype=np.int32)
        seen[grams] = order
        yield grams[seen[grams] == order]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each label that hold an n-gram, summed over a task's rows."""
    totals = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    for batch in batches:
        for part in slices(batch):
            for label, grams in zip(part.column("label").to_pylist(), gram_sets(part.column("text"))):
                totals[label][grams] += 1
    held = np.flatnonzero(totals.sum(axis=0)).astype(np.int32)
    yield pa.record_batch({"gram": pa.array(held), "toxic": pa.array(totals[1][held]),
                           "other": pa.array(totals[0][held])})


def _features(batches: Iterator[pa.RecordBatch], chosen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The chosen n-grams of each text."""
    for batch in batches:
        for part in slices(batch):
            grams = [row[np.isin(row, chosen)].tobytes() for row in gram_sets(part.column("text"))]
            yield pa.record_batch({"label": part.column("label"), "grams": pa.array(grams, pa.binary())})


def _fit(rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, rounds: int = 150) -> tuple[np.ndarray, float]:
    """Logistic regression on features with the value ``ratio``: their weights, times that value, and the intercept."""
    owner, gram = np.repeat(np.arange(len(rows)), [len(row) for row in rows]), np.concatenate(rows)
    value = ratio[gram]
    scale = np.sqrt(np.bincount(owner, value**2, len(rows)).mean()) + 1e-9
    value = value / scale
    # Both classes weigh the same, so 0.5 parts them however few texts are toxic.
    share = labels.mean()
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(rows)
    weights, bias = np.zeros(len(ratio)), 0.0
    squares, square = np.full(len(ratio), 1e-8), 1e-8
    for _ in range(rounds):
        margin = np.bincount(owner, value * weights[gram], len(rows)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) * weight
        slope = np.bincount(gram, value * error[owner], len(ratio)) + 1e-6 * weights
        squares += slope**2
        square += error.sum() ** 2
        weights -= 0.1 * slope / np.sqrt(squares)
        bias -= 0.1 * error.sum() / np.sqrt(square)
    return (weights * ratio / scale).astype(np.float32), float(bias)


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "label", max_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Fit the classifier on about ``max_rows`` labelled rows of each class, or all where there are fewer.

    ``labels`` has an id and a label, 1 for toxic and 0 for other texts; rows with another
    label are ignored. The rows are picked by a hash of their columns before their texts are
    fetched, so the texts stay where they are. Without rows of both classes every text gets
    the same score.
    """
    label = F.col(label_col).cast("int")
    known = labels.select(id_col, label.alias("label"))
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    buckets = 1_000_000
    share = {value: min(buckets, buckets * max_rows // max(counts.get(value, 0), 1)) for value in (0, 1)}
    bucket = F.pmod(F.xxhash64(id_col, "label"), F.lit(buckets))
    sample = known.where(bucket < F.when(F.col("label") == 0, share[0]).when(F.col("label") == 1, share[1]))
    picked = saved(documents.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(sample), id_col)
                   .select("text", "label").repartition(TRAINING_PARTS))
    labels = {row["label"]: row["count"] for row in picked.groupBy("label").count().collect()}
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if len(labels) < 2:
        return weights, -1.0

    # N-grams whose split between the classes may be chance are left out (a chi-squared test):
    # thousands of them would drown the telling ones in a long text.
    part = labels[1] / (labels[0] + labels[1])
    expected = (F.col("toxic") + F.col("other")) * part
    held = (picked.mapInArrow(_counts, "gram int, toxic long, other long")
            .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
            .where((F.col("toxic") - expected) ** 2 > CHI_SQUARED * expected * (1 - part)).toArrow())
    grams, toxic, other = (np.asarray(held.column(name)) for name in ("gram", "toxic", "other"))
    # Counts are smoothed towards the share of the class, so a rare n-gram has a ratio near 0.
    ratio = np.zeros(1 << FEATURE_BITS)
    ratio[grams] = np.log((toxic + part) / part) - np.log((other + 1 - part) / (1 - part))
    table = picked.mapInArrow(partial(_features, chosen=grams), "label int, grams binary").toArrow()
    return _fit([np.frombuffer(row.as_py(), np.int32) for row in table.column("grams")],
                np.asarray(table.column("label"), np.int64), ratio)


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    weights, bias = model.value
    for batch in batches:
        for part in slices(batch):
            margins = np.array([weights[row].sum(dtype=np.float64) for row in gram_sets(part.column("text"))]) + bias
            scores = 1 / (1 + np.exp(-np.clip(margins, -500, 500)))
            yield pa.record_batch({"id": part.column("id"), "score": pa.array(scores)})


def score_texts(documents: DataFrame, model: tuple[np.ndarray, float], id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The id and toxicity (0 to 1) of every row; null and empty texts get the score of an empty text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    ids = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = ids.schema["id"].dataType.simpleString()
    return ids.mapInArrow(partial(_score, model=shared), f"id {kind}, score double").withColumnRenamed("id", id_col)


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the ids."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(documents, labels.where(~held_out))
    return (score_texts(documents, model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
