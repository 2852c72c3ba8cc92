"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Vectors are turned into whole numbers, so scores are exact. Each row stores its angles to a
few reference directions, and rows that lie alike are kept together in windows. By the
triangle inequality the angle between an anchor and any row of a window lies between the
difference and the sum of their angles to a reference. With the norms this bounds the scores
of the whole window, and only windows whose bounds meet the wanted range are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.best import Best
from feedlake.llm.steps import saved

SCALE = 256
REFERENCES = 8
# Rows from which the reference directions are chosen.
SAMPLE_ROWS = 4096
# Anchors searched for in one scan, which bounds what is broadcast; more anchors take more scans.
ANCHORS = 16_384
WINDOW_ROWS = 256
# Components from here on could push a score beyond 64 bits.
LIMIT = 2**18
# Stored angles are exact to far less than this.
ANGLE_ERROR = 1e-5
NO_SCORE = -2**62
KEPT = "id long, label long, vector binary, is_anchor boolean"


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A binary column of equally long rows as a matrix."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1) if rows else np.zeros((0, 1), kind)


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of each vector to each unit reference; a zero vector has a right angle to all."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1e-300), -1, 1))


def choose_references(vectors: np.ndarray) -> np.ndarray:
    """Unit directions amid the vectors (spherical k-means)."""
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    centres = units[:: max(1, len(units) // REFERENCES)][:REFERENCES]
    for _ in range(5):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.stack([units[nearest == i].sum(axis=0) for i in range(len(centres))])
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    size = np.linalg.norm(centres, axis=1, keepdims=True)
    return np.where(size > 0.5, centres, np.eye(1, vectors.shape[1]))


def _placed(batches: Iterator[pa.RecordBatch], references: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows with their angles, the nearest reference and the angle to it."""
    for batch in batches:
        found = angles(_matrix(batch.column("vector"), np.int32).astype(float), references)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([row.tobytes() for row in found.astype(np.float32)], pa.binary()),
             pa.array(found.argmin(axis=1).astype(np.int32)), pa.array(found.min(axis=1))],
            [*batch.schema.names, "angles", "cell", "nearest"])


def _whole_numbers(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Rows whose vector is ``width`` whole numbers of 32 bits."""
    for batch in batches:
        vectors = np.zeros((batch.num_rows, width), np.int32)
        lists = batch.column("vector")
        sizes = np.diff(lists.offsets)
        inside = np.arange(width) < sizes[:, None]
        vectors[inside] = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False).astype(float))
        vectors = pa.array([row.tobytes() for row in vectors], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("vector"), "vector", vectors)


def score_bounds(anchor_angles: np.ndarray, anchor_norms: np.ndarray, row_angles: np.ndarray,
                 row_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each anchor can have with any of the rows."""
    low, high = row_angles.min(axis=0), row_angles.max(axis=0)
    near = np.maximum(low - anchor_angles, anchor_angles - high).max(axis=1) - ANGLE_ERROR
    far = np.minimum(anchor_angles + high, 2 * np.pi - anchor_angles - low).min(axis=1) + ANGLE_ERROR
    most, least = np.cos(np.clip(near, 0, np.pi)), np.cos(np.clip(far, 0, np.pi))
    short, long = row_norms.min(), row_norms.max()
    spare = 1 + 1e-9 * anchor_norms * long
    return (anchor_norms * least * np.where(least > 0, short, long) - spare,
            anchor_norms * most * np.where(most > 0, long, short) + spare)


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, in the fastest type that holds every sum exactly."""
    most = left.shape[1] * float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0))
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)


def _search(batches: Iterator[pa.RecordBatch], shared, most: int, lows: np.ndarray | None = None,
            highs: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """A task's best rows for each anchor.

    Without ranges: rows of the anchor's label. With ranges (a column for each positive, empty
    ones reversed): rows of other labels with a score in the range, for each positive.
    """
    ids, labels, vectors, turned = shared.value
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    ranges = 1 if lows is None else lows.shape[1]
    best = Best(len(ids) * ranges, most, NO_SCORE if lows is None else lows.ravel())
    for batch in batches:
        for at in range(0, batch.num_rows, WINDOW_ROWS):
            rows = batch.slice(at, WINDOW_ROWS)
            row_id, row_label = np.asarray(rows.column("id")), np.asarray(rows.column("label"))
            row_vectors = _matrix(rows.column("vector"), np.int32)
            low, high = score_bounds(turned, norms, _matrix(rows.column("angles"), np.float32),
                                     np.linalg.norm(row_vectors.astype(float), axis=1))
            least = best.least.reshape(-1, ranges)
            meets = high[:, None] >= least
            if lows is not None:
                meets &= (low[:, None] <= highs) & (least <= highs)
            near = np.flatnonzero(meets.any(axis=1))
            if not len(near):
                continue
            scores = exact_scores(vectors[near], row_vectors)
            alike = labels[near, None] == row_label
            for i in range(ranges):
                fits = scores >= least[near, i, None]
                if lows is None:
                    fits &= alike & (ids[near, None] != row_id)
                else:
                    fits &= ~alike & (scores <= highs[near, i, None])
                anchor, row = np.nonzero(fits)
                best.add(near[anchor] * ranges + i, scores[anchor, row], row_id[row])
    yield pa.record_batch({"group": pa.array(best.group), "id": pa.array(best.id), "score": pa.array(best.score)})


def _percent(score: np.ndarray, percent: int) -> np.ndarray:
    """The whole part of a percentage, without products beyond 64 bits."""
    return score // 100 * percent + score % 100 * percent // 100


def _first(found: DataFrame, most: int) -> DataFrame:
    """The highest scores of each group over all tasks, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def _mine(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """Negatives of anchors that are few enough to be broadcast."""
    table = anchors.toArrow().combine_chunks().sort_by("id")
    ids, labels = np.asarray(table.column("id")), np.asarray(table.column("label"))
    shared = rows.sparkSession.sparkContext.broadcast(
        (ids, labels, _matrix(table.column("vector"), np.int32), _matrix(table.column("angles"), np.float32)))
    kind = "group long, id long, score long"
    found = _first(rows.mapInArrow(partial(_search, shared=shared, most=positives), kind), positives).toArrow()
    anchor, place = np.asarray(found.column("group")), np.asarray(found.column("rank")) - 1
    score = np.asarray(found.column("score"))
    lows, highs = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
    lows[anchor, place], highs[anchor, place] = -_percent(-score, low), _percent(score, high)
    mined = _first(rows.mapInArrow(partial(_search, shared=shared, most=negatives, lows=lows, highs=highs), kind),
                   negatives)
    pairs = rows.sparkSession.createDataFrame(pa.table({
        "group": anchor * positives + place, "anchor_id": ids[anchor], "positive_id": found.column("id"),
        "positive_score": score}))
    return mined.join(pairs, "group").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 3, low: int = 50,
                        high: int = 95) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` within a range of its score.

    The score is the inner product of the vectors after each component x became
    ``floor(256 * x)``; higher scores come first, equal ones by id. Positives have the
    anchor's label. Negatives have another one and a score from ``low`` to ``high`` percent of
    the positive's. ``is_anchor`` is a condition on the rows; ids and labels are whole numbers.

    Rows take no part if their id, label or vector is null, or if a component is null, not
    finite or beyond 2 ** 18. Shorter vectors are filled up with zeros. Rows with the same id
    all count, but an anchor is searched for once, and never finds its own id.
    """
    named = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                        F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    unusable = F.exists("vector", lambda x: x.isNull() | ~(F.abs(x.cast("double")) < LIMIT))
    clean = named.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(~unusable)
    size = clean.agg(F.count("*").alias("rows"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    width = max(size["width"], 1)

    def numbers(part: DataFrame) -> DataFrame:
        return part.mapInArrow(partial(_whole_numbers, width=width), KEPT)

    buckets = 1_000_000
    sampled = F.pmod(F.xxhash64("id"), F.lit(buckets)) < buckets * SAMPLE_ROWS // max(size["rows"], SAMPLE_ROWS)
    sample = _matrix(numbers(clean.where(sampled)).toArrow().column("vector"), np.int32)
    references = choose_references(sample.astype(float) if len(sample) else np.eye(1, width))
    order = ("cell", "nearest", "id")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    table = saved(numbers(clean)
                  .mapInArrow(partial(_placed, references=references),
                              f"{KEPT}, angles binary, cell int, nearest double")
                  .repartitionByRange(parts, *order).sortWithinPartitions(*order))

    anchors = (table.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector", "angles")).alias("row"))
               .select("id", "row.*"))
    scans = anchors.count() // ANCHORS + 1
    mined = [_mine(table, anchors.where(F.pmod(F.xxhash64("id"), F.lit(scans)) == scan), positives, negatives, low, high)
             for scan in range(scans)]
    return reduce(DataFrame.unionAll, mined)


def mine_from_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh label is moved on by one, as noise."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)
