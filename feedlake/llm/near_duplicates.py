"""Near duplicates: a Jaccard join on word shingles with Bayesian pruning of candidates.

Texts with equal shingles form a class, and only classes are compared. Classes that agree in
a band of MinHash values are candidates. Their MinHash bits are then compared in steps: a
pair is dropped as soon as the posterior probability that its similarity reaches the
threshold falls below a tolerance. The shingles of the remaining pairs are compared exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.rows import apart
from feedlake.llm.steps import saved
from feedlake.llm.words import Words, mix, range_hashes, slices

SHINGLE_WORDS = 5
# A pair with similarity 0.8 agrees in no band with a chance of 0.00007.
BANDS, BAND_VALUES = 24, 5
STEPS, STEP_BITS = 4, 32
TOLERANCE = 0.0001
# Texts of one band are compared in cells of two parts, each of about this many texts.
PART_TEXTS = 256

_FACTORS = np.random.default_rng(5).integers(1, 2**63, STEPS * STEP_BITS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text and the bounds of each text's part.

    A text of fewer than ``size`` words has one shingle, all its words; one without words has none.
    """
    words = Words(texts)
    at, hashes = words.windows(size)
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < size))
    rows = np.append(words.row[at], short)
    hashes = np.append(hashes, range_hashes(words.hashes, words.first[short], words.first[short + 1]))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    rows, hashes = rows[new], hashes[new]
    return hashes, np.searchsorted(rows, np.arange(len(texts) + 1))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text with words: a hash of its shingle set, its band keys and its MinHash bits."""
    for batch in batches:
        for part in slices(batch):
            hashes, bounds = shingle_sets(part.column("text"))
            rows = np.flatnonzero(np.diff(bounds))
            starts, ends = bounds[rows], bounds[rows + 1]
            least = np.stack([np.minimum.reduceat(hashes * factor, starts) if len(rows) else hashes[:0]
                              for factor in _FACTORS], axis=1)
            banded = least[:, :BANDS * BAND_VALUES].reshape(-1)
            first = np.arange(0, len(banded), BAND_VALUES)
            numbers = np.tile(np.arange(BANDS, dtype=np.uint64), len(rows))
            keys = mix(range_hashes(banded, first, first + BAND_VALUES) + numbers).view(np.int64)
            bits = np.packbits((mix(least) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int32).reshape(-1)
            yield pa.record_batch({
                "id": part.column("id").take(pa.array(rows)),
                "shingles": pa.array(range_hashes(hashes, starts, ends).view(np.int64)),
                "keys": pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, BANDS, dtype=np.int32), pa.array(keys)),
                "bits": pa.ListArray.from_arrays(np.arange(0, len(bits) + 1, STEPS, dtype=np.int32), pa.array(bits)),
            })


def most_differences(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """After each step, the most differing bits with which a pair may still reach the threshold.

    Bits of a pair with similarity s agree with probability (1 + s) / 2; s is uniform beforehand.
    """
    similar = np.linspace(0, 1, 2001)[:-1]
    agree = np.log((1 + similar) / 2), np.log((1 - similar) / 2)
    limits = []
    for count in range(STEP_BITS, STEPS * STEP_BITS + 1, STEP_BITS):
        chances = []
        for different in range(count + 1):
            weight = np.exp((count - different) * agree[0] + different * agree[1])
            chances.append(weight[similar >= threshold].sum() / weight.sum())
        limits.append(int(np.flatnonzero(np.array(chances) >= tolerance).max()))
    return limits


def _prune(batches: Iterator[pa.RecordBatch], limits: list[int]) -> Iterator[pa.RecordBatch]:
    """Pairs of each cell that may be similar, as two lists of classes."""
    for batch in batches:
        found = []
        for row in range(len(batch)):
            members = batch.column("members")[row].values
            part = np.asarray(members.field("part"))
            bits = np.asarray(members.field("bits").flatten()).view(np.uint32).reshape(-1, STEPS)
            keys = np.asarray(members.field("keys").flatten()).reshape(-1, BANDS)
            left, right = batch.column("left")[row].as_py(), batch.column("right")[row].as_py()
            one, two = np.flatnonzero(part == left), np.flatnonzero(part == right)
            one, two = np.repeat(one, len(two)), np.tile(two, len(one))
            if left == right:
                one, two = one[one < two], two[one < two]
            different = np.zeros(len(one), np.int64)
            for step, most in enumerate(limits):
                different = different + np.bitwise_count(bits[one, step] ^ bits[two, step])
                likely = different <= most
                one, two, different = one[likely], two[likely], different[likely]
            # Pairs that agree in several bands are taken in the first of them.
            band = batch.column("band")[row].as_py()
            fresh = ~(keys[one, :band] == keys[two, :band]).any(axis=1)
            classes = np.asarray(members.field("class"))
            found.append((classes[one[fresh]], classes[two[fresh]]))
        keep = np.array([len(one) > 0 for one, _ in found], bool)
        cells = batch.select(["key", "left", "right"]).filter(pa.array(keep))
        pairs = [pa.array([pair[side] for pair, kept in zip(found, keep) if kept], pa.list_(pa.int64()))
                 for side in (0, 1)]
        yield pa.RecordBatch.from_arrays([*cells.columns, *pairs], ["key", "left", "right", "one", "two"])


def _candidates(classes: DataFrame, threshold: float) -> DataFrame:
    """Cells ``(key, left, right)`` with the pairs ``one``, ``two`` of classes that may be similar.

    The classes of a frequent band are dealt to parts, and each two parts form a cell.
    """
    bands = classes.select("class", F.posexplode("keys").alias("band", "key"))
    shared = (bands.groupBy("key").count().where("count > 1")
              .select("key", F.ceil(F.col("count") / PART_TEXTS).alias("parts")))
    members = (bands.join(apart(shared, "key"), "key")
               .withColumn("part", F.pmod(F.xxhash64("class"), F.col("parts")))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
               .join(classes.select("class", "keys", "bits"), "class"))
    cells = (members.groupBy("key", "band", F.least("part", "other").alias("left"),
                             F.greatest("part", "other").alias("right"))
             .agg(F.collect_list(F.struct("class", "part", "keys", "bits")).alias("members")))
    return cells.mapInArrow(partial(_prune, limits=most_differences(threshold)),
                            "key long, left long, right long, one array<long>, two array<long>")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle set of each text as sorted 32-bit hashes."""
    for batch in batches:
        for part in slices(batch):
            hashes, bounds = shingle_sets(part.column("text"))
            hashes = (hashes >> np.uint64(32)).astype(np.uint32)
            yield pa.record_batch({
                "class": part.column("id"),
                "set": pa.array([hashes[low:high].tobytes() for low, high in zip(bounds, bounds[1:])], pa.binary()),
            })


def _verify(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare the pairs of each cell exactly; give each linked class its links and the least class it leads to."""
    for batch in batches:
        made: dict[str, list[int]] = {"class": [], "n_links": [], "root": []}
        for row in range(len(batch)):
            sets = {text["class"]: np.frombuffer(text["set"], np.uint32)
                    for text in batch.column("sets")[row].as_py()}
            counts: Counter[int] = Counter()
            roots: dict[int, int] = {}
            for a, b in zip(batch.column("one")[row].as_py(), batch.column("two")[row].as_py()):
                common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if common >= threshold * (len(sets[a]) + len(sets[b]) - common):
                    counts.update((a, b))
                    a, b = _root(roots, a), _root(roots, b)
                    roots[max(a, b)] = min(a, b)
            made["class"] += counts
            made["n_links"] += counts.values()
            made["root"] += [_root(roots, name) for name in counts]
        yield pa.record_batch({name: pa.array(values, pa.int64()) for name, values in made.items()})


def _root(roots: dict[int, int], name: int) -> int:
    while (above := roots.setdefault(name, name)) != name:
        roots[name] = name = roots[above]
    return name


def link_classes(texts: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Links at or above the threshold, summed up by cell: ``(class, n_links, root)``.

    Each link is counted once at both ends. The roots connect the same classes as the links.
    """
    cells = saved(_candidates(classes, threshold))
    wanted = cells.select("key", "left", "right", F.explode(F.array_union("one", "two")).alias("class"))
    sets = texts.mapInArrow(_sets, "class long, set binary")
    filled = (wanted.join(sets, "class").groupBy("key", "left", "right")
              .agg(F.collect_list(F.struct("class", "set")).alias("sets")))
    return (cells.join(filled, ["key", "left", "right"]).select("one", "two", "sets")
            .mapInArrow(partial(_verify, threshold=threshold), "class long, n_links long, root long"))


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest member of the connected group of every node of the links ``(a, b)``: ``(node, root)``.

    Alternates between linking larger and smaller neighbours of each node to its smallest
    one, which halves long chains, until every node hangs on its root.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("least"))
        larger = (both.join(nearest, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        nearest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (larger.join(nearest, "node").where("root > least")
                   .select(F.col("root").alias("node"), F.col("least").alias("root")))
        edges = saved(smaller.unionAll(nearest.withColumnRenamed("least", "root")).distinct())


def find_near_duplicates(documents: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row per document: id, ``class_id``, ``text_id`` and ``n_links``.

    ``class_id`` is the least id among all documents that links connect, ``text_id`` the
    least id with the same shingles, and ``n_links`` the number of other such texts with a
    Jaccard similarity of ``threshold`` or more. A text of one to four words has a single
    shingle. A text without words resembles nothing and stands for itself; a null id has
    null classes and no links. An id should name one text: rows that repeat it get one result.
    Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = texts.where("id IS NOT NULL").mapInArrow(
        _sketches, "id long, shingles long, keys array<long>, bits array<int>")
    classes = saved(sketches.groupBy("shingles").agg(F.min("id").alias("class"), F.first("keys").alias("keys"),
                                                     F.first("bits").alias("bits")))
    links = saved(link_classes(texts, classes, threshold))
    groups = connected_groups(links.where("class <> root").select(F.col("class").alias("a"), F.col("root").alias("b")))
    found = (links.groupBy("class").agg(F.sum("n_links").alias("n_links"))
             .join(groups.select(F.col("node").alias("class"), "root"), "class", "left"))
    members = (sketches.select("id", "shingles").join(classes.select("shingles", "class"), "shingles")
               .join(found, "class", "left")
               .select("id", F.col("class").alias("text_id"), F.coalesce("root", "class").alias("class_id"),
                       F.coalesce("n_links", F.lit(0)).alias("n_links"))
               .groupBy("id").agg(F.min("text_id").alias("text_id"), F.min("class_id").alias("class_id"),
                                  F.max("n_links").alias("n_links")))
    return (texts.select("id").join(members, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("text_id", "id").alias("text_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def keep_one_of_each_group(documents: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Drop every document but the one with the least id of each class; repeated rows are dropped as well.

    A row without an id can't be compared and stays.
    """
    surplus = find_near_duplicates(documents, threshold, id_col, text_col).where(F.col("class_id") < F.col(id_col))
    return documents.join(surplus.select(id_col), id_col, "left_anti").select(*documents.columns).distinct()


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document and its number of links."""
    return find_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
