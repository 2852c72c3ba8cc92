"""Substring dedup through an exact index of word windows.

A window of ``size`` words is a copy if it also starts in a document with a smaller id. The
windows of all documents are indexed in blocks cut by content: each window is assigned to its
anchor, the word group with the least hash in it, and neighbouring windows with one anchor
form a block. Equal passages are therefore cut alike wherever they stand, and most are found
by one look-up for each block. Where an anchor has several contexts, its windows are looked
up one by one. Neighbouring copied windows then form the spans that are cut.

The index tells that a passage stands in an earlier document, not where: windows are compared
by their hashes, and a span may be made of copies from several documents.

No step gathers the documents of a repeated passage: an anchor or a window is reduced
to its least document before the shuffle, and joined back, where adaptive execution
splits frequent ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.rows import apart
from feedlake.llm.words import Words, covered, mix, range_hashes, slices

# Words of an anchor: short enough for few anchors per text, long enough to be rare.
ANCHOR_WORDS = 5


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text: the shuffle moves all of them, and Spark's own codec leaves more."""
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        texts = [packer.compress((text.as_py() or "").encode()) for text in batch.column("text")]
        yield pa.record_batch({"id": batch.column("id"), "text": pa.array(texts, pa.binary())})


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with plain texts."""
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        at = batch.schema.get_field_index("text")
        for part in slices(batch):
            texts = pa.array([unpacker.decompress(text.as_py()) for text in part.column("text")], pa.binary())
            yield from slices(part.set_column(at, "text", texts.cast(pa.string())))


def _anchored_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every window, the place of its anchor and the anchor's hash."""
    length = min(ANCHOR_WORDS, size)
    windows, _ = words.windows(size)
    if not len(windows):
        return windows, windows, np.zeros(0, np.uint64)
    groups = np.full(len(words), 2**64 - 1, np.uint64)
    at, hashes = words.windows(length)
    groups[at] = hashes
    anchors = sliding_window_view(groups, size - length + 1)[windows].argmin(axis=1) + windows
    return windows, anchors, groups[anchors]


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One row per block: document, anchor, and a hash of the block's words."""
    for batch in batches:
        for part in slices(batch):
            words = Words(part.column("text"))
            windows, anchors, hashes = _anchored_windows(words, size)
            first = np.flatnonzero(np.diff(anchors, prepend=-1))
            last = np.append(first[1:], len(anchors)) - 1
            context = range_hashes(words.hashes, windows[first], windows[last] + size) if len(first) else hashes
            yield pa.record_batch({
                "id": part.column("id").take(pa.array(words.row[windows[first]])),
                "anchor": pa.array(hashes[first].view(np.int64)),
                "context": pa.array((context >> np.uint64(32)).astype(np.uint32).view(np.int32)),
            })


def _listed(hashes: np.ndarray, rows: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which hashes stand in the list of their own row."""
    values = np.asarray(lists.flatten(), np.int64).view(np.uint64)
    owners = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths().fill_null(0)))
    return np.isin(mix(hashes + rows.astype(np.uint64)), mix(values + owners.astype(np.uint64)))


def _open_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The windows whose anchor has several contexts, one row each."""
    for part in _unpacked(batch.filter(pc.greater(pc.list_value_length(batch.column("open")).fill_null(0), 0))
                          for batch in batches):
        words = Words(part.column("text"))
        windows, _, hashes = _anchored_windows(words, size)
        windows = windows[_listed(hashes, words.row[windows], part.column("open"))]
        yield pa.record_batch({
            "id": part.column("id").take(pa.array(words.row[windows])),
            "window": pa.array(range_hashes(words.hashes, windows, windows + size).view(np.int64)),
        })


def _factor(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Join copied blocks and windows into spans, and cut these from the text."""
    for part in _unpacked(batches):
        words = Words(part.column("text"))
        windows, _, hashes = _anchored_windows(words, size)
        rows = words.row[windows]
        copied = _listed(hashes, rows, part.column("copied"))
        single = range_hashes(words.hashes, windows, windows + size)
        copied |= _listed(single, rows, part.column("windows"))
        gone = covered(len(words), windows[copied], size)
        texts, spans = [], []
        for row, text in enumerate(part.column("text")):
            low, high = words.first[row], words.first[row + 1]
            own = (text.as_py() or "").encode().split()
            drop = gone[low:high]
            if drop.any():
                own = compress(own, ~drop)
                edges = np.flatnonzero(np.diff(drop, prepend=False, append=False)).reshape(-1, 2)
                spans.append([{"start": int(a), "end": int(b)} for a, b in edges])
            else:
                spans.append([])
            texts.append(b" ".join(own))
        removed = np.append(0, np.cumsum(gone))
        yield pa.record_batch({
            "id": part.column("id"),
            "n_words": pa.array(np.diff(words.first)),
            "n_removed": pa.array(np.diff(removed[words.first])),
            "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
            "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        })


def remove_repeated_passages(documents: DataFrame, size: int = 13, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Cut every word of a ``size``-word passage that also starts in a document with a smaller id.

    Returns the id, ``n_words``, ``n_removed``, ``kept_text`` (kept words joined by one
    space) and ``spans`` (the cut word ranges, end exclusive). Passages are judged on the
    input, not on what is left. A null or empty text has no words. Rows that repeat an id
    count as one document and are not copies of each other; a null id refers to nothing
    and is returned whole. Other columns are ignored.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = docs.mapInArrow(partial(_blocks, size=size), "id long, anchor long, context int")
    reference = (blocks.groupBy("anchor")
                 .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"),
                      (F.min("context") < F.max("context")).alias("several"))
                 .where("first_id < last_id").drop("last_id"))
    marks = (blocks.select("id", "anchor").join(apart(reference, "anchor"), "anchor")
             .where("several OR first_id < id")
             .groupBy("id").agg(F.collect_set(F.when(~F.col("several"), F.col("anchor"))).alias("copied"),
                                F.collect_set(F.when(F.col("several"), F.col("anchor"))).alias("open")))
    marked = docs.mapInArrow(_packed, "id long, text binary").join(marks, "id", "left")
    windows = marked.select("id", "text", "open").mapInArrow(partial(_open_windows, size=size),
                                                             "id long, window long")
    earliest = (windows.groupBy("window").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                .where("first_id < last_id").drop("last_id"))
    repeats = (windows.join(apart(earliest, "window"), "window").where("first_id < id")
               .groupBy("id").agg(F.collect_set("window").alias("windows")))
    factors = (marked.join(repeats, "id", "left").select("id", "text", "copied", "windows")
               .mapInArrow(partial(_factor, size=size),
                           "id long, n_words long, n_removed long, kept_text string, "
                           "spans array<struct<start:int,end:int>>"))
    return factors.withColumnRenamed("id", id_col)


def deduplicate_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of each document without repeated passages."""
    kept = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
