"""Ranked lexical search without an index: one Aho-Corasick scan finds the terms of all items in each text.

The automaton holds every term with a space on both sides, and texts are folded so that a
space stands wherever no term does. A match is therefore always a whole term, and its count
in the text is the term frequency. The scan's counts are kept; document frequencies and
average lengths come from them, and then each document is scored for the items that share a
term with it.

A term is a maximal run of ASCII letters, digits and characters beyond ASCII; only A-Z are
lower-cased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.best import Best
from feedlake.llm.steps import saved
from feedlake.llm.words import slices

# Documents returned for each item.
BEST = 50
# Bytes of item texts searched for at once. Beyond it the items are searched for in several scans.
ITEM_BYTES = 2_000_000
# Hits scored at once in a task.
HITS = 100_000
_FOLDED = bytes(c if chr(c).isalnum() and c < 0x80 or c >= 0x80 else 32 for c in range(256)).lower()


def folded(text: str | None) -> bytes:
    """The text's terms with at least one space around each."""
    return b" " + (text or "").encode().translate(_FOLDED) + b" "


def _scan(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Number of terms of each text, and the item terms in it with their counts."""
    automaton = ahocorasick.Automaton()
    for i, term in enumerate(shared.value):
        # Bytes stand for themselves as characters: matches are the same, and texts take one byte each.
        automaton.add_word(f" {term.decode('latin-1')} ", i)
    if shared.value:
        automaton.make_automaton()
    for batch in batches:
        for part in slices(batch):
            lengths, terms, counts, ends = [], [], [], [0]
            for text in part.column("text"):
                data = folded(text.as_py())
                gaps = np.frombuffer(data, np.uint8) == 32
                lengths.append(int(np.count_nonzero(gaps[:-1] & ~gaps[1:])))
                found = automaton.iter(data.decode("latin-1")) if shared.value else ()
                term, count = np.unique(np.fromiter((i for _, i in found), np.int32), return_counts=True)
                terms.append(term)
                counts.append(count)
                ends.append(ends[-1] + len(term))
            yield pa.record_batch({
                "id": part.column("id"), "n_terms": pa.array(lengths, pa.int64()),
                "terms": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(terms)),
                "counts": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(counts).astype(np.int64))})


def _rank(batches: Iterator[pa.RecordBatch], shared, most: int) -> Iterator[pa.RecordBatch]:
    """A task's best documents for each item."""
    ids, weights, first, items, n_docs, n_terms = shared.value
    best = Best(len(ids), most, 1)
    for batch in batches:
        size = np.asarray(pc.list_value_length(batch.column("terms")))
        part = (np.cumsum(size) - size) // HITS
        for low, high in zip(np.searchsorted(part, np.unique(part)), np.searchsorted(part, np.unique(part), "right")):
            rows = batch.slice(low, high - low)
            doc = np.repeat(np.arange(high - low), size[low:high])
            term, count = (rows.column(name).flatten().to_numpy() for name in ("terms", "counts"))
            # Longer texts than average need more occurrences for the same credit.
            length = 100 - 50 + 50 * np.asarray(rows.column("n_terms")) * n_docs // n_terms
            value = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length[doc]))
            held = first[term + 1] - first[term]
            place = np.repeat(first[term] - np.cumsum(held) + held, held) + np.arange(held.sum())
            # Sums stay far below 2 ** 53, so doubles hold them exactly.
            score = np.bincount(np.repeat(doc, held) * len(ids) + items[place], np.repeat(value, held),
                                (high - low) * len(ids)).astype(np.int64).reshape(-1, len(ids))
            doc, item = np.nonzero(score >= best.least)
            best.add(item, score[doc, item], np.asarray(rows.column("id"))[doc])
    yield pa.record_batch({"item": ids.take(pa.array(best.group)), "doc": pa.array(best.id),
                           "score": pa.array(best.score)})


def _search(documents: DataFrame, items: DataFrame, most: int) -> DataFrame:
    """Best documents (``id``, ``text``) for items whose texts are small enough to be broadcast."""
    context = documents.sparkSession.sparkContext
    wanted = items.groupBy("item").agg(F.collect_list("text").alias("texts")).toArrow().combine_chunks()
    held = [{term for text in texts.as_py() for term in folded(text).split()} for texts in wanted.column("texts")]
    terms = sorted(set().union(*held))
    place = {term: i for i, term in enumerate(terms)}
    hits = saved(documents.mapInArrow(partial(_scan, shared=context.broadcast(terms)),
                                      "id long, n_terms long, terms array<int>, counts array<long>"))
    total = hits.agg(F.count_if(F.col("n_terms") > 0).alias("docs"), F.sum("n_terms").alias("terms")).first()
    weights = np.zeros(len(terms), np.int64)
    for row in hits.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row["term"]] = math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * row["count"] + 1)))
    pairs = np.array(sorted((place[term], i) for i, own in enumerate(held) for term in own), np.int64).reshape(-1, 2)
    first = np.searchsorted(pairs[:, 0], np.arange(len(terms) + 1))
    ids = pa.concat_arrays(wanted.column("item").chunks) if len(wanted) else pa.array([], wanted.schema.field("item").type)
    shared = context.broadcast((ids, weights, first, pairs[:, 1], total["docs"], max(total["terms"] or 0, 1)))
    kind = items.schema["item"].dataType.simpleString()
    return (hits.where("id IS NOT NULL AND size(terms) > 0")
            .mapInArrow(partial(_rank, shared=shared, most=most), f"item {kind}, doc long, score long"))


def rank_documents(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", most: int = BEST) -> DataFrame:
    """The ``most`` documents with the highest score above 0 for each item: item, ``rank``, id and ``score``.

    ``items`` has an item id and a text in ``text_col``; rows with the same item id are one
    item. Ids of documents are whole numbers. A null text has no terms, and an item without
    terms no result. A document without an id counts in the statistics but is not returned.
    A repeated id is ranked once for each of its rows. Equal scores are ordered by id.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    wanted = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    scans = size // ITEM_BYTES + 1
    found = None
    for scan in range(scans):
        part = _search(texts, wanted.where(F.pmod(F.xxhash64("item"), F.lit(scans)) == scan), most)
        found = part if found is None else found.unionAll(part)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= most)
            .select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score"))


def search_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that each benchmark item's terms rank highest."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return rank_documents(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
