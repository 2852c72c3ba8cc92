"""Benchmark decontamination by greedy string tiling.

A document that quotes a test item may reorder or interrupt it. Word groups that a document
and an item share are the seeds of a match. Around them the longest common passages are
marked as tiles, longest first and without overlap, so the tiles may stand in any order.
The share of the item's words under tiles says how much of it has leaked.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.rows import free_name, with_columns
from feedlake.llm.words import Words, covered, range_hashes

# Words of a seed, which is also the shortest tile.
SEED_WORDS = 5
# Share of an item's words that tiles must cover.
THRESHOLD = 0.6
# Text of test items that is compared at once; a larger benchmark takes several passes.
BLOCK_CHARS = 20_000_000

LEAKS = "array<struct<item:string,coverage:double,n_tiles:int>>"
_ARROW_LEAKS = pa.list_(pa.struct([("item", pa.string()), ("coverage", pa.float64()), ("n_tiles", pa.int32())]))
_NOT_WORD = re.compile(r"[\W_]+")
# Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese, Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
                       "\U00020000-\U0003ffff]")


def _plain(text: str) -> str:
    spaced = _NOT_WORD.sub(" ", text.lower())
    return spaced if spaced.isascii() else _UNSPACED.sub(r" \g<0> ", spaced)


def plain_words(texts: pa.Array) -> Words:
    """Words of the texts in lower case without punctuation; letters of unspaced scripts are words."""
    return Words(pa.array([_plain(text.as_py() or "") for text in texts], pa.string()))


def tile(item: np.ndarray, text: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles of two word sequences, given as hashes: (place in item, place in text, length).

    Windows of each length, longest first, are compared by rolling hashes (Karp-Rabin), and
    words under a tile take no further part.
    """
    tiles = []
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    for length in range(min(len(item), len(text)), least - 1, -1):
        places = []
        for values, free in ((item, free_item), (text, free_text)):
            taken = np.append(0, np.cumsum(~free))
            at = np.arange(len(values) - length + 1)
            at = at[taken[at + length] == taken[at]]
            places.append((at, range_hashes(values, at, at + length)))
        (in_item, item_hashes), (in_text, text_hashes) = places
        for a, value in zip(in_item[np.isin(item_hashes, text_hashes)],
                            item_hashes[np.isin(item_hashes, text_hashes)]):
            for b in in_text[text_hashes == value]:
                if free_item[a: a + length].all() and free_text[b: b + length].all():
                    free_item[a: a + length] = free_text[b: b + length] = False
                    tiles.append((int(a), int(b), length))
    return tiles


class Items:
    """Test items with an index of their seeds; an item shorter than a seed is one itself."""

    def __init__(self, names: pa.Array, texts: pa.Array):
        words = plain_words(texts)
        self.names = names.to_pylist()
        self.words = [words.hashes[low:high] for low, high in zip(words.first, words.first[1:])]
        self.lengths = np.diff(words.first)
        self.whole = {}
        for length in range(1, SEED_WORDS):
            owners = np.flatnonzero(self.lengths == length)
            if len(owners):
                at = words.first[owners]
                self.whole[length] = _Index(range_hashes(words.hashes, at, at + length), owners, at - at)
        at, hashes = words.windows(SEED_WORDS)
        self.seeds = _Index(hashes, words.row[at], at - words.first[words.row[at]])

    def leaks(self, texts: pa.Array, threshold: float) -> dict[str, pa.Array]:
        """For each text the items that tiles cover by ``threshold`` or more."""
        words = plain_words(texts)
        found: list[list] = [[] for _ in range(len(texts))]
        for length, index in self.whole.items():
            at, key = index.find(*words.windows(length))
            rows, owners, _, _ = index.pairs(words.row[at], key)
            for row, owner in zip(rows.tolist(), owners.tolist()):
                found[row].append({"item": self.names[owner], "coverage": 1.0, "n_tiles": 1})

        at, key = self.seeds.find(*words.windows(SEED_WORDS))
        rows, owners, places, keys = self.seeds.pairs(words.row[at], key)
        if not len(rows):
            return {"leaks": pa.array(found, _ARROW_LEAKS)}
        # Tiles lie within the item's words under shared seeds. Most items share a phrase at most: too few words.
        starts = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(owners, prepend=-1) != 0))
        ends = np.append(starts[1:], len(rows))
        steps = np.minimum(np.diff(places, append=0), SEED_WORDS)
        steps[ends - 1] = SEED_WORDS
        enough = np.add.reduceat(steps, starts) >= threshold * self.lengths[owners[starts]]
        for start, end in zip(starts[enough].tolist(), ends[enough].tolist()):
            row, owner = rows[start], owners[start]
            item = self.words[owner]
            low, high = np.searchsorted(at, words.first[row: row + 2])
            seeds = at[low:high][np.isin(key[low:high], keys[start:end])]
            # Only words under a seed can be in a tile; a value of its own parts those that stood apart.
            base = seeds[0]
            under = np.flatnonzero(covered(int(seeds[-1] - base) + SEED_WORDS, seeds - base, SEED_WORDS)) + base
            if len(under) < threshold * len(item):
                continue
            gaps = np.flatnonzero(np.diff(under) > 1) + 1
            text = np.insert(words.hashes[under], gaps, np.arange(len(gaps), dtype=np.uint64))
            tiles = tile(item, text)
            coverage = sum(length for _, _, length in tiles) / len(item)
            if coverage >= threshold:
                found[row].append({"item": self.names[owner], "coverage": coverage, "n_tiles": len(tiles)})
        return {"leaks": pa.array(found, _ARROW_LEAKS)}


class _Index:
    """Word groups of test items by their hashes: the item that owns each, and its place there."""

    def __init__(self, hashes: np.ndarray, owners: np.ndarray, places: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners, self.places = hashes[order], owners[order], places[order]
        self.ends = np.searchsorted(self.hashes, self.hashes, "right")
        # Most words of a corpus belong to no item; a small table tells so at once.
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.hashes >> np.uint64(42)] = True

    def find(self, at: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places ``at`` whose hash an item has, and where the hash begins in the index."""
        likely = self.maybe[hashes >> np.uint64(42)]
        at, hashes = at[likely], hashes[likely]
        low = np.searchsorted(self.hashes, hashes)
        held = low < np.searchsorted(self.hashes, hashes, "right")
        return at[held], low[held]

    def pairs(self, rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, item, place in the item and key of each group that a row shares with an item, in this order.

        A group that a row repeats counts once.
        """
        size = len(self.hashes) + 1
        rows, keys = np.divmod(np.unique(rows * size + keys), size)
        counts = self.ends[keys] - keys
        place = np.repeat(keys - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        rows, keys = np.repeat(rows, counts), np.repeat(keys, counts)
        order = np.lexsort((self.places[place], self.owners[place], rows))
        return rows[order], self.owners[place][order], self.places[place][order], keys[order]


def find_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Add ``leaks`` to every row: the test items that its text holds, with coverage and number of tiles.

    A null or empty text holds none, and an item without words is never found. An item of
    fewer than five words is found wherever it stands whole, so leave out items that are
    everyday words. The items are sent to the executors in blocks of about ``BLOCK_CHARS``, with one pass over
    the documents for each. A column named ``leaks`` is replaced.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = chars // BLOCK_CHARS + 1
    result, earlier = documents.withColumn("leaks", F.array().cast(LEAKS)), free_name(documents)
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        index = documents.sparkSession.sparkContext.broadcast((table.column("item").combine_chunks(),
                                                               table.column("text").combine_chunks()))
        found = with_columns(result.withColumnRenamed("leaks", earlier), f"leaks {LEAKS}",
                             _Finder(index, threshold), text_col)
        result = found.withColumn("leaks", F.concat(earlier, "leaks")).drop(earlier)
    return result


class _Finder:
    """Builds the index of broadcast items once in each task."""

    def __init__(self, items, threshold: float):
        self.items, self.threshold, self.index = items, threshold, None

    def __call__(self, texts: pa.Array) -> dict[str, pa.Array]:
        if self.index is None:
            self.index = Items(*self.items.value)
        return self.index.leaks(texts, self.threshold)


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it leaked."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    leaks = find_leaks(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return (leaks.select("doc_id", F.explode("leaks").alias("leak"))
            .select("doc_id", F.col("leak.item").alias("item_id"), "leak.coverage", "leak.n_tiles"))
