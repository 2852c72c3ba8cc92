"""Best-fit packing of tokenized documents into sequences of fixed length.

The linear grouping scheme packs lengths, not documents. Long pieces are sorted and cut into
groups of equal cardinality, and each counts as long as the longest of its group. For these
few sizes the fullest combinations are searched and repeated as often as the groups allow.
Then actual pieces take the places, and short pieces fill the remaining gaps, the tightest
that fits first. Only the number of pieces of each length enters the plan, so it has the
same size for any corpus; the executors number the pieces and look their places up.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.steps import saved
from feedlake.llm.words import Words, slices

# Pieces up to this share of a sequence are short.
SHORT = 1 / 8
# Groups of long pieces; more leave smaller gaps.
GROUPS = 400
# Parts in which the pieces of one length are numbered.
NUMBERING_PARTS = 256
# Distinct words whose tokens a worker process remembers.
REMEMBERED_WORDS = 1_500_000


def _lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, as the tokenizer does; texts that may name a special token stay as they are."""
    if ((data[:-1] == ord("<")) & (data[1:] == ord("|"))).any():
        return data
    return np.where((data >= ord("A")) & (data <= ord("Z")), data | 32, data)


def _stops(data: np.ndarray) -> np.ndarray:
    """Places of full stops and commas behind a letter, which always begin a new token."""
    stops = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    before = data[stops - 1] | 32
    return stops[(stops > 0) & (before >= ord("a")) & (before <= ord("z"))]


class WordTokens:
    """Token ids of texts, encoding each distinct word once.

    For tokenizers that ignore the case of letters and drop white space: a token never
    reaches over a space, so the ids of a text are those of its words in order.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        # Sorted hashes of the known words and the number of each word; arrays take a tenth of a dict's memory.
        self.known, self.codes = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        made = [row.ids for row in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        at, size = np.searchsorted(self.known, hashes), len(self.known)
        self.known = np.insert(self.known, at, hashes)
        self.codes = np.insert(self.codes, at, np.arange(size, size + len(words), dtype=np.int32))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(made), np.uint32))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(ids) for ids in made], dtype=np.int64))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the bounds of each text's part; a null has none."""
        if len(self.codes) > REMEMBERED_WORDS:
            self.forget()
        words = Words(texts, _lower, _stops)
        hashes, place, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            data = words.bytes.tobytes()
            spans = zip(words.starts[place[new]].tolist(), words.ends[place[new]].tolist())
            self.learn(hashes[new], [data[start:end].decode() for start, end in spans])
        codes = self.codes[np.searchsorted(self.known, hashes)][which]
        counts = self.starts[codes + 1] - self.starts[codes]
        bounds = np.append(0, np.cumsum(counts))
        ids = self.ids[np.repeat(self.starts[codes] - bounds[:-1], counts) + np.arange(bounds[-1])]
        return ids, bounds[words.first]


@lru_cache(maxsize=1)
def _word_tokens(definition: str) -> WordTokens:
    """Kept while the worker process lives, so that its next tasks know the words already."""
    return WordTokens(definition)


def _pieces(batches: Iterator[pa.RecordBatch], definition, capacity: int) -> Iterator[pa.RecordBatch]:
    """Tokenize documents, end each with id 0 and cut it into pieces of ``capacity`` tokens."""
    tokens = _word_tokens(definition.value)
    for batch in batches:
        for part in slices(batch):
            rows, columns = [], defaultdict(list)
            ids, bounds = tokens.encode(part.column("text"))
            for row, (low, high) in enumerate(zip(bounds, bounds[1:])):
                own = np.append(ids[low:high], 0).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    cut = own[start: start + capacity]
                    rows.append(row)
                    columns["piece"].append(piece)
                    columns["start"].append(start)
                    columns["length"].append(len(cut))
                    columns["ids_crc32"].append(zlib.crc32(cut.tobytes()))
            yield pa.record_batch({
                "id": part.column("id").take(pa.array(rows, pa.int64())),
                "piece": pa.array(columns["piece"], pa.int32()),
                **{name: pa.array(columns[name], pa.int64()) for name in ("start", "length", "ids_crc32")},
            })


def _fullest(sizes: list[int], counts: list[int], room: int) -> dict[int, int]:
    """The sizes (by index) with the greatest sum up to ``room``, using each no more than ``counts`` times."""
    mask, reached = (1 << (room + 1)) - 1, [(1, -1)]
    for index, size in enumerate(sizes):
        for _ in range(min(counts[index], room // size)):
            before = reached[-1][0]
            after = before | (before << size) & mask
            if after == before:
                break
            reached.append((after, index))
    total, used = reached[-1][0].bit_length() - 1, defaultdict(int)
    while total:
        # The last step that made this sum reachable added its size.
        while reached[-1][0] >> total & 1 and len(reached) > 1 and reached[-2][0] >> total & 1:
            reached.pop()
        _, index = reached.pop()
        used[index] += 1
        total -= sizes[index]
    return used


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for all pieces, given the number of pieces of each length.

    Each row (length, first, count, sequence, offset) puts the pieces ``first`` to
    ``first + count - 1`` of a length into as many sequences from ``sequence`` on.
    """
    places: list[tuple[int, int, int, int, int]] = []
    taken: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def put(length: int, count: int, sequence: int, room: int) -> None:
        places.append((length, taken[length], count, sequence, capacity - room))
        taken[length] += count

    # Long pieces in groups of equal cardinality: runs (length, count), and the size they are rounded up to.
    long = sorted(((length, count) for length, count in counts.items() if length > capacity * SHORT), reverse=True)
    share = -(-sum(count for _, count in long) // GROUPS)
    groups: list[list[list[int]]] = []
    space = 0
    for length, count in long:
        while count:
            if not space:
                groups.append([])
                space = share
            part = min(count, space)
            groups[-1].append([length, part])
            count, space = count - part, space - part
    sizes = [group[0][0] for group in groups]
    left = [sum(count for _, count in group) for group in groups]

    sequences = 0
    for largest in range(len(groups)):
        while left[largest]:
            left[largest] -= 1
            used = _fullest(sizes[largest:], left[largest:], capacity - sizes[largest])
            left[largest] += 1
            used[0] += 1
            times = min(left[largest + index] // number for index, number in used.items())
            # Substitute actual pieces: runs of sequences that hold the same lengths.
            runs = [(sequences, times, capacity)]
            for index, number in used.items():
                left[largest + index] -= number * times
                group = groups[largest + index]
                for _ in range(number):
                    filled = []
                    for sequence, count, room in runs:
                        while count:
                            length, available = group[0]
                            part = min(count, available)
                            put(length, part, sequence, room)
                            filled.append((sequence, part, room - length))
                            sequence, count = sequence + part, count - part
                            group[0][1] -= part
                            if not group[0][1]:
                                group.pop(0)
                    runs = filled
            for sequence, count, room in runs:
                gaps[room].append((sequence, count))
            sequences += times

    for length, count in sorted(((length, count) for length, count in counts.items()
                                 if length <= capacity * SHORT), reverse=True):
        while count:
            room = next((room for room in range(length, capacity + 1) if gaps[room]), None)
            if room is None:
                room, opened = capacity, -(-count // (capacity // length))
                gaps[room].append((sequences, opened))
                sequences += opened
            sequence, available = gaps[room].pop()
            part = min(count, available)
            put(length, part, sequence, room)
            gaps[room - length].append((sequence, part))
            if part < available:
                gaps[room].append((sequence + part, available - part))
            count -= part
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def _place(batches: Iterator[pa.RecordBatch], places) -> Iterator[pa.RecordBatch]:
    """Look up the sequence and offset of numbered pieces."""
    length, first, _, sequence, offset = places.value.T
    known = (length << 45) + first
    for batch in batches:
        number = np.asarray(batch.column("number"))
        at = np.searchsorted(known, (np.asarray(batch.column("length")) << 45) + number, "right") - 1
        columns = {name: batch.column(name) for name in batch.schema.names if name != "number"}
        yield pa.record_batch({**columns, "sequence_id": pa.array(sequence[at] + number - first[at]),
                               "offset": pa.array(offset[at])})


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack all documents into few sequences of up to ``capacity`` tokens.

    Returns a row for each piece: the id, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there).
    Each document ends with token 0, so a null or empty text is one piece of one token. Only
    documents longer than a sequence are cut. Rows with null or repeated ids are packed like
    others. ``tokenizer_path`` is a tokenizer file, read on the driver; the tokenizer must
    ignore the case of letters and white space. Other columns are ignored.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    fields = f"id {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = saved(texts.mapInArrow(partial(_pieces, definition=definition, capacity=capacity), fields)
                   .withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(NUMBERING_PARTS))))

    parts = pieces.groupBy("length", "part").count()
    totals = {row["length"]: row["total"]
              for row in parts.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    places = spark.sparkContext.broadcast(plan(totals, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece", "ids_crc32"))
    numbered = (pieces.withColumn("within", within).join(before, ["length", "part"])
                .select("id", "piece", "start", "length", "ids_crc32",
                        (F.col("before") + F.col("within") - 1).cast("long").alias("number")))
    return (numbered.mapInArrow(partial(_place, places=places), f"{fields}, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))


def pack_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)
