"""Reproducible shuffle of a corpus into shards by a Feistel permutation of row numbers.

Rows are numbered without gaps, and a keyed permutation of these numbers says where each
row goes: its remainder by the number of shards is the shard, the quotient the slot. The
permutation is computed from the number alone, so any row can be found without a sort.

The Feistel network works on pairs (left, right) of a grid a little larger than the
table. Numbers that fall outside the table are permuted again until they are inside
(cycle walking), which keeps the mapping one to one.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.rows import column, free_name

# Groups in which rows are numbered; each is sorted by one task.
NUMBERING_GROUPS = 4096
ROUNDS = 4
# Longest walk: a grid has at most 2 * sqrt(rows) + 1 places outside the table, so the
# chance of a longer one is below 10 ** -30 for any table.
LONGEST_WALK = 64


def permuted(number: Column, rows: int, key: int) -> Column:
    """The place of a row number in ``0 .. rows - 1`` after the shuffle named by ``key``."""
    height = isqrt(max(rows - 1, 0)) + 1
    width = -(-max(rows, 1) // height)

    def scrambled(place: Column) -> Column:
        def step(pair: Column, turn: Column) -> Column:
            left = F.pmod(pair["left"] + F.pmod(F.xxhash64(F.lit(key), turn, pair["right"]), F.lit(height)),
                          F.lit(height))
            right = F.pmod(pair["right"] + F.pmod(F.xxhash64(turn, F.lit(key), left), F.lit(width)), F.lit(width))
            return F.struct(left.alias("left"), right.alias("right"))

        start = F.struct(F.floor(place / width).cast("long").alias("left"), (place % width).alias("right"))
        return F.aggregate(F.array(*[F.lit(turn) for turn in range(ROUNDS)]), start, step,
                           lambda pair: pair["left"] * width + pair["right"])

    walked = F.aggregate(F.sequence(F.lit(2), F.lit(LONGEST_WALK)), scrambled(number),
                         lambda place, _: F.when(place < rows, place).otherwise(scrambled(place)))
    return F.when(walked < rows, walked).otherwise(F.raise_error(F.lit("the walk did not end")).cast("long"))


def assign_shards(rows: DataFrame, shards: int, key: int = 0, id_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    Shards differ by at most one row. The result depends on the ids, the number of shards
    and ``key``, not on the order or files of the table. Rows with a null or repeated id
    are placed too; rows that are equal in all columns are interchangeable. Columns named
    ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    # Maps have no hash of their own.
    content = [F.xxhash64(*[F.to_json(column(field.name)) if "map<" in field.dataType.simpleString() else
                            column(field.name) for field in rows.schema])]
    spare = free_name(rows)
    grouped = rows.withColumn(spare, F.pmod(F.xxhash64(column(id_col), *content), F.lit(NUMBERING_GROUPS)))
    sizes = grouped.groupBy(spare).count().collect()
    starts, total = {}, 0
    for group, count in sorted(map(tuple, sizes)):
        starts[group] = total
        total += count
    offsets = F.lit([starts.get(group, 0) for group in range(NUMBERING_GROUPS)]).cast("array<bigint>")
    within = F.row_number().over(Window.partitionBy(spare).orderBy(column(id_col), *content))
    number = F.get(offsets, F.col(spare).cast("int")) + within - 1
    return (grouped.withColumn(spare, number.cast("long"))
            .withColumn(spare, permuted(F.col(spare), total, key))
            .withColumns({"shard": (F.col(spare) % shards).cast("int"),
                          "slot": F.floor(F.col(spare) / shards).cast("long")})
            .drop(spare))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of all documents with equal row counts, and each text's size and checksum."""
    text = F.coalesce("text", F.lit(""))
    documents = (spark.read.parquet(f"{sf_dir}/documents.parquet")
                 .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32")))
    return (assign_shards(documents, 8)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
