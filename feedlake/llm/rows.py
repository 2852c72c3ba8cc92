"""Helpers for tables: new columns from Arrow functions, and joins with aggregates on frequent keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.llm.words import slices


def column(name: str) -> Column:
    """The column of exactly this name, which may hold dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(table: DataFrame) -> str:
    """A name that no column of the table has."""
    return "_" * (max(map(len, table.columns), default=0) + 1)


def with_columns(table: DataFrame, added: str, function: Callable[[pa.Array], dict[str, pa.Array]],
                 text_col: str = "text") -> DataFrame:
    """Append the columns ``added`` (a DDL schema) that ``function`` makes from a slice of texts.

    All columns pass through, so rows need no key. Columns that have one of the new names
    are replaced; the text column itself may be among them.
    """
    new = T.StructType.fromDDL(added)
    kept = [name for name in table.columns if name == text_col or name not in new.names]
    source = table.select(column(text_col).cast("string").alias("text"),
                          F.struct(*map(column, kept)).alias("row"))
    output = T.StructType([T.StructField("row", source.schema["row"].dataType), *new.fields])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = function(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("row"), *[columns[name] for name in new.names]],
                                                 ["row", *new.names])

    made = source.mapInArrow(apply, output)
    return made.select(*[F.col("row")[name].alias(name) for name in kept if name not in new.names], *new.names)


def apart(totals: DataFrame, key: str) -> DataFrame:
    """Have an aggregate by ``key`` (a whole number) shuffled once more before it is joined on that key.

    Joined where it was computed, it would tie all rows of a frequent key to one task. After
    a shuffle of its own, adaptive execution can split the other side and repeat this one.
    """
    return totals.withColumn(key, F.coalesce(key, F.lit(0)))
