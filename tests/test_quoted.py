"""Records of quoted CSV files against a reader that goes line by line; all rows are made up."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from feedlake.operators.framing import stitch_quoted
from feedlake.operators.parsing import csv_cells


def records(spark, files: dict[str, list[str]], fields: int = 3) -> dict[str, list[tuple]]:
    rows = [(path, number, line) for path, lines in files.items() for number, line in enumerate(lines, 1)]
    data = spark.createDataFrame(rows, "file_path string, line_no long, line string").repartition(3)
    found = stitch_quoted(data, F.lit(fields)).withColumn("cells", csv_cells(F.col("record"))).orderBy("first_line_no")
    result = {path: [] for path in files}
    for row in found.collect():
        result[row.file_path].append((row.first_line_no, row.n_lines, row.cells, row.overflow))
    return result


def test_stray_quotes_spoil_their_own_record_only(spark):
    good = '"1","a, b",x'
    found = records(spark, {
        "inside": [good, '2,5" pipe,x', good],
        "first": [good, '2,"5 pipe,x', good, '"3",c,x'],
        "last": [good, '2,c,"x', "3,c,x"],
        "alone": ['"', good]})
    assert found["inside"] == [(1, 1, ["1", "a, b", "x"], False), (2, 1, ["2", '5" pipe', "x"], False),
                               (3, 1, ["1", "a, b", "x"], False)]
    assert [row[2] for row in found["first"]] == [["1", "a, b", "x"], ["2", "5 pipe,x"], ["1", "a, b", "x"], ["3", "c", "x"]]
    assert [row[:2] for row in found["last"]] == [(1, 1), (2, 1), (3, 1)]
    assert found["alone"][1] == (2, 1, ["1", "a, b", "x"], False)


def test_cells_broken_over_lines(spark):
    found = records(spark, {
        "first": ['"a', 'b",1,2', "c,d,e"], "middle": ['a,"b, ""', "", 'c"" d",e', "f,g,h"],
        "last": ['a,b,"c', 'd"', "e,f,g"], "plain": ["a,b", "c,d", "e,f,g"], "over": ["a,b", "c,d,e", "f,g,h"]})
    assert found["first"] == [(1, 2, ["a b", "1", "2"], False), (3, 1, ["c", "d", "e"], False)]
    assert found["middle"] == [(1, 3, ["a", 'b, "  c" d', "e"], False), (4, 1, ["f", "g", "h"], False)]
    assert found["last"] == [(1, 2, ["a", "b", "c d"], False), (3, 1, ["e", "f", "g"], False)]
    assert found["plain"] == [(1, 2, ["a", "b c", "d"], False), (3, 1, ["e", "f", "g"], False)]
    assert [row[3] for row in found["over"]] == [True, False]
