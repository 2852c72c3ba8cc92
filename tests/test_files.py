"""Reading landed text files: line ends, order across splits, archives."""

from __future__ import annotations

import io
import os
import tarfile
from feedlake.sources.files import read_landed_text


def test_read_landed_text(spark, scratch_dir):
    # Made-up deliveries: CRLF ends, a lone CR inside a value, a final Ctrl-Z line.
    a = os.path.join(scratch_dir, "A_20260101.txt")
    with open(a, "wb") as f:
        f.write(b"H|20260101\r\n1|x\ry\r\n2|z\r\n\x1a")
    b = os.path.join(scratch_dir, "B_20260102.txt")
    with open(b, "wb") as f:
        f.write("".join(f"{i}|{'v' * (i % 7)}\n" for i in range(1, 3001)).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_landed_text(spark, [a, b], "TEST").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(os.path.basename(r.file_path), r.line_no): r.line for r in rows}
    assert got[("A_20260101.txt", 1)] == "H|20260101"
    assert got[("A_20260101.txt", 2)] == "1|x\ry"
    assert got[("A_20260101.txt", 4)] == "\x1a"
    assert len([k for k in got if k[0] == "B_20260102.txt"]) == 3000
    assert all(got[("B_20260102.txt", i)] == f"{i}|{'v' * (i % 7)}" for i in range(1, 3001))
