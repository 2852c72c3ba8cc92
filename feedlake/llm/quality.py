"""Quality rules on word counts, repetition and how well a text compresses.

Zstandard shrinks repetitive text far more than prose, and noise hardly at all. Short texts
compress worse than long ones, so the band of accepted ratios depends on the length. Fixed
chunks, and the last bytes of a text as one more, are measured as well: they find a long
text that is repetitive or noise in parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.rows import with_columns
from feedlake.llm.words import IS_SPACE, SEPARATORS, Words, covered, mix

# Least length in bytes, and the least and greatest accepted ratio of compressed to original size.
# Clean English and Spanish prose of these lengths lies well inside; templated lines and base64 do not.
BANDS = [
    (0, 0.0, 9.0),
    (128, 0.4, 1.0),
    (384, 0.38, 0.85),
    (512, 0.35, 0.78),
    (1024, 0.28, 0.72),
    (2048, 0.24, 0.65),
    (8192, 0.2, 0.6),
]
# The same for scripts of several bytes a character: ideographs compress less, small alphabets more.
WIDE_BANDS = [
    (0, 0.0, 9.0),
    (128, 0.2, 1.1),
    (512, 0.18, 0.95),
    (1024, 0.18, 0.85),
    (2048, 0.15, 0.73),
    (8192, 0.12, 0.65),
]
# Bytes a character from which a text counts as one of these scripts.
WIDE = 1.5
CHUNK_BYTES = 4096
CHUNK_BAND = (0.24, 0.65)
WIDE_CHUNK_BAND = (0.15, 0.7)
# Share of a text's chunks that may lie outside their band.
BAD_CHUNKS = 0.2
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True
_SPACES = SEPARATORS.decode()

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "zstd_ratio double, bad_chunks double")


def repeated_words(words: Words, size: int = 5) -> np.ndarray:
    """Which words lie in a window of ``size`` words that occurs twice or more in their text."""
    at, hashes = words.windows(size)
    if not len(at):
        return np.zeros(len(words), bool)
    _, place, counts = np.unique(mix(hashes + words.row[at].astype(np.uint64)), return_inverse=True,
                                 return_counts=True)
    return covered(len(words), at[counts[place] > 1], size)


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(np.diff(np.append(0, np.cumsum(flags))[bounds]))


def measure(texts: pa.Array) -> dict[str, pa.Array]:
    """The measures of each text; a null is an empty text."""
    words = Words(texts)
    letters = ~IS_SPACE[words.bytes] & ((words.bytes & 0xC0) != 0x80)
    packer = zstandard.ZstdCompressor(level=3)
    dup_lines, ratios, bad = [], [], []
    for text in texts:
        text = text.as_py() or ""
        lines = [line for line in text.split("\n") if line.strip(_SPACES)]
        dup_lines.append(len(lines) - len(set(lines)))
        data = text.encode()
        ratios.append(len(packer.compress(data)) / len(data) if data else 1.0)
        chunks = [data[at: at + CHUNK_BYTES] for at in range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)]
        if chunks and len(data) % CHUNK_BYTES:
            chunks.append(data[-CHUNK_BYTES:])
        band = WIDE_CHUNK_BAND if len(data) >= WIDE * len(text) else CHUNK_BAND
        low, high = (limit * CHUNK_BYTES for limit in band)
        outside = sum(not low <= len(packer.compress(chunk)) <= high for chunk in chunks)
        bad.append(outside / len(chunks) if chunks else 0.0)
    return {
        "n_words": pa.array(np.diff(words.first)),
        "word_chars": _per_text(letters, words.offsets),
        "n_symbols": _per_text(_IS_SYMBOL[words.bytes], words.offsets),
        "n_dup_lines": pa.array(dup_lines, pa.int64()),
        "n_repeat_words": _per_text(repeated_words(words), words.first),
        "zstd_ratio": pa.array(ratios, pa.float64()),
        "bad_chunks": pa.array(bad, pa.float64()),
    }


def _inside(length: Column, bands: list[tuple[int, float, float]]) -> Column:
    """Whether the ratio lies in the band of the text's length."""
    inside = F.lit(False)
    for least, low, high in bands:
        inside = F.when(length >= least, F.col("zstd_ratio").between(low, high)).otherwise(inside)
    return inside


def judge_quality(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every row.

    ``base_failed``: under 10 words, or over a fifth of them in repeated five-word windows.
    ``kept``: neither that nor a compression ratio outside its band. A null or empty text
    has no words and fails. Columns with the new names are replaced.
    """
    length = F.octet_length(F.coalesce(F.col(text_col), F.lit("")))
    inside, inside_wide = (_inside(length, bands) for bands in (BANDS, WIDE_BANDS))
    inside = F.when(length >= WIDE * F.length(F.coalesce(F.col(text_col), F.lit(""))), inside_wide).otherwise(inside)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (with_columns(documents.drop("base_failed", "kept"), MEASURES, measure, text_col)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & inside & (F.col("bad_chunks") <= BAD_CHUNKS)))


def measure_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return judge_quality(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "base_failed", "kept", "zstd_ratio", "bad_chunks")
