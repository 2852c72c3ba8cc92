"""Known licences found by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, copyright lines and
spelling. The canonical form removes these differences, so equal digests mean the same
licence. A document is looked up as a whole, and each of its lines as a licence notice.
"""

from __future__ import annotations

import json
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that count as equal: the first is written as the second.
SPELLINGS = [
    ("licence", "license"), ("sub license", "sublicense"), ("acknowledgement", "acknowledgment"),
    ("authoris", "authoriz"), ("recognis", "recogniz"), ("organis", "organiz"), ("utilis", "utiliz"),
    ("favour", "favor"), ("behaviour", "behavior"), ("fulfil ", "fulfill "), ("whilst", "while"),
    ("non commercial", "noncommercial"), ("copyright owner", "copyright holder"), ("per cent", "percent"),
    ("https ", "http "),
]

# Notices by the SPDX name of their licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]


def read_texts() -> list[tuple[str, str]]:
    """Whole licence texts by SPDX name, with and without each usual title and the appendix on how to apply them.

    The text of a GNU licence does not say whether later versions apply too; it has the name ending in ``-only``.
    """
    texts = []
    for line in files("feedlake.llm").joinpath("known_licenses.jsonl").read_text("utf-8").splitlines():
        entry = json.loads(line)
        for title in ["", *entry.get("titles", [])]:
            for appendix in {"", entry.get("appendix", "")}:
                texts.append((entry["license"], f"{title}\n\n{entry['text']}\n\n{appendix}".strip()))
    return texts


KNOWN_LICENSES = NOTICES + read_texts()

# What a copyright notice has after the word, and licence wording has not.
_YEAR = r"(?:\d{4}|[<\[{(]?(?:yyyy|year|dates?)\b)"
_MARK = rf"(?:\(c\)|©|{_YEAR})"
# Notices and addresses inside licence texts. They go wherever they stand, as lines may break around them.
_INNER_NOTICES = (
    r"copyright\s+(?:(?:\(c\)|©)\s+)?(?:[\d,\s-]+"
    r"(?:(?:free\s+software\s+foundation|unicode),?\s+inc|the\s+perl\s+foundation)\b"
    r"|[<\[{]?(?:year|yyyy|19yy|19xx|_{4,})[>\]}]?,?\s+"
    r"(?:[<\[{]?name\s+of\s+(?:author|copyright\s+owner)|your\s+name|_{4,})\b)"
    r"|\b(?:51\s+franklin|59\s+temple|675\s+mass)\s[^<]{0,70}?\busa\b|\ball\s+rights\s+reserved\b")
_NOTICE_LINE = (rf"(?m)^[^\p{{L}}\p{{N}}\n]*(?:©|\(c\)[ \t]*(?:copyright\b|{_YEAR})"
                rf"|(?:portions )?copyright\b[^\p{{L}}\p{{N}}\n]*{_MARK}).*$")


def _spelled(text: Column, spellings: list[tuple[str, str]]) -> Column:
    return reduce(lambda form, pair: F.replace(form, F.lit(pair[0]), F.lit(pair[1])), spellings, text)


def canonical_lines(text: Column) -> Column:
    """Lines of a text in canonical form, without empty lines and copyright notices."""
    plain = F.regexp_replace(F.lower(text), _INNER_NOTICES, " ")
    plain = F.regexp_replace(plain, _NOTICE_LINE, "")
    plain = _spelled(F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " "), SPELLINGS)
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def text_digest(lines: Column) -> Column:
    """Digest of a whole text given as canonical lines; null where nothing is left of it."""
    # Spellings of two words may have stood on two lines.
    text = _spelled(F.array_join(lines, " "), [pair for pair in SPELLINGS if " " in pair[0]])
    return F.when(F.size(lines) > 0, F.md5(text))


def find_licenses(documents: DataFrame, known: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The id, ``text_digest``, ``text_licenses`` and ``notice_licenses`` of every document.

    ``known`` has ``license`` and ``text``. ``text_licenses`` holds the licences whose text
    is the whole document, ``notice_licenses`` those whose text is one of its lines; both
    are sorted, and empty where there is none. A null text, or one without letters and
    digits, has a null digest. Rows that share an id, or have none, share their licences.
    """
    digests = (known.select("license", text_digest(canonical_lines(F.col("text"))).alias("digest"))
               .where("digest IS NOT NULL").distinct())
    texts = (documents.select(F.col(id_col).alias("id"), canonical_lines(F.col(text_col)).alias("lines"))
             .select("id", text_digest(F.col("lines")).alias("text_digest"),
                     F.array_distinct(F.transform("lines", F.md5)).alias("notices")))
    whole = F.array(F.struct(F.lit(True).alias("whole"), F.col("text_digest").alias("digest")))
    single = F.transform("notices", lambda digest: F.struct(F.lit(False).alias("whole"), digest.alias("digest")))
    found = (texts.select("id", F.explode(F.concat(whole, single)).alias("part")).select("id", "part.*")
             .join(digests, "digest")
             .groupBy(F.col("id").alias("found_id"))
             .agg(F.sort_array(F.collect_set(F.when(F.col("whole"), F.col("license")))).alias("text_licenses"),
                  F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notice_licenses")))
    none = F.array().cast("array<string>")
    return (texts.select("id", "text_digest").join(found, F.col("id").eqNullSafe(F.col("found_id")), "left")
            .select(F.col("id").alias(id_col), "text_digest", F.coalesce("text_licenses", none).alias("text_licenses"),
                    F.coalesce("notice_licenses", none).alias("notice_licenses")))


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_licenses(documents, spark.createDataFrame(KNOWN_LICENSES, "license string, text string"))
