"""Landed text lines: the latest delivery of each file, and envelope roles by position.

``feed_lines`` holds every line of every delivery; a file re-landed under the
same path repeats its lines with a newer ``landed_ts`` and a few deliveries are
listed twice. All line-level jobs start from :func:`latest_lines`.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F

from feedlake.functions.text import EOF_MARK, strip_line_end


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Identical rows once.

    Rows are dealt out by file and line number before they are compared. Else each task would
    first hold the distinct rows of all it reads, which may be a large part of the table.
    """
    return lines.repartition("file_path", "line_no").dropDuplicates()


def latest_deliveries(feed_lines: DataFrame) -> DataFrame:
    """``file_path`` and ``landed_ts`` of each file's latest delivery."""
    return feed_lines.groupBy("file_path").agg(F.max("landed_ts").alias("landed_ts"))


def latest_lines(feed_lines: DataFrame, strip_cr: bool = True, persist: bool = False,
                 deliveries: DataFrame | None = None, latest: DataFrame | None = None) -> DataFrame:
    """Each file at its latest ``landed_ts``, identical rows once, one trailing CR removed.

    ``deliveries`` is the whole line table when ``feed_lines`` is a subset of
    it: a path's latest delivery is then judged over every row landed at that
    path, whichever feed they name. ``latest`` are stored results of
    :func:`latest_deliveries`, of all files or of those to read.

    The per-file maximum is a small aggregate (one row per file); the semi join
    lets adaptive execution broadcast it once measured, so the large line table
    is not shuffled by file, where one huge file would land in one task. The
    de-duplication shuffles by line number too, which spreads even a huge file.

    With ``persist`` the result is kept (memory, spilling to disk) for jobs
    that read it from several branches; lost blocks are recomputed from
    lineage if an executor goes away.
    """
    if latest is None:
        latest = latest_deliveries(feed_lines if deliveries is None else deliveries)
    lines = distinct_lines(feed_lines.join(latest, ["file_path", "landed_ts"], "left_semi"))
    if strip_cr:
        lines = lines.withColumn("line", strip_line_end(F.col("line")))
    return lines.persist(StorageLevel.MEMORY_AND_DISK) if persist else lines


def envelope_bounds(lines: DataFrame, drop_all_eof_marks: bool = False) -> DataFrame:
    """Per file: the end-of-file mark line, the first (header) and last (trailer) line numbers.

    A last line equal to U+001A is the end-of-file mark (``z_no``). With
    ``drop_all_eof_marks`` every line equal to U+001A is set aside instead.
    Of the remaining lines the first is the header and the last the trailer;
    a one-line file has no trailer.

    One aggregate pass over the lines: the trailer of a file ending in a mark
    is the greatest other line, which is the greatest non-mark line when the
    file holds one mark, and the line before the mark when its numbers are
    contiguous.
    """
    mark = F.col("line") == EOF_MARK
    no = F.col("line_no")
    plain_no = F.when(~mark, no)
    # Only numbers and flags: a group's text would be found by sorting all lines.
    agg = (lines.groupBy("file_path")
           .agg(F.min("line_no").alias("_first"), F.max("line_no").alias("_last"),
                F.max_by(mark, no).alias("_ends_marked"), F.count("*").alias("_n"), F.count_if(mark).alias("_marks"),
                F.min(plain_no).alias("_first_plain"), F.max(plain_no).alias("_last_plain")))
    if drop_all_eof_marks:
        hdr, trl, z = F.col("_first_plain"), F.col("_last_plain"), F.lit(None).cast("bigint")
    else:
        ends_marked = F.col("_ends_marked")
        contiguous = F.col("_n") == F.col("_last") - F.col("_first") + 1
        z = F.when(ends_marked, F.col("_last"))
        hdr = F.when(ends_marked & (F.col("_n") == 1), F.lit(None)).otherwise(F.col("_first"))
        trl = (F.when(~ends_marked, F.col("_last"))
               .when(F.col("_marks") == 1, F.col("_last_plain"))
               .when(contiguous, F.col("_last") - 1)
               .otherwise(F.col("_last_plain")))
    bounds = agg.select("file_path", hdr.cast("bigint").alias("hdr_no"), trl.cast("bigint").alias("trl_no"),
                        z.alias("z_no"))
    return bounds.withColumn("trl_no", F.when(F.col("trl_no") != F.col("hdr_no"), F.col("trl_no")))


def envelope_texts(lines: DataFrame, drop_all_eof_marks: bool = False, bounds: DataFrame | None = None) -> DataFrame:
    """Per file: its feed and the texts of its header and trailer.

    The two lines are found by number first, so that no other line's text is compared.
    ``bounds`` are as in :func:`with_roles`.
    """
    def text(role: str) -> Column:
        return F.max(F.when(F.col("role") == role, F.col("line")))
    # With the end-of-file marks, as a file may hold nothing else.
    ends = with_roles(lines, drop_all_eof_marks, bounds=bounds).where(F.col("role") != "D")
    return ends.groupBy("file_path").agg(F.min("feed_cd").alias("feed_cd"), text("H").alias("hdr_line"),
                                         text("T").alias("trl_line"))


def with_roles(lines: DataFrame, drop_all_eof_marks: bool = False, persist: bool = False,
               bounds: DataFrame | None = None) -> DataFrame:
    """Tag each line ``H`` (header), ``D`` (data), ``T`` (trailer) or ``Z`` (end-of-file mark).

    Position decides, never text: a data line equal to the trailer stays ``D``.
    With ``persist`` the tagged lines are kept for jobs whose record and
    control-value branches both read them. ``bounds`` are stored results of
    :func:`envelope_bounds` over the same files.
    """
    if bounds is None:
        bounds = envelope_bounds(lines, drop_all_eof_marks)
    no = F.col("line_no")
    role = (F.when(no == F.col("z_no"), "Z")
            .when(F.lit(drop_all_eof_marks) & (F.col("line") == EOF_MARK), "Z")
            .when(no == F.col("hdr_no"), "H")
            .when(no == F.col("trl_no"), "T")
            .otherwise("D"))
    tagged = lines.join(bounds, "file_path", "left").withColumn("role", role).drop("hdr_no", "trl_no", "z_no")
    return tagged.persist(StorageLevel.MEMORY_AND_DISK) if persist else tagged


def data_lines(lines_with_roles: DataFrame, enveloped: Column | bool) -> DataFrame:
    """Data lines: role ``D`` for header/trailer files, every line but the mark otherwise."""
    role = F.col("role")
    env = enveloped if not isinstance(enveloped, bool) else F.lit(enveloped)
    return lines_with_roles.where(F.when(env, role == "D").otherwise(role != "Z"))
