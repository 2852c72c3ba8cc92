"""Record framing: envelope roles, control-character scrubbing, stitching of records
broken over several lines, and quarantine of wrong-shaped lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlake import spec as S
from feedlake.functions.paths import country_folder
from feedlake.functions.text import DEFAULT_CONTROL_REPLACEMENTS, replace_each, scrub
from feedlake.operators.ordering import BLOCK_LINES, running_sum_before
from feedlake.operators.quoted import record_lines
from feedlake.sources.lines import data_lines, latest_lines, with_roles
from feedlake.tables import Lake, feed_codes, lines_of


def envelope_roles(lines: DataFrame) -> DataFrame:
    """``(file_path, line_no, role)`` of header/trailer deliveries."""
    return with_roles(lines).select("file_path", "line_no", "role")


def tag_envelope_lines(spark: SparkSession, root: str) -> DataFrame:
    """Tag each line of header/trailer deliveries as H, D, T or Z by position."""
    lake = Lake(spark, root)
    feeds = feed_codes(lake.feed_specs, F.col("ctl_mode_cd") == "HT")
    return envelope_roles(latest_lines(lines_of(lake, feeds), deliveries=lake.feed_lines))


def scrub_lines(lines: DataFrame, rules=DEFAULT_CONTROL_REPLACEMENTS) -> DataFrame:
    """Replace control characters per ``rules``; ``changed`` marks lines that differ."""
    cleaned = scrub(F.col("line"), rules)
    return lines.select("file_path", "line_no", cleaned.alias("line"), (cleaned != F.col("line")).alias("changed"))


def scrub_control_chars(spark: SparkSession, root: str) -> DataFrame:
    """The default control-character set in every landed line becomes spaces."""
    return scrub_lines(latest_lines(Lake(spark, root).feed_lines))


def scrub_by_rules(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace characters by the rules of each line's feed and country, in ``rule_no`` order.

    The rules are a small registry. Feeds and countries with the same rules share one
    expression, so each line passes through the replacements of its own rules only.
    """
    ordered: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for rule in sorted(rules.collect(), key=lambda rule: rule["rule_no"]):
        ordered.setdefault((rule["feed_cd"], rule["ctry_cd"]), []).append((rule["chars"], rule["replacement"]))
    sets = sorted({tuple(steps) for steps in ordered.values()})
    owners = lines.sparkSession.createDataFrame(
        [(feed, country, sets.index(tuple(steps))) for (feed, country), steps in ordered.items()],
        "feed_cd string, _ctry string, _set int")
    line = cleaned = F.col("line")
    for number, steps in enumerate(sets):
        cleaned = F.when(F.col("_set") == number,
                         reduce(lambda text, step: replace_each(text, *step), steps, line)).otherwise(cleaned)
    return (lines.withColumn("_ctry", country_folder(F.col("file_path")))
            .join(F.broadcast(owners), ["feed_cd", "_ctry"], "left")
            .select("file_path", "line_no", cleaned.alias("line"), (cleaned != line).alias("changed")))


def scrub_by_feed_rules(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines with unwanted characters replaced by the rules set for each feed and country."""
    lake = Lake(spark, root)
    return scrub_by_rules(latest_lines(lake.feed_lines), lake.char_rules)


def stitch(data: DataFrame, measure, capacity, block_lines: int = BLOCK_LINES,
           keep: tuple[str, ...] | None = None) -> DataFrame:
    """Join lines into records until each record's measure reaches ``capacity``.

    ``measure`` is a per-line amount (separators in a line, or its length plus
    one) and ``capacity`` the per-file amount of one whole record. A record
    starts at a line and takes following lines while below capacity, so when
    every record closes exactly, a line's record is ``floor(measure before it /
    capacity)``. A record above capacity is marked ``overflow``; it fails its
    whole file, which callers drop or report per file.

    The running sum is computed per block of consecutive lines plus block
    offsets (see :func:`running_sum_before`), so no file is gathered into one
    task. Returns ``(file_path, first_line_no, n_lines, record, overflow, ...)``, the
    last being the columns in ``keep`` (else all others); each of them is shuffled with
    every line.
    """
    columns = data.columns if keep is None else ["file_path", "line_no", "line", *keep]
    df = data.select(*columns, measure.alias("_m"), capacity.alias("_cap"))
    df = running_sum_before(df, "_m", "_before", block_lines=block_lines, ties="line")
    df = df.withColumn("_rec", F.when(F.col("_cap") > 0, F.floor(F.col("_before") / F.col("_cap")))
                       .otherwise(F.col("line_no")))
    return _joined(df, columns, F.sum("_m") > F.first("_cap"))


def stitch_quoted(data: DataFrame, fields) -> DataFrame:
    """Join lines of quoted CSV into records of ``fields`` cells (see :mod:`feedlake.operators.quoted`).

    A quoted cell may go on in later lines. Returns the columns of :func:`stitch`.
    """
    df = running_sum_before(record_lines(data, fields), "begins", "_before", ties="line")
    return _joined(df.withColumn("_rec", F.col("_before") + F.col("begins")), data.columns, F.max("over"))


def _joined(df: DataFrame, columns: list[str], overflow) -> DataFrame:
    """One row per file and ``_rec``: its lines joined by spaces."""
    keep = [c for c in columns if c not in ("file_path", "line_no", "line")]
    return (df.groupBy("file_path", "_rec")
            .agg(F.min("line_no").alias("first_line_no"),
                 F.count("*").cast("int").alias("n_lines"),
                 F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                                          lambda x: x["line"]), " ").alias("record"),
                 overflow.alias("overflow"),
                 *[F.first(c).alias(c) for c in keep])
            .drop("_rec"))


def drop_failed_files(records: DataFrame) -> DataFrame:
    """Records of files in which no record overflowed."""
    failed = records.groupBy("file_path").agg(F.max("overflow").alias("_failed"))
    return records.join(failed.where(~F.col("_failed")).select("file_path"), "file_path", "left_semi")


def delimited_records(data: DataFrame) -> DataFrame:
    """Stitch delimited data lines (with ``layout_cd`` and ``n_fields``) into records."""
    seps = S.field_count(F.col("line"), F.col("layout_cd")) - 1
    return stitch(data, seps, F.col("n_fields") - 1)


def fixed_records(data: DataFrame) -> DataFrame:
    """Stitch fixed-width data lines (with ``rec_len``) into records of that length."""
    return stitch(data, F.length("line") + 1, F.col("rec_len") + 1)


def _shaped_lines(lake: Lake, condition, drop_all_eof_marks: bool = False, envelope=None) -> DataFrame:
    specs = S.feed_shape(lake.feed_specs, lake.feed_fields)
    feeds = feed_codes(specs, condition)
    meta = specs.where(F.col("feed_cd").isin(feeds)).select(
        "feed_cd", "layout_cd", "ctl_mode_cd", "n_fields", "rec_len", "implied_dec_flg", "skip_malformed_flg",
        "hash_fld_nm", "error_limit", "waivers", "file_id", "load_type_cd", "hdr_ind", "trl_ind")
    lines = with_roles(latest_lines(lines_of(lake, feeds), deliveries=lake.feed_lines), drop_all_eof_marks)
    lines = lines.join(F.broadcast(meta), "feed_cd")
    enveloped = F.col("ctl_mode_cd") == "HT" if envelope is None else F.lit(envelope)
    return data_lines(lines, enveloped)


def stitch_broken_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Repair delimited records broken by embedded newlines."""
    lake = Lake(spark, root)
    data = _shaped_lines(lake, F.col("layout_cd").isin(*S.DELIMITED_LAYOUTS) & ~F.col("skip_malformed_flg"))
    recs = delimited_records(data.select("file_path", "line_no", "line", "layout_cd", "n_fields"))
    return drop_failed_files(recs).select("file_path", "first_line_no", "n_lines", "record")


def stitch_broken_fixed_width(spark: SparkSession, root: str) -> DataFrame:
    """Repair fixed-width records broken by embedded newlines."""
    lake = Lake(spark, root)
    data = _shaped_lines(lake, F.col("layout_cd").isin(*S.FIXED_LAYOUTS), drop_all_eof_marks=True, envelope=True)
    recs = fixed_records(data.select("file_path", "line_no", "line", "rec_len"))
    return drop_failed_files(recs).select("file_path", "first_line_no", "n_lines", "record")


def quarantine(data: DataFrame) -> DataFrame:
    """Data lines whose field count differs from the declared count, kept whole."""
    n = S.field_count(F.col("line"), F.col("layout_cd"))
    return (data.withColumn("_n", n).where(F.col("_n") != F.col("n_fields"))
            .select("file_path", "line_no", F.col("line").alias("dump_record"),
                    F.when(F.col("_n") < F.col("n_fields"), "SHORT").otherwise("LONG").alias("reason")))


def quarantine_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Set aside wrong-shaped data lines of skip-mode feeds."""
    lake = Lake(spark, root)
    data = _shaped_lines(lake, F.col("skip_malformed_flg"), envelope=True)
    return quarantine(data)


class PreprocessorError(RuntimeError):
    """A feed's preprocessor hook failed; the load of that feed fails with it."""


def with_preprocessor(lines: DataFrame, hooks: dict, default=scrub_lines) -> DataFrame:
    """Run each feed's hook over its lines instead of the built-in cleansing.

    ``hooks`` maps feed codes to functions from a lines frame
    ``(file_path, line_no, line)`` to a frame of the same shape. Feeds without
    a hook get ``default``. A hook that cannot be planned raises
    :class:`PreprocessorError`; one that fails while running fails the action
    that loads its output.
    """
    cols = ["file_path", "line_no", "line"]
    hooked = sorted(hooks)
    parts = [default(lines.where(~F.col("feed_cd").isin(hooked) if hooked else F.lit(True)))
             .select(*cols, F.lit("builtin").alias("preprocessor"))]
    for feed in hooked:
        fn = hooks[feed]
        try:
            out = lines.where(F.col("feed_cd") == feed).select(*cols).transform(fn).select(*cols)
        except Exception as exc:
            raise PreprocessorError(f"preprocessor of {feed} failed: {exc}") from exc
        parts.append(out.withColumn("preprocessor", F.lit(getattr(fn, "__name__", "hook"))))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def fixed_to_bel_hook(decls_by_feed: DataFrame):
    """A hook converting fixed-width data lines to U+0007-delimited text (headers and
    trailers pass unchanged)."""
    from feedlake.operators.parsing import fixed_to_delimited

    def fixed_to_bel(lines: DataFrame) -> DataFrame:
        roles = with_roles(lines.withColumn("feed_cd", F.lit("_")), drop_all_eof_marks=True)
        # One declaration row (the feed's own), so the join adds its columns to each line.
        j = roles.join(F.broadcast(decls_by_feed), how="inner")
        return j.select("file_path", "line_no",
                        F.when(F.col("role") == "D", fixed_to_delimited(F.col("line"), F.col("decls")))
                        .otherwise(F.col("line")).alias("line"))
    return fixed_to_bel


def apply_preprocessor_hook(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines after each feed's preprocessor: fixed-width feeds marked for conversion
    are turned into U+0007-delimited text by their hook; other feeds get the built-in
    control-character cleansing."""
    from feedlake.operators.parsing import field_meta

    lake = Lake(spark, root)
    meta = field_meta(lake.feed_specs, lake.feed_fields)
    hooks = {}
    for feed in feed_codes(lake.feed_specs, F.col("layout_cd") == "FB"):
        hooks[feed] = fixed_to_bel_hook(meta.where(F.col("feed_cd") == feed).select("decls"))
    return with_preprocessor(latest_lines(lake.feed_lines), hooks)
