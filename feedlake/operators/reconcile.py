"""Control totals and reconciliation: the sender's header/trailer or side-car control
values, identity checks, load guards and merged multi-part deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedlake import spec as S
from feedlake.functions.paths import base_name, country_folder, is_control_file, name_date, name_date8
from feedlake.operators.ordering import running_sum_before
from feedlake.operators.parsing import slice_fields
from feedlake.operators.reports import waive
from feedlake.sources.lines import envelope_texts, latest_lines, with_roles
from feedlake.tables import Lake, feed_codes, lines_of


def envelope_meta(specs: DataFrame, fields: DataFrame) -> DataFrame:
    """Per feed: header (HR) and trailer (FR) declarations ordered by field number."""
    def decls(role):
        return (fields.where(F.col("record_role") == role).groupBy("file_id")
                .agg(F.array_sort(F.collect_list(F.struct("fld_no", "fld_nm", "start_pos", "end_pos", "fld_scale")))
                     .alias(f"{role.lower()}_decls")))
    return specs.join(decls("HR"), "file_id", "left").join(decls("FR"), "file_id", "left")


def envelope_fields(line: Column, layout: Column, decls: Column) -> Column:
    """Fields of a header or trailer line: by separator, or by declared positions when fixed."""
    return F.when(layout.isin(*S.FIXED_LAYOUTS), slice_fields(line, decls)).otherwise(
        S.split_fields(line, layout, layouts=tuple(S.SEPARATORS)))


def indicator_ok(value: Column, expected: Column) -> Column:
    """Trimmed indicator equals the expected one ignoring case, or both are equal numbers."""
    v = F.trim(value)
    num_v, num_e = v.try_cast("decimal(38,10)"), F.trim(expected).try_cast("decimal(38,10)")
    same_num = num_v.isNotNull() & num_e.isNotNull() & (num_v == num_e)
    return F.coalesce((F.lower(v) == F.lower(F.trim(expected))) | same_num, F.lit(False))


def whole_count(value: Column) -> Column:
    """A declared count: trimmed digits only, else null."""
    v = F.trim(value)
    return F.when(v.rlike(r"^\d+$"), v.try_cast("bigint"))


def declared_amount(value: Column, implied: Column, scale: int = 2) -> Column:
    """A declared total: blank is 0; implied-decimal digits are hundredths; else written decimal."""
    v = F.trim(value)
    shifted = F.when(v.rlike(r"^-?\d+$"), F.concat(v, F.lit(f"E-{scale}")).try_cast("decimal(38,2)"))
    written = v.try_cast("decimal(38,2)")
    return (F.when(v.isNull(), F.lit(None).cast("decimal(38,2)"))
            .when(v == "", F.lit(0).cast("decimal(38,2)"))
            .when(implied, shifted).otherwise(written))


def envelope_lines(lake: Lake, condition) -> DataFrame:
    """Header and trailer texts of each file of the feeds meeting ``condition``, with envelope
    metadata (one aggregate over the latest lines, no per-line tagging)."""
    specs = envelope_meta(lake.feed_specs, lake.feed_fields)
    feeds = feed_codes(lake.feed_specs, condition)
    texts = envelope_texts(latest_lines(lines_of(lake, feeds), deliveries=lake.feed_lines))
    return texts.join(F.broadcast(specs.where(F.col("feed_cd").isin(feeds))), "feed_cd")


def control_records(lines: DataFrame) -> DataFrame:
    """One row per file with its header and trailer values, parsed.

    ``lines`` are either per-file envelope texts (``hdr_line``, ``trl_line``)
    or lines tagged with roles, in both cases with envelope metadata. Files
    without a trailer have null count and total and ``trl_ok`` false.
    """
    if "hdr_line" in lines.columns:
        per_file = lines
    else:
        per_file = (lines.where(F.col("role").isin("H", "T")).groupBy("file_path")
                    .agg(F.max(F.when(F.col("role") == "H", F.col("line"))).alias("hdr_line"),
                         F.max(F.when(F.col("role") == "T", F.col("line"))).alias("trl_line"),
                         *[F.first(c).alias(c) for c in ("feed_cd", "layout_cd", "hdr_ind", "trl_ind",
                                                         "implied_dec_flg", "hr_decls", "fr_decls")]))
    hdr = envelope_fields(F.col("hdr_line"), F.col("layout_cd"), F.col("hr_decls"))
    trl = envelope_fields(F.col("trl_line"), F.col("layout_cd"), F.col("fr_decls"))
    has_trl = F.col("trl_line").isNotNull()
    return per_file.select(
        "file_path", "feed_cd",
        indicator_ok(F.get(hdr, 0), F.coalesce("hdr_ind", F.lit("H"))).alias("hdr_ok"),
        F.when(has_trl, indicator_ok(F.get(trl, 0), F.coalesce("trl_ind", F.lit("T")))).otherwise(False).alias("trl_ok"),
        F.try_to_timestamp(F.trim(F.get(hdr, 1)), F.lit("yyyyMMdd")).cast("date").alias("biz_dt"),
        F.trim(F.get(hdr, 2)).alias("ctry_cd"),
        F.trim(F.get(hdr, 3)).alias("src_sys_cd"),
        F.when(has_trl, whole_count(F.get(trl, 1))).alias("declared_rows"),
        F.when(has_trl, declared_amount(F.get(trl, 2), F.col("implied_dec_flg"))).alias("declared_total"))


def extract_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """The sender's control values of every header/trailer file."""
    lines = envelope_lines(Lake(spark, root), F.col("ctl_mode_cd") == "HT")
    return control_records(lines).select("file_path", "hdr_ok", "trl_ok", "biz_dt", "ctry_cd", "src_sys_cd",
                                         "declared_rows", "declared_total")


def identity_verdicts(controls: DataFrame, waivers: DataFrame, granularity: str = "day") -> DataFrame:
    """Header country against the path's country folder and header date against the file name."""
    exp_ctry = country_folder(F.col("file_path"))
    exp_dt = name_date(F.col("file_path"))
    ctry = F.coalesce(F.trim("ctry_cd"), F.lit(""))
    ctry_verdict = F.when((ctry == "") | (ctry == exp_ctry), "PASS").otherwise("FAIL")
    if granularity == "month":
        same = F.trunc("biz_dt", "month") == F.trunc(exp_dt, "month")
    else:
        same = F.col("biz_dt") == exp_dt
    date_verdict = F.when(F.coalesce(same, F.lit(False)), "PASS").otherwise("FAIL")
    return (controls.join(F.broadcast(waivers), "feed_cd", "left")
            .select("file_path", ctry_verdict.alias("ctry_verdict"),
                    waive(date_verdict, F.col("waivers"), "BIZDT").alias("date_verdict")))


def check_control_identity(spark: SparkSession, root: str, granularity: str = "day") -> DataFrame:
    """Each file's control record must name the expected country and business date."""
    lake = Lake(spark, root)
    controls = control_records(envelope_lines(lake, F.col("ctl_mode_cd") == "HT"))
    return identity_verdicts(controls, lake.feed_specs.select("feed_cd", "waivers"), granularity)


def control_file_matches(lines: DataFrame) -> DataFrame:
    """Match each data file of side-car-controlled feeds to its control line.

    ``lines`` are the latest lines of those feeds. A data file takes the first
    control line (by control path, then line) of a control file of the same
    feed, country folder and date whose first field, trimmed, equals the data
    file's base name ignoring case.
    """
    key = [F.col("feed_cd"), country_folder(F.col("file_path")).alias("_ctry"),
           name_date8(F.col("file_path")).alias("_d8")]
    data = (lines.where(~is_control_file(F.col("file_path"))).select("file_path", *key).distinct()
            .withColumn("_name", F.lower(base_name(F.col("file_path")))))
    ctl = lines.where(is_control_file(F.col("file_path")))
    parts = F.split(F.col("line"), r"\|", -1)
    ctl = ctl.select(F.col("file_path").alias("ctl_path"), F.col("line_no").alias("ctl_line_no"), *key,
                     F.lower(F.trim(F.get(parts, 0))).alias("_name"), parts.alias("_parts"))
    best = (ctl.groupBy("feed_cd", "_ctry", "_d8", "_name")
            .agg(F.min(F.struct("ctl_path", "ctl_line_no", "_parts")).alias("_c")))
    out = data.join(best, ["feed_cd", "_ctry", "_d8", "_name"], "left")
    return out.select(
        "file_path", "feed_cd", F.col("_c").isNotNull().alias("matched"), F.col("_c.ctl_path").alias("ctl_path"),
        F.col("_c.ctl_line_no").alias("ctl_line_no"),
        whole_count(F.get(F.col("_c._parts"), 3)).alias("declared_rows"),
        F.trim(F.get(F.col("_c._parts"), 4)).try_cast("decimal(38,2)").alias("declared_total"))


def match_control_file_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each data file of side-car-controlled feeds with its control-file line."""
    lake = Lake(spark, root)
    feeds = feed_codes(lake.feed_specs, F.col("ctl_mode_cd") == "CF")
    matches = control_file_matches(latest_lines(lines_of(lake, feeds), deliveries=lake.feed_lines))
    return matches.select("file_path", "matched", "ctl_path", "ctl_line_no", "declared_rows", "declared_total")


PART_PATTERN = r"^(.*)_(\d{2})(\.[^./]*)$"


def merge_parts(lines: DataFrame, sep: str = "\u0007") -> DataFrame:
    """Merge numbered parts (``_NN`` before the extension) of a delivery into one file.

    Lines are prepared lines with roles. The merged file is the highest part's
    header, every part's data lines in part and line order, then a trailer of
    summed counts and totals. Line numbers come from per-part counts, so no
    delivery is gathered into one task.
    """
    path = F.col("file_path")
    parts = (lines.where(path.rlike(PART_PATTERN))
             .withColumn("delivery_path", F.concat(F.regexp_extract(path, PART_PATTERN, 1),
                                                   F.regexp_extract(path, PART_PATTERN, 3)))
             .withColumn("part_no", F.regexp_extract(path, PART_PATTERN, 2).try_cast("int")))
    body = parts.where(F.col("role") == "D").withColumn("_one", F.lit(1))
    body = running_sum_before(body, "_one", "_idx", ties="line")
    per_part = (parts.groupBy("delivery_path", "part_no")
                .agg(F.count_if(F.col("role") == "D").alias("_n"),
                     F.max(F.when(F.col("role") == "H", F.col("line"))).alias("_hdr"),
                     F.max(F.when(F.col("role") == "T", F.col("line"))).alias("_trl")))
    from pyspark.sql import Window
    w = Window.partitionBy("delivery_path").orderBy("part_no").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    data = (body.join(per_part.select("delivery_path", "part_no", "_off"), ["delivery_path", "part_no"])
            .select("delivery_path", (F.col("_off") + F.col("_idx") + 2).alias("line_no"), "line"))
    trl = F.split(F.col("_trl"), sep, -1)
    per_delivery = (per_part.groupBy("delivery_path")
                    .agg(F.max_by("_hdr", "part_no").alias("_hdr"), F.sum("_n").alias("_n"),
                         F.sum(F.trim(F.get(trl, 1)).try_cast("decimal(38,0)")).alias("_cnt"),
                         F.sum(F.trim(F.get(trl, 2)).try_cast("decimal(38,0)")).alias("_tot")))
    header = per_delivery.select("delivery_path", F.lit(1).cast("bigint").alias("line_no"), F.col("_hdr").alias("line"))
    trailer = per_delivery.select(
        "delivery_path", (F.col("_n") + 2).cast("bigint").alias("line_no"),
        F.concat_ws(sep, F.lit("T"), F.col("_cnt").cast("string"), F.col("_tot").cast("string")).alias("line"))
    return header.unionByName(data.withColumn("line_no", F.col("line_no").cast("bigint"))).unionByName(trailer)


def merge_file_parts(spark: SparkSession, root: str) -> DataFrame:
    """Numbered parts of deliveries merged into single files."""
    lake = Lake(spark, root)
    lines = with_roles(latest_lines(lake.feed_lines.where(F.col("file_path").rlike(PART_PATTERN))))
    return merge_parts(lines)
