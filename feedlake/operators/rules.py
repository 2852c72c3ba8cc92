"""Field rules: standardisation, numeric and date checks, implied decimals, the
valid/reject split, type conformance and load lineage.

Record-level checks run on the field array of each record against its feed's
declaration array (joined by broadcast), so validation needs no shuffle; the
long one-row-per-value forms explode that array for reporting.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedlake import spec as S
from feedlake.functions import dates as D
from feedlake.functions.dates import wall_clock
from feedlake.functions.numbers import implied_ok_sql, is_number_ok, number_ok_sql
from feedlake.functions.paths import country_folder, is_control_file, name_date
from feedlake.functions.text import conform_name, remove_junk
from feedlake.operators.parsing import (delimited_lines, field_meta, fixed_data_lines, slice_fields)
from feedlake.sources.lines import data_lines, latest_lines, with_roles
from feedlake.tables import Lake, feed_codes, lines_of

DATE_RULES = tuple(r for r in range(5, 62) if r not in S.IMPLIED_DECIMAL_RULES and r != S.NUMERIC_RULE)


def declared_formats(fields: DataFrame) -> list[str]:
    """Distinct declared date formats (the field registry is small)."""
    return sorted(r.date_fmt for r in fields.select("date_fmt").distinct().collect() if r.date_fmt)


def feed_rules(lake: Lake, condition=None) -> "FeedRules":
    """The field rules of the registered feeds meeting ``condition`` (all by default)."""
    feeds = feed_codes(lake.feed_specs, condition) if condition is not None else None
    return FeedRules(lake.feed_specs, lake.feed_fields, feeds)


def standardize(value: Column, data_type: Column, default: Column) -> Column:
    """Always-on rules: junk removed and trimmed, default for empty, empty number/date to null."""
    v = remove_junk(value)
    v = F.when((v == "") & default.isNotNull(), default).otherwise(v)
    return F.when((v == "") & data_type.isin("N", "S", "D", "T"), F.lit(None).cast("string")).otherwise(v)


def delimited_data(lake: Lake) -> DataFrame:
    """Data lines of delimited feeds with exactly their declared field count, split into
    ``fields`` and carrying the feed's declaration array ``decls``."""
    lines = delimited_lines(lake, roles=True)
    lines = data_lines(lines, F.col("ctl_mode_cd") == "HT")
    meta = field_meta(lake.feed_specs, lake.feed_fields).select(
        "feed_cd", "decls", "n_fields", "implied_dec_flg", "hash_fld_nm", "error_limit", "waivers")
    fields = S.split_fields(F.col("line"), F.col("layout_cd"))
    return (lines.join(F.broadcast(meta), "feed_cd").withColumn("fields", fields)
            .where(F.size("fields") == F.col("n_fields")))


def fixed_data(lake: Lake) -> DataFrame:
    """Fixed-width data lines of exact record length, sliced and trimmed."""
    lines = fixed_data_lines(lake).where(F.length("line") == F.col("rec_len"))
    return lines.withColumn("fields", F.transform(slice_fields(F.col("line"), F.col("decls")), lambda v: F.trim(v)))


def explode_values(records: DataFrame, *extra: str) -> DataFrame:
    """One row per field value: ``fld_no``, ``fld_nm``, ``value_in`` and the declaration."""
    z = F.explode(F.arrays_zip(F.col("fields").alias("value"), F.col("decls").alias("decl"))).alias("z")
    return (records.select("file_path", "line_no", "feed_cd", *extra, z)
            .select("file_path", "line_no", "feed_cd", *extra, F.col("z.value").alias("value_in"), "z.decl.*"))


def standardize_field_values(spark: SparkSession, root: str) -> DataFrame:
    """Junk removal, trimming, defaults and blank-to-null on every delimited field value."""
    vals = explode_values(delimited_data(Lake(spark, root)))
    return vals.select("file_path", "line_no", "fld_nm", "value_in",
                       standardize(F.col("value_in"), F.col("data_type_cd"), F.col("default_val")).alias("value_out"))


def _date_values(lake: Lake) -> DataFrame:
    vals = explode_values(delimited_data(lake)).unionByName(explode_values(fixed_data(lake)))
    return vals.where(F.col("date_fmt").isNotNull())


def parse_rule_dates(spark: SparkSession, root: str) -> DataFrame:
    """Date and timestamp fields converted by their declared format; sentinels become null."""
    lake = Lake(spark, root)
    fmts = declared_formats(lake.feed_fields)
    vals = _date_values(lake)
    return vals.select("file_path", "line_no", "fld_nm", F.col("value_in").alias("raw"),
                       D.parse_by_format("value_in", "date_fmt", fmts).alias("parsed_ts"),
                       D.valid_by_format("value_in", "date_fmt", fmts).alias("valid"))


def validate_date_fields(spark: SparkSession, root: str) -> DataFrame:
    """Validity of every date field value: blank, zero, sentinels and real dates pass."""
    lake = Lake(spark, root)
    fmts = declared_formats(lake.feed_fields)
    return _date_values(lake).select("file_path", "line_no", "fld_nm", F.col("value_in").alias("raw"),
                                     D.valid_by_format("value_in", "date_fmt", fmts).alias("valid"))


def validate_numeric_fields(spark: SparkSession, root: str) -> DataFrame:
    """Rule 25 on every value of fields that carry it."""
    vals = explode_values(delimited_data(Lake(spark, root)))
    return (vals.where(F.array_contains("rule_ids", S.NUMERIC_RULE))
            .select("file_path", "line_no", "fld_nm", F.col("value_in").alias("raw"),
                    is_number_ok(F.col("value_in")).alias("valid")))


ERROR_TYPE = "array<struct<field:string,rule:int>>"


def _too_wide_sql(value: str, decl: dict, implied: bool) -> str:
    """SQL: a number that passes its field's rules but is too wide for decimal(fld_len, fld_scale)."""
    width = min(decl["fld_len"], 38)
    ok = number_ok_sql(value)
    if any(r in S.IMPLIED_DECIMAL_RULES for r in decl["rule_ids"] or []):
        ok += f" AND {implied_ok_sql(value)}"
    v = f"regexp_replace(trim({value}), '^[+-]', '')"
    if implied:
        wide = f"length(regexp_replace({v}, '^0+', '')) > {width}"
    else:
        int_part = f"regexp_replace(get(split({v}, '\\\\.', 2), 0), '^0+', '')"
        wide = f"length({int_part}) > {width - decl['fld_scale']}"
    return f"coalesce(trim({value}) <> '' AND {ok} AND {wide}, false)"


def _is_implied(decl: dict, feed_implied: bool) -> bool:
    return bool(feed_implied) and any(r in S.IMPLIED_DECIMAL_RULES for r in (decl["rule_ids"] or []))


def _error_item(condition: str, field: str, rule: int) -> str:
    return f"CASE WHEN {condition} THEN named_struct('field', {D.sql_str(field)}, 'rule', {rule}) END"


class FeedRules:
    """The registered feeds' data-field rules as flat, per-feed check expressions.

    The registry is small, so it is read once on the driver and each feed's
    checks are written out as SQL with literal formats and positions; a CASE on
    the feed code picks them. The checks then compile into whole-stage code
    instead of being interpreted per array element, and the expression reaches
    the JVM in one call however many feeds are registered.
    """

    def __init__(self, specs: DataFrame, fields: DataFrame, feeds: list[str] | None = None):
        if feeds is not None:
            specs = specs.where(F.col("feed_cd").isin(feeds) if feeds else F.lit(False))
        rows = (fields.where(F.col("record_role") == "D")
                .join(specs.select("file_id", "feed_cd", "implied_dec_flg", "hash_fld_nm"), "file_id").collect())
        self.decls: dict[str, list[dict]] = {}
        self.implied: dict[str, bool] = {}
        self.hash_field: dict[str, str | None] = {}
        for r in rows:
            self.decls.setdefault(r.feed_cd, []).append(r.asDict())
            self.implied[r.feed_cd] = bool(r.implied_dec_flg)
            self.hash_field[r.feed_cd] = r.hash_fld_nm
        for decls in self.decls.values():
            decls.sort(key=lambda d: d["fld_no"])

    def _per_feed(self, feed: str, build, default: str) -> Column:
        branches = " ".join(f"WHEN {D.sql_str(code)} THEN {build(code, self.decls[code])}"
                            for code in sorted(self.decls))
        return F.expr(f"CASE {feed} {branches} ELSE {default} END" if branches else default)

    def _field_checks(self, code: str, decls: list[dict], fields: str, overflow: bool) -> str:
        items = []
        for i, d in enumerate(decls):
            value = f"get({fields}, {i})"
            for rule in sorted(set(d["rule_ids"] or [])):
                if rule == S.NUMERIC_RULE:
                    fail = f"NOT {number_ok_sql(value)}"
                elif rule in S.IMPLIED_DECIMAL_RULES:
                    fail = f"NOT {implied_ok_sql(value)}"
                elif rule in DATE_RULES and d["date_fmt"]:
                    fail = f"NOT {D.valid_sql(value, d['date_fmt'])}"
                else:
                    continue
                items.append(_error_item(fail, d["fld_nm"], rule))
            if overflow and d["data_type_cd"] in S.NUMERIC_TYPES:
                wide = _too_wide_sql(value, d, _is_implied(d, self.implied[code]))
                items.append(_error_item(wide, d["fld_nm"], 0))
        if not items:
            return f"CAST(array() AS {ERROR_TYPE})"
        return f"CAST(array_compact(array({', '.join(items)})) AS {ERROR_TYPE})"

    def errors(self, fields: str = "fields", feed: str = "feed_cd", overflow: bool = False) -> Column:
        """``(field, rule)`` pairs a record fails, ordered by field number then rule.

        ``fields`` names the column holding the record's field array. With
        ``overflow`` a numeric value too wide for its declared decimal also
        fails, as rule 0.
        """
        return self._per_feed(feed, lambda code, decls: self._field_checks(code, decls, fields, overflow),
                              f"CAST(array() AS {ERROR_TYPE})")

    def hash_amount(self, fields: str = "fields", feed: str = "feed_cd") -> Column:
        """Exact amount of the feed's hash-total field: implied decimals shifted, else as written."""
        def build(code, decls):
            names = [d["fld_nm"] for d in decls]
            hash_fld = self.hash_field.get(code)
            if not hash_fld or hash_fld not in names:
                return "CAST(NULL AS DECIMAL(38,8))"
            i = names.index(hash_fld)
            v = f"trim(get({fields}, {i}))"
            if _is_implied(decls[i], self.implied[code]):
                return (f"CASE WHEN {v} RLIKE '^-?\\\\d+$' THEN "
                        f"try_cast(concat({v}, 'E-{decls[i]['fld_scale']}') AS DECIMAL(38,8)) END")
            return f"try_cast({v} AS DECIMAL(38,8))"
        return self._per_feed(feed, build, "CAST(NULL AS DECIMAL(38,8))")


def split_valid_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Each delimited record with the field rules it fails; no failures means it loads."""
    lake = Lake(spark, root)
    rules = feed_rules(lake, F.col("layout_cd").isin(*S.DELIMITED_LAYOUTS))
    recs = delimited_data(lake).withColumn("errors", rules.errors("fields"))
    return recs.select("file_path", "line_no", (F.size("errors") == 0).alias("passed"), "errors")


def implied_amount(value: Column, scale: Column | int, precision: int = 18, target_scale: int = 2):
    """Implied-decimal text to an exact decimal and an ``invalid`` flag."""
    v = F.trim(value)
    scale_txt = scale.cast("string") if isinstance(scale, Column) else F.lit(str(scale))
    shifted = F.concat(v, F.lit("E-"), scale_txt).try_cast(f"decimal({precision},{target_scale})")
    amount = F.when(v.rlike(r"^-?\d+$"), shifted)
    invalid = F.coalesce((v != "") & amount.isNull(), F.lit(False))
    return amount, invalid


def apply_implied_decimals(spark: SparkSession, root: str, feed_cd: str = "CBS_ACCTBAL_D01") -> DataFrame:
    """Implied-decimal amounts of the account-balance feed as exact decimals."""
    lake = Lake(spark, root)
    decls = [r.asDict() for r in lake.feed_fields.join(lake.feed_specs.where(F.col("feed_cd") == feed_cd), "file_id")
             .where(F.col("record_role") == "D").orderBy("fld_no").collect()]
    n = len(decls)
    lines = data_lines(with_roles(latest_lines(lines_of(lake, [feed_cd]), deliveries=lake.feed_lines)), True)
    fields = F.split(F.col("line"), r"\|", -1)
    lines = lines.withColumn("fields", fields).where(F.size("fields") == n)
    cols, flags = [], []
    for i, d in enumerate(decls):
        if any(r in S.IMPLIED_DECIMAL_RULES for r in (d["rule_ids"] or [])):
            amount, invalid = implied_amount(F.get(F.col("fields"), i), d["fld_scale"], 18, d["fld_scale"])
            cols.append(amount.alias(d["fld_nm"].lower()))
            flags.append(invalid)
    any_invalid = F.greatest(*flags) if len(flags) > 1 else flags[0]
    return lines.select("file_path", "line_no", *cols, any_invalid.alias("invalid"))


def spark_type(data_type: Column, length: Column, scale: Column, date_fmt: Column) -> Column:
    """Target Spark type name of a field declaration."""
    return (F.when(date_fmt.isNotNull(), F.lit("timestamp"))
            .when(data_type.isin(*S.DATE_TYPES), F.lit("timestamp"))
            .when(data_type.isin(*S.NUMERIC_TYPES),
                  F.format_string("decimal(%d,%d)", F.least(length, F.lit(38)), scale))
            .otherwise(F.lit("string")))


def conform_field_names_types(spark: SparkSession, root: str) -> DataFrame:
    """Each data field's target column name and Spark type."""
    lake = Lake(spark, root)
    fields = S.data_fields(lake.feed_specs, lake.feed_fields)
    return fields.select("feed_cd", "fld_no", conform_name(F.col("fld_nm")).alias("col_nm"),
                         spark_type(F.col("data_type_cd"), F.col("fld_len"), F.col("fld_scale"),
                                    F.col("date_fmt")).alias("spark_type"))


def instance_id(proc_ts: _dt.datetime, suffix: str) -> str:
    """Load instance id: the run clock as yyyyMMddHHmmssSSS, a point, a run-specific suffix."""
    return proc_ts.strftime("%Y%m%d%H%M%S") + f"{proc_ts.microsecond // 1000:03d}.{suffix}"


def lineage(df: DataFrame, proc_ts: _dt.datetime, suffix: str, path_col: str = "file_path") -> DataFrame:
    """Add ``site_id``, ``biz_dt``, ``proc_instance_id`` and ``proc_ts`` to records."""
    path = F.col(path_col)
    return df.withColumns({
        "site_id": country_folder(path),
        "biz_dt": name_date(path),
        "proc_instance_id": F.lit(instance_id(proc_ts, suffix)),
        "proc_ts": wall_clock(proc_ts),
    })


DEFAULT_RUN_CLOCK = _dt.datetime(2026, 5, 1, 6, 0, 0)


def stamp_lineage(spark: SparkSession, root: str, proc_ts: _dt.datetime = DEFAULT_RUN_CLOCK,
                  suffix: str = "1") -> DataFrame:
    """Load lineage on every data record of every non-control file."""
    lake = Lake(spark, root)
    specs = lake.feed_specs.select("feed_cd", "ctl_mode_cd")
    lines = with_roles(latest_lines(lake.feed_lines).where(~is_control_file(F.col("file_path"))))
    lines = data_lines(lines.join(F.broadcast(specs), "feed_cd"), F.col("ctl_mode_cd") == "HT")
    return lineage(lines, proc_ts, suffix).select("file_path", "line_no", "site_id", "biz_dt", "proc_instance_id",
                                                  "proc_ts")


def profile_values(values: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per feed and field: values, blanks, longest value and approximate distinct values.

    The distinct estimate is a HyperLogLog++ sketch merged across partitions,
    so no value set is ever gathered in one place.
    """
    v = F.col("value_in")
    return (values.groupBy("feed_cd", "fld_no", "fld_nm")
            .agg(F.count(v).alias("values"), F.count_if(F.trim(v) == "").alias("blanks"),
                 F.max(F.length(v)).cast("int").alias("max_len"),
                 F.approx_count_distinct(v, rsd).cast("double").alias("approx_distinct"))
            .where(F.col("values") > 0))


def profile_feed_columns(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every field of the delimited feeds."""
    vals = explode_values(delimited_data(Lake(spark, root)))
    return profile_values(vals).select("feed_cd", "fld_nm", "values", "blanks", "max_len", "approx_distinct")


# Reference SQL (DuckDB, tables registered as views under their names); the tests
# compare the type conformance above with it.
CONFORM_FIELD_NAMES_TYPES_SQL = """
SELECT s.feed_cd, f.fld_no,
       trim(regexp_replace(regexp_replace(f.fld_nm, '[^A-Za-z0-9_]', '_', 'g'), '_+', '_', 'g'), '_') AS col_nm,
       CASE WHEN f.date_fmt IS NOT NULL THEN 'timestamp'
            WHEN f.data_type_cd IN ('D', 'T') THEN 'timestamp'
            WHEN f.data_type_cd IN ('N', 'S', 'P') THEN 'decimal(' || least(f.fld_len, 38) || ',' || f.fld_scale || ')'
            ELSE 'string' END AS spark_type
FROM (SELECT DISTINCT * FROM feed_fields) f JOIN feed_specs s USING (file_id)
WHERE f.record_role = 'D'
"""
