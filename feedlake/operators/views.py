"""Governed views: column policies (sensitive and display-denied fields), masked and
sensitive views, per-audience site views and newest-version views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedlake.tables import Lake

LINEAGE = ("proc_instance_id", "proc_ts")

# Audiences of site-restricted views and the sites each may see:
# ("all_but", sites) sees every site except those listed; ("only", sites) sees the listed ones.
AUDIENCES = {
    "gd": ("all_but", ("ID",)),
    "so": ("all_but", ("MY", "TH", "CN", "ID")),
    "my": ("only", ("MY",)),
    "th": ("only", ("TH",)),
    "cn": ("only", ("CN",)),
    "id": ("only", ("ID",)),
}


def policy_flags(policy: DataFrame) -> DataFrame:
    """Per source, table and field (table and field ignoring case): denied and sensitive flags."""
    return (policy.groupBy("src_sys_nm", F.lower("hive_tbl_nm").alias("tbl_key"), F.lower("fld_nm").alias("fld_key"))
            .agg(F.max(F.col("policy_cd") == "D").alias("denied"), F.max(F.col("policy_cd") == "S").alias("sensitive")))


def classify_fields(fields: DataFrame, policy: DataFrame) -> DataFrame:
    """VISIBLE, MASKED or DENIED for each data field; denial wins."""
    flags = policy_flags(policy)
    joined = fields.join(
        F.broadcast(flags),
        (fields["src_sys_cd"] == flags["src_sys_nm"]) & (F.lower(fields["target_tbl_nm"]) == flags["tbl_key"])
        & (F.lower(fields["fld_nm"]) == flags["fld_key"]), "left")
    cls = (F.when(F.coalesce("denied", F.lit(False)), "DENIED")
           .when(F.coalesce("sensitive", F.lit(False)), "MASKED").otherwise("VISIBLE"))
    return joined.withColumn("class", cls)


def resolve_column_policy(spark: SparkSession, root: str) -> DataFrame:
    """Class of every data field of every feed's target table."""
    lake = Lake(spark, root)
    specs = lake.feed_specs.select("file_id", "feed_cd", "src_sys_cd", "target_tbl_nm")
    fields = lake.feed_fields.where(F.col("record_role") == "D").join(F.broadcast(specs), "file_id")
    return classify_fields(fields, lake.column_policy).select("feed_cd", "target_tbl_nm", "fld_nm", "class")


def table_policy(policy: DataFrame, src_sys: str, table: str) -> tuple[set[str], set[str]]:
    """Denied and sensitive column names (lower case) of one table; policies are small."""
    rows = (policy.where((F.col("src_sys_nm") == src_sys) & (F.lower("hive_tbl_nm") == table.lower()))
            .select("policy_cd", F.lower("fld_nm").alias("fld")).distinct().collect())
    denied = {r.fld for r in rows if r.policy_cd == "D"}
    sensitive = {r.fld for r in rows if r.policy_cd == "S"} - denied
    return denied, sensitive


def governed_columns(columns, denied, sensitive, mask: bool) -> list[Column]:
    """Select list of a governed view: denied gone, sensitive nulled when masking, lineage last."""
    body, tail = [], []
    for c in columns:
        if c.lower() in denied:
            continue
        col = F.lit(None).cast("string").alias(c) if mask and c.lower() in sensitive else F.col(c)
        (tail if c in LINEAGE else body).append(col)
    return body + tail


def masked(df: DataFrame, denied, sensitive) -> DataFrame:
    return df.select(*governed_columns(df.columns, denied, sensitive, mask=True))


def unmasked(df: DataFrame, denied, sensitive) -> DataFrame:
    return df.select(*governed_columns(df.columns, denied, sensitive, mask=False))


def masked_view(spark: SparkSession, root: str, src_sys: str = "CBS", table: str = "cbs_acctbal") -> DataFrame:
    """The curated history for general users: sensitive nulled, denied removed, lineage last."""
    lake = Lake(spark, root)
    denied, sensitive = table_policy(lake.column_policy, src_sys, table)
    return masked(lake.account_history, denied, sensitive)


def sensitive_view(spark: SparkSession, root: str, src_sys: str = "CBS", table: str = "cbs_acctbal") -> DataFrame:
    """The curated history for privileged users: real values minus denied columns."""
    lake = Lake(spark, root)
    denied, sensitive = table_policy(lake.column_policy, src_sys, table)
    return unmasked(lake.account_history, denied, sensitive)


def visible_to(audience: str, site: Column) -> Column:
    kind, sites = AUDIENCES[audience]
    seen = ~site.isin(*sites) if kind == "all_but" else site.isin(*sites)
    return site.isNotNull() & seen


def with_audiences(df: DataFrame, audiences=tuple(AUDIENCES)) -> DataFrame:
    """One row per audience that may see each row (one scan, no join)."""
    site = F.col("site_id")
    tags = F.array(*[F.when(visible_to(a, site), F.lit(a)) for a in audiences])
    return df.withColumn("audience", F.explode(F.array_compact(tags)))


def site_restricted_view(spark: SparkSession, root: str) -> DataFrame:
    """Each audience sees only its sites; a null site is never visible."""
    hist = Lake(spark, root).account_history.select("acct_no", "site_id", "biz_dt", "proc_instance_id")
    return with_audiences(hist).select("audience", "acct_no", "site_id", "biz_dt", "proc_instance_id")


def newest_instance(df: DataFrame, keys=("site_id", "biz_dt"), instance: str = "proc_instance_id") -> DataFrame:
    """Rows of the greatest instance of each key group (null keys group together).

    The per-group maximum is a small aggregate joined back null-safely, so a
    large site-date is never gathered into one window partition.
    """
    top = df.groupBy(*keys).agg(F.max(instance).alias("_top"))
    top = top.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_top")
    cond = [df[k].eqNullSafe(top[f"_k_{k}"]) for k in keys] + [df[instance] == top["_top"]]
    return df.join(top, cond, "left_semi")


def latest_version_view(spark: SparkSession, root: str) -> DataFrame:
    """Only the newest load instance of each site and business date."""
    hist = Lake(spark, root).account_history
    return newest_instance(hist).select("acct_no", "site_id", "biz_dt", "proc_instance_id", "bal_amt")


SITE_VIEW_COLUMNS = ("acct_no", "site_id", "biz_dt", "proc_instance_id")
VERSION_VIEW_COLUMNS = ("acct_no", "site_id", "biz_dt", "proc_instance_id", "bal_amt")


def refresh_views(spark: SparkSession, hist: DataFrame, policy: DataFrame, src_sys: str, table: str) -> DataFrame:
    """Register every governed view of a history table and list them.

    ``<table>_ns`` (masked) and ``<table>_s`` (sensitive) show the newest
    instance of each site and date; ``<table>_<audience>`` the sites an
    audience may see; ``<table>_h`` every version. Each view is replaced
    atomically by ``createOrReplaceTempView``. Returns one row per view with
    its count of data columns (lineage excluded) and of nulled columns.
    """
    denied, sensitive = table_policy(policy, src_sys, table)
    newest = newest_instance(hist)
    views = {
        f"{table}_ns": (masked(newest, denied, sensitive), len([c for c in hist.columns if c.lower() in sensitive])),
        f"{table}_s": (unmasked(newest, denied, sensitive), 0),
    }
    site_rows = with_audiences(newest.select(*SITE_VIEW_COLUMNS))
    for a in AUDIENCES:
        views[f"{table}_{a}"] = (site_rows.where(F.col("audience") == a).drop("audience"), 0)
    views[f"{table}_h"] = (hist.select(*VERSION_VIEW_COLUMNS), 0)
    rows = []
    for name, (view, nulled) in views.items():
        view.createOrReplaceTempView(name)
        rows.append((table, name, len([c for c in view.columns if c not in LINEAGE]), nulled))
    schema = "tbl_nm string, view_nm string, visible_columns int, masked_columns int"
    return spark.createDataFrame(rows, schema)


def refresh_governed_views(spark: SparkSession, root: str) -> DataFrame:
    """Regenerate the governed views of the curated account table after a policy change."""
    lake = Lake(spark, root)
    return refresh_views(spark, lake.account_history, lake.column_policy, "CBS", "cbs_acctbal")


# Reference SQL (DuckDB, tables registered as views under their names); the tests
# compare the views above with it.
LATEST_VERSION_VIEW_SQL = """
SELECT h.acct_no, h.site_id, h.biz_dt, h.proc_instance_id, h.bal_amt
FROM account_history h
JOIN (SELECT site_id, biz_dt, max(proc_instance_id) AS pid FROM account_history GROUP BY site_id, biz_dt) t
  ON h.site_id IS NOT DISTINCT FROM t.site_id AND h.biz_dt = t.biz_dt AND h.proc_instance_id = t.pid
"""

SITE_RESTRICTED_VIEW_SQL = """
WITH a AS (SELECT * FROM (VALUES ('gd'), ('so'), ('my'), ('th'), ('cn'), ('id')) t(audience))
SELECT a.audience, h.acct_no, h.site_id, h.biz_dt, h.proc_instance_id
FROM account_history h, a
WHERE h.site_id IS NOT NULL AND (
      (a.audience = 'gd' AND h.site_id <> 'ID')
   OR (a.audience = 'so' AND h.site_id NOT IN ('MY', 'TH', 'CN', 'ID'))
   OR (a.audience = 'my' AND h.site_id = 'MY') OR (a.audience = 'th' AND h.site_id = 'TH')
   OR (a.audience = 'cn' AND h.site_id = 'CN') OR (a.audience = 'id' AND h.site_id = 'ID'))
"""

RESOLVE_COLUMN_POLICY_SQL = """
WITH f AS (SELECT DISTINCT s.feed_cd, s.src_sys_cd, s.target_tbl_nm, d.fld_nm
           FROM feed_fields d JOIN feed_specs s USING (file_id) WHERE d.record_role = 'D'),
p AS (SELECT src_sys_nm, lower(hive_tbl_nm) AS t, lower(fld_nm) AS c,
             bool_or(policy_cd = 'D') AS denied, bool_or(policy_cd = 'S') AS sensitive
      FROM column_policy GROUP BY ALL)
SELECT f.feed_cd, f.target_tbl_nm, f.fld_nm,
       CASE WHEN coalesce(p.denied, false) THEN 'DENIED' WHEN coalesce(p.sensitive, false) THEN 'MASKED'
            ELSE 'VISIBLE' END AS class
FROM f LEFT JOIN p ON p.src_sys_nm = f.src_sys_cd AND p.t = lower(f.target_tbl_nm) AND p.c = lower(f.fld_nm)
"""

MASKED_VIEW_SQL = """
WITH p AS (SELECT lower(fld_nm) AS c, bool_or(policy_cd = 'D') AS denied, bool_or(policy_cd = 'S') AS sensitive
           FROM column_policy WHERE src_sys_nm = 'CBS' AND lower(hive_tbl_nm) = 'cbs_acctbal' GROUP BY 1)
SELECT acct_no, site_id, biz_dt,
       CASE WHEN (SELECT bool_or(sensitive AND NOT denied) FROM p WHERE c = 'cust_nm') THEN NULL ELSE cust_nm END
         AS cust_nm,
       product_cd, open_dt, bal_amt, int_rate, acct_stat_cd, doc_ref, proc_instance_id, proc_ts
FROM account_history
"""

SENSITIVE_VIEW_SQL = """
SELECT acct_no, site_id, biz_dt, cust_nm, product_cd, open_dt, bal_amt, int_rate, acct_stat_cd, doc_ref,
       proc_instance_id, proc_ts
FROM account_history
"""
