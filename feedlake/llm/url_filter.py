"""Allow and block rules for urls, found through their rarest literal token.

Some rules are a host with all its subdomains and the beginning of a path; every whole host
label and path segment is a literal token that a fitting url must hold. Where none of them
fits, patterns with wildcards decide, whose tokens are the whole words between their signs.
Each rule is indexed by the token that the fewest urls hold, so a url fetches only rules
that share a rare token with it, and only these run their regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.rows import column

# The web filter's own rules: verdict, host, beginning of the path.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

# Pages that hold no prose, by their address: verdict, pattern. A star stands for any characters, a
# caret for the end or a sign that parts words (none of letters, digits and ``_ - . %``).
PATTERNS = [
    ("block", "^ads.*^"),
    ("block", "^adserver.*^"),
    ("block", "^tracking.*^"),
    ("block", "^login^"),
    ("block", "^signin^"),
    ("block", "^signup^"),
    ("block", "^logout^"),
    ("block", "^cart^"),
    ("block", "^checkout^"),
    ("block", "^wp-admin^"),
    ("block", "^wp-json^"),
    ("block", "^cgi-bin^"),
    ("block", "^search?*q="),
    ("block", "^phpsessid="),
    ("block", "^tag/*/page/"),
    ("block", "^calendar/*month="),
    ("allow", "^docs/*^login^"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host after the first ``://``, with A-Z in lower case; empty where there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path behind the host, up to a query or fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(host: Column, segments: Column) -> Column:
    """Host labels as they are, path segments with a slash before them."""
    labels = F.split(host, r"\.")
    return F.filter(F.array_union(labels, F.transform(segments, lambda part: F.concat(F.lit("/"), part))),
                    lambda token: ~token.isin("", "/"))


def _quoted(text: Column) -> Column:
    """A regular expression that matches exactly ``text``."""
    return F.regexp_replace(text, r"([^A-Za-z0-9/])", r"\\$1")


def _by_rarest_token(rules: DataFrame, held: DataFrame) -> DataFrame:
    """Each rule with the one of its tokens that is the rarest in ``held``, the tokens of all urls."""
    counts = held.join(rules.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    return (rules.join(counts, "token", "left")
            .groupBy("rule", "pattern", "verdict")
            .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")))


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Each host rule with its pattern and the token that the fewest ``urls`` (host, path) hold."""
    # The last piece of a rule's path may be the beginning of a longer segment, so it is no token.
    segments = F.split("path", "/")
    listed = (rules.where("host <> '' AND path IS NOT NULL").distinct()
              .withColumn("rule", F.concat("host", "path"))
              .withColumn("pattern", F.concat(F.lit(r"(?s)\A(?:[^/]*\.)?"), _quoted(F.col("host")),
                                              _quoted(F.col("path")), F.lit(".*")))
              .withColumn("token", F.explode(_tokens(F.col("host"), F.slice(segments, 1, F.size(segments) - 1)))))
    return _by_rarest_token(listed, urls.select(F.explode(_tokens(F.col("host"), F.split("path", "/"))).alias("token")))


def match_patterns(urls: DataFrame, patterns: DataFrame) -> DataFrame:
    """The ``address`` of each url that a pattern fits, with the ``verdict`` and text of the longest one.

    ``urls`` has distinct lower-case addresses, ``patterns`` has ``verdict`` and ``pattern``.
    Of equally long patterns a block counts before an allow. A pattern needs a whole word
    between two signs other than stars; without one it fits nothing.
    """
    text = F.lower("pattern")
    regex = F.replace(F.replace(_quoted(text), F.lit(r"\*"), F.lit(".*")), F.lit(r"\^"), F.lit(r"(?:[^a-z0-9_.%-]|\z)"))
    listed = patterns.select("verdict", text.alias("rule"), F.concat(F.lit("(?s)"), regex).alias("pattern"), F.explode(
        F.regexp_extract_all(text, F.lit("(?<=[^a-z0-9*])([a-z0-9]+)(?=[^a-z0-9*])"), F.lit(1))).alias("token"))
    words = urls.select("address", F.explode(F.array_distinct(F.split("address", "[^a-z0-9]+"))).alias("token"))
    fits = words.join(_by_rarest_token(listed, words.select("token")), "token").where(F.expr("address RLIKE pattern"))
    best = F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best")
    return fits.groupBy("address").agg(best).select("address", "best.verdict", F.col("best.rule").alias("pattern"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow",
               patterns: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` to every row of ``pages``.

    ``rules`` has ``verdict``, ``host`` (lower case) and ``path``. The longest fitting rule
    decides; of equally long ones the one with the longer host, then a block before an
    allow. Urls without a fitting rule have a null ``rule``. For them the longest fitting one
    of ``patterns`` decides (see :func:`match_patterns`), which ``pattern`` names, else
    ``default``. A null url, or one without ``://``, has an empty host and path. Each distinct
    host and path is judged once. Columns of ``pages`` that have one of the five names are
    replaced.
    """
    new = ("host", "path", "rule", "verdict", "pattern")
    kept = [name for name in pages.columns if name == url_col or name.lower() not in new]
    located = pages.select(F.struct(*map(column, kept)).alias("row"), url_host(column(url_col)).alias("host"),
                           url_path(column(url_col)).alias("path"), F.lower(column(url_col)).alias("address"))
    urls = located.select("host", "path").distinct()
    fits = (urls.withColumn("token", F.explode(_tokens(F.col("host"), F.split("path", "/"))))
            .join(index_rules(rules, urls), "token")
            .where(F.expr("concat(host, path) RLIKE pattern")))
    order = F.struct(F.length("rule"), F.length(F.substring_index("rule", "/", 1)), "verdict", "rule")
    judged = located.join(fits.groupBy("host", "path").agg(F.max(order).alias("best")), ["host", "path"], "left")
    if patterns is None:
        judged = judged.withColumns({"verdict": F.lit(None).cast("string"), "pattern": F.lit(None).cast("string")})
    else:
        # All rows keep their address in the join: those that a rule has judged would else meet in one task.
        open_urls = judged.where("best IS NULL AND address IS NOT NULL").select("address").distinct()
        judged = judged.join(match_patterns(open_urls, patterns), "address", "left")
    return judged.select(*[F.col("row")[name].alias(name) for name in kept if name not in new], "host", "path",
                         F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", "verdict", F.lit(default)).alias("verdict"),
                         F.when(F.col("best").isNull(), F.col("pattern")).alias("pattern"))


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the url of every crawled page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    patterns = spark.createDataFrame(PATTERNS, "verdict string, pattern string")
    return judge_urls(pages, rules, patterns=patterns).select("page_id", "host", "path", "rule", "verdict", "pattern")
