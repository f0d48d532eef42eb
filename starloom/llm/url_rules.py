"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule is a host and a path prefix; it covers its host, every subdomain of it,
and all paths that start with its path. Hosts are written label by label from
the right (``www.example.com`` becomes ``com/example/www/``), followed by ``#``
and the path, so the URLs a rule covers form one interval of sorted keys. URLs
and rules are sorted together. The sweep remembers the last rule that began;
each rule carries the stack of rules it is nested in, and whichever of them
still covers the URL's key are active there. The longest one decides.

Everything is DataFrame operations. URLs are judged once per distinct text, so
a URL that fills a third of the table is one row in the sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import materialize

RULE_SCHEMA = "host string, path string, verdict string"

#: Example policy: (host, path prefix, verdict).
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _reversed_host(labels: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "/"), F.lit("/#"))


def _nested_rules(rules: DataFrame) -> DataFrame:
    """One row per distinct rule with ``stack``: itself and the rules around it."""
    host, path = (F.coalesce(F.col(c), F.lit("")) for c in ("host", "path"))
    keyed = (rules.select(F.concat(_reversed_host(F.split(host, r"\.")), path).alias("key"),
                          F.concat(host, path).alias("rule"), "verdict")
             .groupBy("key").agg(F.max(F.struct("verdict", "rule")).alias("r"))
             .select("key", "r.rule", "r.verdict"))
    prefixes = keyed.select(F.col("key").alias("inner"),
                            F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n"))
    prefixes = prefixes.select("inner", F.expr("substring(inner, 1, n)").alias("key"))
    return (prefixes.join(keyed, "key").groupBy("inner")
            .agg(F.sort_array(F.collect_list(F.struct(F.length("key").alias("n"), "key", "rule", "verdict")),
                              asc=False).alias("stack"))
            .withColumnRenamed("inner", "key"))


def match_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule covering each distinct ``url`` of ``urls``.

    ``rules`` has host, path and verdict. Returns url, rule, verdict; URLs that
    no rule covers are absent. Of two equal rules, ``block`` wins over ``allow``.
    """
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    host, path = host_and_path(F.col("url"))
    labels = (distinct.select("url", F.split(host, r"\.").alias("labels"), path.alias("path"))
              .select("url", "labels", "path", F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("n")))
    # One key for each parent domain: the host equals the rule's, the path begins with it.
    keys = labels.select(
        F.concat(_reversed_host(F.expr("slice(labels, n, size(labels))")), F.col("path")).alias("key"),
        F.lit(1).alias("kind"), "url", F.lit(None).alias("stack"))
    starts = _nested_rules(rules).select("key", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("url"), "stack")
    swept = materialize(
        keys.withColumn("stack", F.col("stack").cast(starts.schema["stack"].dataType)).unionByName(starts)
        .repartitionByRange("key", "kind", "url").withColumn("part", F.spark_partition_id()), "url_sweep")

    # The rule that began last before each part: one row per part.
    tails = (swept.groupBy("part").agg(F.max_by(F.when(F.col("kind") == 0, F.col("stack")),
                                                F.when(F.col("kind") == 0, F.col("key"))).alias("tail")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select("part", F.last("tail", ignorenulls=True).over(before).alias("carried"))

    sweep = Window.partitionBy("part").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    active = (swept.withColumn("began", F.last("stack", ignorenulls=True).over(sweep))
              .where(F.col("kind") == 1).join(F.broadcast(carried), "part")
              .select("url", "key", F.coalesce("began", "carried").alias("stack"))
              .select("url", F.get(F.filter("stack", lambda r: F.startswith(F.col("key"), r["key"])), F.lit(0)).alias("hit"))
              .where(F.col("hit").isNotNull()))
    longest = F.max(F.struct(F.length("hit.rule").alias("n"), F.length("hit.key").alias("depth"),
                             "hit.rule", "hit.verdict"))
    return active.groupBy("url").agg(longest.alias("best")).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict of each ``url``.

    Every row of ``pages`` stays once, repeated ones too. A null URL, or one
    without ``://``, has an empty host and path; where no rule applies, rule is
    null and the verdict is ``default``. Columns of ``pages`` that have one of
    the new names are replaced.
    """
    host, path = host_and_path(F.col("url"))
    kept = pages.drop("host", "path", "rule", "verdict")
    found = match_urls(kept, rules)
    return (kept.join(found, "url", "left")
            .withColumns({"host": host, "path": path, "verdict": F.coalesce("verdict", F.lit(default))}))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page under SITE_RULES."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(SITE_RULES, RULE_SCHEMA)
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
