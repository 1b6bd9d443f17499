"""URL filter: host and path rules first, then a tree of path templates per host.

The tree is grown level by level from all pages.  A path segment keeps its own
branch only if it is common under its parent and its pages' labels differ from
those of the parent by more than chance; all other segments (page numbers,
slugs, sections like their neighbours) merge into one wildcard branch.  A
template is blocked when its labelled purity, smoothed towards the purity of the
whole table, is low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.llm.shared import stored

WILDCARD = "*"
#: Deeper segments stay together as the last one.
DEPTH = 6
#: Labelled pages a branch needs before it can stand alone.
LEAST_LABELS = 10
#: Standard errors by which a branch's purity must differ from its parent's.
DISTINCT = 3.0
#: Pseudo-pages of average purity added to each template.
SMOOTHING = 10.0
#: Smoothed purity under which a template is blocked.
LEAST_PURITY = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without a ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that covers a page, else null.

    A rule covers its host, all subdomains of it, and every path that starts with its own.
    """
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def path_templates(pages: DataFrame) -> DataFrame:
    """Adds ``template`` to pages with ``host``, ``path`` and ``good`` (1, 0 or null when unlabelled)."""
    segments = F.filter(F.split("path", "/", DEPTH + 1), lambda s: s != "")
    rows = pages.withColumns({"_segments": segments, "template": F.lit("")})
    deepest = rows.agg(F.max(F.size("_segments"))).first()[0] or 0
    for level in range(deepest):
        rows = stored(rows.withColumn("_segment", F.get("_segments", F.lit(level))), "path_templates")
        parent = ["host", "template"]
        branches = rows.where("_segment is not null and good is not null").groupBy(*parent, "_segment").agg(
            F.count("good").alias("n"), F.sum("good").alias("n_good"))
        parents = branches.groupBy(*parent).agg((F.sum("n_good") / F.sum("n")).alias("p"))
        apart = F.abs(F.col("n_good") / F.col("n") - F.col("p")) > DISTINCT * F.sqrt(F.col("p") * (1 - F.col("p")) / F.col("n"))
        own = branches.where(F.col("n") >= LEAST_LABELS).join(parents, parent).where(apart).select(*parent, "_segment", F.lit(True).alias("_own"))
        rows = rows.join(own, [*parent, "_segment"], "left").withColumn("template", F.when(
            F.col("_segment").isNull(), F.col("template")).otherwise(F.concat(
                "template", F.lit("/"), F.when(F.col("_own"), F.col("_segment")).otherwise(F.lit(WILDCARD))))).drop("_own", "_segment")
    return rows.drop("_segments")


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, template and its purity.

    ``pages`` has ``page_id``, ``url`` and ``good`` (1 or 0 for labelled pages, else null);
    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  Repeated pages stay repeated.  A
    null URL, or one without ``://``, has an empty host and path and is judged by the
    template of all such pages.  Without any label every template is allowed.
    """
    host, path = host_and_path(F.col("url"))
    rows = stored(path_templates(pages.select("page_id", "good", host.alias("host"), path.alias("path"))), "path_templates")
    counts = rows.groupBy("host", "template").agg(F.count("good").alias("n"), F.sum("good").alias("n_good"))
    overall = counts.agg(F.coalesce(F.sum("n_good") / F.nullif(F.sum("n"), F.lit(0)), F.lit(1.0)).alias("prior"))
    purity = (F.coalesce("n_good", F.lit(0)) + SMOOTHING * overall.scalar()) / (F.col("n") + SMOOTHING)
    judged = rows.withColumn("rule", longest_rule(rules)).join(
        counts.select("host", "template", purity.alias("purity")), ["host", "template"])
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    own = F.when(F.col("purity") < LEAST_PURITY, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, own).alias("verdict"), "template", "purity")
