"""URL filter: explicit rules first, then templates of paths learnt from what the rules decide.

A page's host and path are matched against rules for a host, with all its subdomains, and the start of a
path; the longest rule wins.  Pages that a rule decides are labelled examples.  For all others a tree of
path templates is built per host: digits become a wildcard, and where a branch has many different
continuations, these become one wildcard too.  A branch whose share of blocked examples does not differ
from its parent's by more than chance is merged with the parent.  A template is rejected when the
smoothed share of blocked examples is high.  One without examples is judged by the branches above it, where
each continuation with examples counts once: a rule for one section of a host says little about the others, and
rules for many say more.

Everything runs as DataFrame operations.  A null URL, or one without ``://``, has an empty host and path,
which no rule fits, and is allowed unless examples say otherwise.  Repeated rows are judged each, and each counts
as an example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.sources.stored import stored
from featurelake.sources.tables import read_table

# Host with path start, and verdict.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Levels of the tree; what lies deeper counts as part of the last level.
LEVELS = 5
# A branch's continuations become a wildcard from this many, if they are this share of its pages.
MANY, SHARE = 20, 0.1
# Examples that the neutral prior weighs, and the smoothed share of blocked examples that rejects a template.
PRIOR, REJECTED = 5.0, 0.8


def host_and_path(url: str) -> tuple[Column, Column]:
    start = F.locate("://", F.col(url))
    rest = F.when(start > 0, F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as (rule, verdict), or null."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        of_host, slash, start = rule.partition("/")
        fit = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(slash + start)
        fits.append(F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def inherited_shares(own: DataFrame) -> DataFrame:
    """``share`` of blocked continuations for branches without examples, from of (host), branch, n and k (examples, blocked ones).

    Each branch above smooths its own continuations' share with that of the branch above it.
    """
    size = F.size("branch")
    stem = F.slice("branch", 1, F.col("length"))
    above = (
        own.where((F.col("n") > 0) & (size > 1))
        .withColumn("length", F.explode(F.sequence(F.lit(1), size - 1)))
        .groupBy(F.col("of").alias("above_of"), stem.alias("stem"), F.get("branch", F.col("length")).alias("next"))
        .agg((F.sum("k") / F.sum("n")).alias("share"))
        .groupBy("above_of", "stem")
        .agg(F.count("*").alias("kinds"), F.sum("share").alias("blocked"))
    )
    return (
        own.where(F.col("n") == 0)
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1)))))
        .join(above, (F.col("of") == F.col("above_of")) & (stem == F.col("stem")))
        .groupBy(F.col("of").alias("open_of"), F.col("branch").alias("open_branch"))
        .agg(F.array_sort(F.collect_list(F.struct("length", "kinds", "blocked"))).alias("levels"))
        .select("open_of", "open_branch", F.aggregate("levels", F.lit(0.5), lambda s, b: (b["blocked"] + PRIOR * s) / (b["kinds"] + PRIOR)).alias("share"))
    )


def path_templates(examples: DataFrame) -> DataFrame:
    """``rejected`` for each host and shape, from host, shape (path segments without digits), pages, labelled and blocked."""
    tree = examples.withColumn("template", F.col("shape"))
    for level in range(LEVELS):
        at = (F.size("template") > level) & (F.get("template", F.lit(level)) != "*")
        above = F.slice("template", 1, level)
        branches = (
            tree.where(F.size("template") > level)
            .groupBy(F.col("host").alias("of"), above.alias("above"))
            .agg(F.countDistinct(F.get("template", F.lit(level))).alias("kinds"), F.sum("pages").alias("all"))
            .where((F.col("kinds") >= MANY) & (F.col("kinds") >= SHARE * F.col("all")))
        )
        widened = F.concat(above, F.array(F.lit("*")), F.slice("template", level + 2, LEVELS))
        tree = stored(
            tree.join(branches, (F.col("host") == F.col("of")) & (above == F.col("above")), "left").select(
                "host", "shape", "pages", "labelled", "blocked",
                F.when(F.col("of").isNotNull() & at, widened).otherwise(F.col("template")).alias("template"),
            ),
            "templates",
        )

    def summed(*by: Column) -> DataFrame:
        return tree.groupBy(F.col("host").alias("of"), *by).agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))

    own = summed(F.col("template").alias("branch"))
    parent = F.slice("template", 1, F.greatest(F.size("template") - 1, F.lit(0)))
    parents = summed(parent.alias("stem")).select(F.col("of").alias("parent_of"), "stem", F.col("n").alias("parent_n"), F.col("k").alias("parent_k"))
    # Two shares are alike if they differ by less than two standard errors of the pooled share.
    pooled = F.try_divide("parent_k", "parent_n")
    error = F.sqrt(F.try_divide(pooled * (1 - pooled), F.col("n")))
    alike = F.coalesce((F.col("n") > 0) & (F.abs(F.try_divide("k", "n") - pooled) <= 2 * error), F.lit(False))
    k, n = (F.when(alike, F.col(f"parent_{c}")).otherwise(F.col(c)) for c in ("k", "n"))
    stem = F.slice("branch", 1, F.greatest(F.size("branch") - 1, F.lit(0)))
    share = F.when(F.col("n") > 0, (k + PRIOR / 2) / (n + PRIOR)).otherwise(F.coalesce("share", F.lit(0.5)))
    judged = (
        own.join(parents, (F.col("of") == F.col("parent_of")) & (stem == F.col("stem")))
        .join(inherited_shares(own), (F.col("of") == F.col("open_of")) & (F.col("branch") == F.col("open_branch")), "left")
        .select("of", "branch", (share >= REJECTED).alias("rejected"))
    )
    return tree.join(judged, (F.col("host") == F.col("of")) & (F.col("template") == F.col("branch"))).select("host", "shape", "rejected")


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url)."""
    host, path = host_and_path("url")
    shape = F.split(F.regexp_replace("path", "[0-9]+", "*"), "/", LEVELS)
    judged = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
        .select("page_id", "host", "path", "fit.rule", "fit.verdict", shape.alias("shape"))
    )
    examples = judged.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("verdict").alias("labelled"), F.count_if(F.col("verdict") == "block").alias("blocked")
    )
    templates = path_templates(stored(examples, "templates")).select(F.col("host").alias("of"), F.col("shape").alias("like"), "rejected")
    learnt = F.when(F.col("rejected"), "block").otherwise("allow")
    open_ones = judged.where(F.col("verdict").isNull()).join(templates, (F.col("host") == F.col("of")) & (F.col("shape") == F.col("like")), "left")
    return (
        judged.where(F.col("verdict").isNotNull())
        .select("page_id", "host", "path", "rule", "verdict")
        .unionByName(open_ones.select("page_id", "host", "path", "rule", learnt.alias("verdict")))
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"))
