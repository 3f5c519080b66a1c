"""Accepting or blocking pages by their URL.

Host rules decide where they apply.  Every other URL is judged by how it is
spelled: two character models, one of the URLs that rules allow and one of
those that rules block, give each character a probability from the characters
before it.  Contexts of up to five characters count, and the rarer one is, the
more the next shorter one decides.  The mean log-ratio of the two models,
shifted so that it separates the ruled URLs best, decides.  A ruled URL is
scored without its own part in the counts, so that it shows how the models do
on new ones.  Counting, smoothing, calibration and scoring are DataFrame
operations.

The models grow with the variety of the URLs.  They are joined like any other
table and only broadcast while Spark finds them small enough.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.sinks.stage import StagedTables

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Characters that the models tell apart; all others count as "*".
_KEPT = r"[^a-z0-9/.:?=&_#%~+-]"


@dataclass(frozen=True)
class Rule:
    """``host`` with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule], field: str = "name") -> Column:
    """A field of the longest rule that fits, or NULL; for lists of up to some hundred rules."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = (host == rule.host) | host.endswith("." + rule.host)
        found = F.when(fits & path.startswith(rule.path), F.lit(getattr(rule, field))).otherwise(found)
    return found


def _grams(url: Column, context: int) -> Column:
    """Each character of the folded URL with the ``context`` ones before it."""
    folded = F.concat(F.lit("^" * context), F.regexp_replace(F.translate(url, _UPPER, _LOWER), _KEPT, "*"))
    return F.transform(
        F.sequence(F.lit(1), F.length(folded) - context), lambda i: F.substring(folded, i, F.lit(context + 1))
    )


def _log_ratios(counts: DataFrame, weight: float, context: int) -> DataFrame:
    """Log-ratios of the two models from (gram, allowed, blocked) counts.

    A character's probability is its count after a context plus ``weight`` times
    its probability after the next shorter one, over the context's count plus
    ``weight``; without any context, all characters are equally likely first.
    ``new`` is the ratio for URLs outside the counts, ``allow`` and ``block``
    that for URLs of these classes, less one occurrence of their own.
    """
    models = {"p_allow": ("allowed", 0), "p_block": ("blocked", 0), "q_allow": ("allowed", 1), "q_block": ("blocked", 1)}
    shorter = None
    for length in range(1, context + 2):
        level = counts.groupBy(F.substring("gram", context + 2 - length, length).alias("gram")).agg(
            F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")
        )
        # One row for each character that follows: no more than the alphabet has.
        same_context = Window.partitionBy(F.substring("gram", 1, length - 1))
        level = level.select(
            "*", *(F.sum(c).over(same_context).alias(f"all_{c}") for c in ("allowed", "blocked"))
        )
        if shorter is None:
            level = level.select("*", *(F.lit(1.0 / 48).alias(f"shorter_{m}") for m in models))
        else:
            renamed = shorter.select(F.col("gram").alias("end"), *(F.col(m).alias(f"shorter_{m}") for m in models))
            level = level.join(renamed, F.substring("gram", 2, length - 1) == F.col("end"))
        less = lambda column, own: F.greatest(F.col(column) - own, F.lit(0))
        shorter = level.select("gram", *(
            ((less(c, own) + weight * F.col(f"shorter_{m}")) / (less(f"all_{c}", own) + weight)).alias(m)
            for m, (c, own) in models.items()
        ))
    ratio = lambda allow, block: F.log(F.col(allow) / F.col(block))
    return shorter.select(
        "gram",
        ratio("p_allow", "p_block").alias("new"),
        ratio("q_allow", "p_block").alias("allow"),
        ratio("p_allow", "q_block").alias("block"),
    )


def judge(
    pages: DataFrame,
    rules: list[Rule],
    key: str = "page_id",
    url: str = "url",
    weight: float = 2.0,
    context: int = 5,
) -> DataFrame:
    """Each page's ``key``, host, path, rule, score and verdict (``allow`` or ``block``).

    ``score`` is the calibrated mean log-ratio, positive for URLs spelled like
    allowed ones.  A NULL or empty URL, and any URL while the rules allow or
    block none, has a score of 0 and is allowed.  Pages repeated under one key
    are judged one by one.
    """
    host, path = url_host(F.col("_url")), url_path(F.col("_url"))
    parted = (
        pages.select(F.col(key), F.col(url).alias("_url"))
        .select(key, "_url", host.alias("host"), path.alias("path"))
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("_ruled", matching_rule(F.col("host"), F.col("path"), rules, "verdict"))
    )
    staged = StagedTables(pages.sparkSession, "url-filter")
    spelled = parted.where(F.length("_url") > 0)
    count = lambda verdict: F.count(F.when(F.col("_ruled") == verdict, 1))
    counts = (
        spelled.select("_ruled", F.explode(_grams(F.col("_url"), context)).alias("gram"))
        .groupBy("gram")
        .agg(count("allow").alias("allowed"), count("block").alias("blocked"))
    )
    ratios = staged.put(_log_ratios(staged.put(counts, "counts"), weight, context), "ratios")
    # Equal URLs are scored once; the rules see nothing but the URL.
    # They are dealt anew, as each becomes some dozens of rows, which the sizes so far don't show.
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = spelled.groupBy("_url", "_ruled").agg(F.count("*").alias("_copies")).repartition(tasks)
    ratio = F.when(F.col("_ruled") == "allow", F.col("allow")).when(F.col("_ruled") == "block", F.col("block"))
    scores = (
        distinct.select("*", F.explode(_grams(F.col("_url"), context)).alias("gram"))
        .join(ratios, "gram")
        .groupBy("_url", "_ruled", "_copies")
        .agg(F.avg(ratio.otherwise(F.col("new"))).alias("_raw"))
    )
    scored = staged.put(scores, "scores")
    staged.drop("counts", "ratios")
    shift = _threshold(scored)
    score = F.coalesce(F.col("_raw") - F.coalesce(shift.scalar(), F.lit(0.0)), F.lit(0.0))
    judged = parted.join(scored.select("_url", "_raw"), "_url", "left").withColumn("score", score)
    by_score = F.when(F.col("score") >= 0, "allow").otherwise("block")
    return judged.select(
        key, "host", "path", "rule", F.coalesce("_ruled", by_score).alias("verdict"), "score"
    )


def _threshold(scored: DataFrame) -> DataFrame:
    """One row: the score from which on ruled URLs are mostly allowed ones.

    Scores fall into at most 2001 bins of 0.005.  The border with the best mean
    of the two classes' hit rates wins, the lowest one among equals, and lies
    halfway between the scores on either side.
    """
    bins = (
        scored.where(F.col("_ruled").isNotNull())
        .groupBy(F.round(F.greatest(F.least("_raw", F.lit(5.0)), F.lit(-5.0)) / 0.005).alias("bin"))
        .agg(
            F.sum(F.when(F.col("_ruled") == "allow", F.col("_copies")).otherwise(0)).alias("allowed"),
            F.sum(F.when(F.col("_ruled") == "block", F.col("_copies")).otherwise(0)).alias("blocked"),
        )
    )
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0)) / F.sum(c).over(whole)
    gained = bins.select(
        "bin",
        (share("blocked", below) - share("allowed", below)).alias("gain"),
        ((F.col("bin") + F.coalesce(F.max("bin").over(below), F.col("bin") - 1)) / 2 * 0.005).alias("border"),
    )
    return gained.agg(F.min_by("border", F.struct(-F.col("gain"), F.col("bin"))))
