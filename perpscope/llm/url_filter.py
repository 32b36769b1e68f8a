"""Filtering URLs by rules and, where none fits, by character language models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpscope.llm.storage import stored

ORDER = 5                 # characters of context
START, END = "\x02", "\x03"
HOLDOUT = 5               # one URL in so many sets the threshold
COMMON = 20_000           # a gram with more than one in so many of all places is common


class UrlRule(NamedTuple):
    """A verdict for a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith(f".{self.host}")
        return host & F.col("path").startswith(self.path)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()), F.regexp_extract(url, parts, 2)


def _without_rule(url: Column, host: Column, rules: Sequence[UrlRule]) -> Column:
    """The URL less the host ending and the path start that its rule matched.

    Left in, they would be all that the models learn, as they part the URLs
    that rules allow from those they block without an exception.
    """
    host_end = F.instr(url, F.lit("://")) + 2 + F.length(host)
    read = [F.when(r.fits(), F.concat(F.substring(url, F.lit(1), host_end - len(r.host)),
                                      F.substring(url, host_end + len(r.path) + 1, F.length(url)))) for r in rules]
    return F.coalesce(*read, url)


def _grams(urls: DataFrame) -> DataFrame:
    """Each character of each URL with its context, as strings of ORDER + 1."""
    padded = F.concat(F.lit(START * ORDER), F.col("read"), F.lit(END))
    return urls.select("url_id", "held_out", "accepted", "rejected",
                       F.explode(F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{ORDER + 1}}}))."), F.lit(1))).alias("gram"))


def log_ratios(grams: DataFrame) -> DataFrame:
    """Log-likelihood of each gram's last character, accepted minus rejected.

    ``grams`` has ``gram`` and its counts ``accepted`` and ``rejected``.  Each
    order of context is smoothed with the next shorter one in proportion to
    how many different characters followed the context; a context that a
    model never saw leaves its probability as the shorter one gives it.  The
    table grows with the variety of the URLs.
    """
    classes = ("accepted", "rejected")
    shorter = None
    for length in range(1, ORDER + 2):
        rows = (grams.groupBy(F.right("gram", F.lit(length)).alias("gram")).agg(*[F.sum(c).alias(c) for c in classes])
                     .withColumn("context", F.left("gram", F.lit(length - 1))))
        if shorter is None:
            rows = rows.select("*", *[(1 / F.count(F.lit(1)).over(Window.partitionBy("context"))).alias(f"{c}_p") for c in classes])
        else:
            rows = rows.join(shorter, F.right(rows["gram"], F.lit(length - 1)) == shorter["suffix"])
        followed = Window.partitionBy("context")

        def smoothed(c: str) -> Column:
            kinds = F.sum((F.col(c) > 0).cast("long")).over(followed)
            seen = F.sum(c).over(followed)
            return F.coalesce(F.try_divide(F.col(c) + kinds * F.col(f"{c}_p"), seen + kinds), F.col(f"{c}_p"))

        shorter = rows.select(F.col("gram").alias("suffix"), *[smoothed(c).alias(f"{c}_p") for c in classes])
    return shorter.select(F.col("suffix").alias("gram"), (F.log("accepted_p") - F.log("rejected_p")).alias("log_ratio"))


def _mean_ratios(grams: DataFrame, model: DataFrame) -> DataFrame:
    """The mean log ratio over each URL's grams, as ``score``.

    Grams such as those of ``https://`` are in most URLs.  The few common ones
    are broadcast, so that no task gets all places of one gram; the others,
    which nothing bounds, are never broadcast.
    """
    often = model.agg(F.sum("places") / COMMON).scalar()
    common, rare = model.filter(F.col("places") > often), model.filter(F.col("places") <= often)
    each = grams.select("url_id", "gram")
    parts = [each.join(F.broadcast(common), "gram"),
             each.join(F.broadcast(common.select("gram")), "gram", "left_anti").join(rare.hint("merge"), "gram")]
    sums = [p.groupBy("url_id").agg(F.sum("log_ratio").alias("total"), F.count(F.lit(1)).alias("n")) for p in parts]
    return sums[0].union(sums[1]).groupBy("url_id").agg((F.sum("total") / F.sum("n")).alias("score"))


def _threshold(scored: DataFrame) -> DataFrame:
    """One row: the score halfway between accepted and rejected URLs.

    That is where most rejected URLs lie below and most accepted ones above;
    0 if there aren't both.  Scores are counted in steps of a hundredth, so
    the ordered table is small.
    """
    steps = scored.groupBy(F.round("score", 2).alias("step")).agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r"))
    upward, everything = Window.orderBy("step"), Window.partitionBy()

    def below(c: str) -> Column:
        return F.sum(c).over(upward.rowsBetween(Window.unboundedPreceding, -1)) / F.sum(c).over(everything)

    return (steps.filter("a + r > 0")
                 .withColumn("gain", F.when((F.sum("a").over(everything) > 0) & (F.sum("r").over(everything) > 0),
                                            below("r") - below("a")))
                 .withColumn("middle", (F.col("step") + F.lag("step").over(upward)) / 2)
                 .filter("gain > 0")
                 .agg(F.coalesce(F.max(F.struct("gain", "middle"))["middle"], F.lit(0.0)).alias("threshold")))


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Allow or block each page by its URL.

    Reads ``page_id`` and ``url``; a null URL, or one without ``://``, has an
    empty host and path.  Returns one row per input row: ``page_id``,
    ``host``, ``path``, the longest ``rule`` that fits (else null), its
    ``score`` and the ``verdict``.  An empty table gives no rows.

    Where no rule fits, two character models decide: one of the URLs that
    rules allow, one of those they block.  The score is the mean difference
    of log-likelihood per character.  The threshold comes from URLs held out
    of the models; without any, it is 0.

    The models read whole URLs as they are written, query and fragment
    included, but for the part that a rule matched.  Only identical URLs are
    scored together.
    """
    host, path = split_url(F.col("url"))
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    judged = (pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
                   .withColumn("rule", F.coalesce(F.lit(None).cast("string"), *[F.when(r.fits(), r.host + r.path) for r in ordered]))
                   .withColumn("read", _without_rule(F.col("url"), F.col("host"), ordered))
                   .withColumn("ruled", F.coalesce(F.lit(None).cast("string"), *[F.when(r.fits(), r.verdict) for r in ordered])))
    count = {c: F.count_if(F.col("ruled") == v).alias(c) for c, v in (("accepted", "allow"), ("rejected", "block"))}
    urls = stored(judged.groupBy("url", "read").agg(*count.values())
                        .withColumn("held_out", F.pmod(F.xxhash64("url"), F.lit(HOLDOUT)) == 0)
                        .withColumn("url_id", F.monotonically_increasing_id()), "urls")

    grams = _grams(urls)
    learned = {c: F.sum(F.when(~F.col("held_out"), F.col(c)).otherwise(0)).alias(c) for c in count}
    counts = stored(grams.groupBy("gram").agg(*learned.values(), F.count(F.lit(1)).alias("places")), "url_grams")
    model = stored(log_ratios(counts).join(counts.select("gram", "places"), "gram"), "url_model")
    means = _mean_ratios(grams, model)
    scored = stored(urls.join(means, "url_id").select("url", "held_out", "accepted", "rejected", "score"), "url_scores")
    threshold = _threshold(scored.filter("held_out")).scalar()
    scores = scored.select(F.col("url").alias("scored_url"), "score")
    return (judged.join(scores, judged["url"] == scores["scored_url"], "left")
                  .select("page_id", "host", "path", "rule",
                          F.coalesce("ruled", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"),
                          "score"))
