"""Filtering pages by url: host and path rules first, a character language model for the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinecrate.sources.sinks import stage

# (host, path, verdict). A rule fits its host and all subdomains.
Rule = tuple[str, str, str]

# The longest sequence the model looks at: a character and the four before it.
GRAM = 5
START = "\x02"


def url_host(url: str) -> Column:
    """What follows the first :// up to /, ?, # or the end, A-Z lower-cased; empty for null or without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_letters(url: str) -> Column:
    """The whole url with A-Z lower-cased up to the end of its host; empty for null."""
    start = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    lower = F.translate(start, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.concat(lower, F.substring(F.col(url), F.length(start) + 1, F.length(url))), F.lit(""))


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits the columns host and path, as (rule, verdict); null if none does."""
    fits = [F.when((F.col("host").eqNullSafe(host) | F.col("host").endswith(f".{host}"))
                   & F.col("path").startswith(path), F.struct(F.lit(host + path).alias("rule"),
                                                              F.lit(verdict).alias("verdict")))
            for host, path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def gram_scores(grams: DataFrame) -> DataFrame:
    """(gram, score): how much likelier each character is after its predecessors in allowed than in blocked urls.

    ``grams`` holds distinct grams with their counts ``allow`` and ``block``.
    Probabilities are smoothed from short contexts to long ones (Witten and
    Bell): a context that was seen rarely, or never, leans on the next shorter one.
    """
    model = None
    for length in range(1, GRAM + 1):
        context = Window.partitionBy(F.substring("gram", 1, length - 1))
        level = grams.groupBy(F.expr(f"right(gram, {length})").alias("gram")).agg(
            *[F.sum(side).alias(side) for side in ("allow", "block")])
        level = level.select("gram", "allow", "block", *[c for side in ("allow", "block") for c in (
            F.sum(side).over(context).alias(f"{side}_n"),
            F.sum((F.col(side) > 0).cast("int")).over(context).alias(f"{side}_kinds"))])
        if model is None:
            level = level.withColumns({f"{side}_short": F.lit(1 / 256) for side in ("allow", "block")})
        else:
            level = level.join(model, F.expr(f"right(gram, {length - 1})") == F.col("shorter"))
        model = level.select(F.col("gram").alias("shorter"), *[F.expr(
            f"if({side}_n = 0, {side}_short, ({side} + {side}_kinds * {side}_short) / ({side}_n + {side}_kinds))"
        ).alias(f"{side}_short") for side in ("allow", "block")])
    return model.select(F.col("shorter").alias("gram"), F.log(F.col("allow_short") / F.col("block_short")).alias("score"))


def filter_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """A verdict for every page's url: (page_id, host, path, rule, verdict, score).

    The longest fitting rule decides. Urls that no rule fits are judged whole,
    query string and fragment included, by two character models, learned from the urls that rules allow and block: score
    is the mean log ratio of the two likelihoods per character, and the
    threshold is set on a fifth of the ruled urls that the models never saw.

    ``pages`` needs page_id and url; further columns are
    ignored. Null urls and urls without :// have an empty host and path and fit
    no rule. Null and empty urls score 0, as all do when rules fit no url at all. An empty
    table gives no rows.
    """
    urls = stage(pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"),
                               url_letters("url").alias("letters"))
                 .withColumn("match", matching_rule(rules))
                 .withColumn("held_out", F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0), "urls")
    padded = F.concat(F.lit(START * (GRAM - 1)), "letters")
    places = F.sequence(F.lit(1), F.length("letters"))
    grams = urls.filter("letters <> ''").withColumn("padded", padded).select(
        "page_id", F.when(~F.col("held_out"), F.col("match.verdict")).alias("teaches"),
        F.explode(F.transform(places, lambda i: F.substring(F.col("padded"), i, F.lit(GRAM)))).alias("gram"))
    counts = stage(grams.groupBy("gram").agg(*[
        F.count(F.when(F.col("teaches") == side, 1)).alias(side) for side in ("allow", "block")]), "url_grams")
    scores = grams.join(gram_scores(counts), "gram").groupBy("page_id").agg(F.avg("score").alias("score"))
    judged = stage(urls.join(scores, "page_id", "left").withColumn("score", F.coalesce("score", F.lit(0.0))),
                   "url_scores")
    # Halfway between the weakest allowed and the strongest blocked urls, a twentieth of each set aside.
    sides = judged.filter("held_out").agg(*[F.percentile_approx(
        F.when(F.col("match.verdict") == side, F.col("score")), q, 1000) for side, q in (("allow", 0.05), ("block", 0.95))])
    known = [x for x in sides.first() if x is not None]
    threshold = sum(known) / 2 if len(known) == 2 else 0.0
    verdict = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return judged.select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                         F.coalesce("match.verdict", verdict).alias("verdict"), "score")
