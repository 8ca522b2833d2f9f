"""Judge URLs by host rules, and by two character models where no rule fits.

A rule names a host, with all its subdomains, and the beginning of a path; the longest one that fits a URL decides.
URLs decided by rules are also examples: one character model learns from the allowed ones and another from the
blocked ones.  Each predicts a character from up to three before it.  The order varies with what is known: counts
after a long context are blended with the prediction of the next shorter one, which weighs as much as the context
has had different successors (Witten-Bell smoothing), and a context never seen leaves it all to the shorter one.

A URL's score is the mean logarithm, over its characters, of how much likelier the model of allowed URLs makes them.
A fifth of the examples, chosen by hash, is kept from the models and sets the limit: the one at which the shares of
allowed and of blocked URLs on the wrong side add up to the least.

Characters are folded to 33 symbols, so the models hold at most 33^4 entries however many URLs there are, and can be
broadcast.  A NULL URL counts as an empty one.  Repeated rows each get a verdict, and each count as an example.  Without
examples of both kinds, no URL is likelier to be blocked, and those without a rule are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from siteward.llm.common import read_documents, settled

# Verdict, and host with the beginning of a path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
ORDER = 3
# Letters, "0" for every digit, ". / -", "_" for anything else, "^" before the start and "$" at the end.
SYMBOLS = 33
# One example in so many is kept from the models to set the limit.
HELD_OUT = 5
# Scores are told apart in steps of this size when the limit is set.
STEP = 0.01

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = "(?s)^.*?://([^/?#]*)([^?#]*)"


def url_parts(url: Column) -> tuple[Column, Column]:
    """A URL's host, with A-Z in lower case, and path; both are empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, _PARTS, 1), _UPPER, _LOWER), F.regexp_extract(text, _PARTS, 2)


def deciding_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both are NULL if none does."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        on_host = (host == name) | host.endswith(f".{name}")
        fits.append((on_host & path.startswith(slash + start), rule, verdict))
    return (
        F.coalesce(F.lit(None).cast("string"), *(F.when(test, rule) for test, rule, _ in fits)),
        F.coalesce(F.lit(None).cast("string"), *(F.when(test, verdict) for test, _, verdict in fits)),
    )


def _characters(url: Column) -> Column:
    """Each character of a folded URL together with the ``ORDER`` characters before it."""
    folded = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "[^a-z0-9./-]", "_")
    text = F.concat(F.lit("^" * ORDER), F.translate(folded, "123456789", "000000000"), F.lit("$"))
    return F.regexp_extract_all(text, F.lit(f"(?=(.{{{ORDER + 1}}}))"), F.lit(1))


def character_ratios(examples: DataFrame) -> DataFrame:
    """(gram, ratio): how much likelier each last character is after the others in allowed URLs, as a logarithm.

    ``examples`` has a ``url`` and an ``example_of``: allow, block or NULL.  All URLs to be judged must be among
    them, as only characters that they hold get a ratio.
    """
    of = {kind: F.count_if(F.col("example_of") == kind).alias(kind) for kind in ("allow", "block")}
    grams = settled(
        examples.select("example_of", F.explode(_characters(F.col("url"))).alias("gram")).groupBy("gram").agg(*of.values()),
        "url-characters",
    )
    known = None
    for order in range(ORDER + 1):
        counts = grams.groupBy(F.right("gram", F.lit(order + 1)).alias("gram")).agg(*(F.sum(k).alias(k) for k in of))
        counts = counts.withColumn("context", F.expr(f"left(gram, {order})"))
        contexts = counts.groupBy("context").agg(
            *(F.sum(k).alias(f"{k}_all") for k in of), *(F.count_if(F.col(k) > 0).alias(f"{k}_kinds") for k in of)
        )
        rows = counts.join(F.broadcast(contexts), "context")
        if known is None:
            shorter = {k: F.lit(1 / SYMBOLS) for k in of}
        else:
            rows = rows.withColumn("shorter", F.right("gram", F.lit(order))).join(F.broadcast(known), "shorter")
            shorter = {k: F.col(f"{k}_shorter") for k in of}
        chances = {
            k: F.when(F.col(f"{k}_all") == 0, shorter[k]).otherwise(
                (F.col(k) + F.col(f"{k}_kinds") * shorter[k]) / (F.col(f"{k}_all") + F.col(f"{k}_kinds"))
            )
            for k in of
        }
        known = rows.select(F.col("gram").alias("shorter"), *(chances[k].alias(f"{k}_shorter") for k in of))
    return known.select(F.col("shorter").alias("gram"), F.log(F.col("allow_shorter") / F.col("block_shorter")).alias("ratio"))


def score_limit(scored: DataFrame) -> float:
    """The score from which on URLs are allowed, set on (score, example_of) rows; minus infinity without both kinds."""
    bins = scored.groupBy(F.floor(F.col("score") / STEP).alias("bin")).agg(
        F.count_if(F.col("example_of") == "allow").alias("allow"), F.count_if(F.col("example_of") == "block").alias("block")
    )
    # The bins are few, however many URLs there are: a score is a mean of logarithms of bounded ratios.
    before = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wrong = (
        F.try_divide(F.coalesce(F.sum("allow").over(before), F.lit(0)), F.sum("allow").over(every))
        + 1 - F.try_divide(F.coalesce(F.sum("block").over(before), F.lit(0)), F.sum("block").over(every))
    )
    # The limit lies half-way between a bin and the one before.
    end_before = F.coalesce(F.lag("bin").over(Window.orderBy("bin")) + 1, "bin")
    limits = bins.select(wrong.alias("wrong"), ((F.col("bin") + end_before) / 2 * STEP).alias("limit"))
    best = limits.where("wrong IS NOT NULL").agg(F.min(F.struct("wrong", "limit"))["limit"].alias("limit")).first()
    return float("-inf") if best.limit is None else best.limit


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of ``pages``.

    ``rules`` is a short list, written into the plan.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, ruling = deciding_rule(F.col("host"), F.col("path"), rules)
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    judged = parts.select("*", rule.alias("rule"), ruling.alias("ruling"), held_out.alias("held_out"))
    ratios = settled(character_ratios(judged.select("url", F.when(~F.col("held_out"), F.col("ruling")).alias("example_of"))),
                     "url-character-ratios")
    # A key for each row, so that repeated rows stay apart.
    keyed = judged.withColumn("row", F.monotonically_increasing_id())
    characters = keyed.select("*", F.explode(_characters(F.col("url"))).alias("gram"))
    scored = settled(
        characters.drop("url").join(F.broadcast(ratios), "gram")
        .groupBy("row", "page_id", "host", "path", "rule", "ruling", "held_out").agg(F.avg("ratio").alias("score")),
        "scored-urls",
    )
    limit = score_limit(scored.where("held_out AND ruling IS NOT NULL").select("score", F.col("ruling").alias("example_of")))
    by_model = F.when(F.col("score") >= limit, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruling", by_model).alias("verdict"), "score")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The host, path, deciding rule, verdict and score of every page's URL."""
    return judge_urls(read_documents(spark, root, "pages"))
