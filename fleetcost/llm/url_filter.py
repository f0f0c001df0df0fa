"""URL filtering by rules, and by character models of accepted and rejected URLs.

Rules name a host and the start of a path; they hold for subdomains too, and the
longest that fits decides.  URLs without a rule are judged by two smoothed Markov models over
characters, one of accepted and one of rejected URLs.  A character's probability mixes
contexts of zero to ``ORDER - 1`` characters, each as far as it was seen.  The difference
of the log-likelihoods per character is compared with a limit, which is
calibrated so that at most ``MAX_LOST`` of the accepted URLs lie beyond it.

The models learn from every URL in the table.  Examples of rejected URLs are those whose host has a
word of ``REJECTED_WORDS``; all others stand for what is accepted.  Rules don't label examples: they may block a
language or a part of a site, which says nothing about the characters of bad URLs.  A host without such a word is
blocked if its characters resemble those that have one.  The models are exact counts of n-grams in a
table that grows with the URLs; these are scored by a join with it.  Null URLs and those without ``://``
have an empty host and path and no rule; the models allow what is empty.  Without examples of both kinds
all is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.llm.common import stored

ORDER = 5
PRIOR = 2.0
MODELS = ("accepted", "rejected")
# N-grams that make up this share of all are joined by broadcast, as one task would get too many of them; there are
# at most 1 / COMMON.
COMMON = 1e-4
# Log-odds are summed as whole numbers of this unit, so that the order of the sum doesn't matter.
UNIT = 2.0**-32
MAX_LOST = 0.01
# Parts of host names that mark gambling, adult, medicine, advertising and spam sites.
REJECTED_WORDS = ["ads", "adserver", "adult", "bets", "betting", "casino", "gambling", "pills", "poker", "porn", "spam", "tracker", "viagra", "xxx"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str], value: bool = False) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, or its verdict; null if none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        out = F.when(fits, F.lit(rules[rule] if value else rule)).otherwise(out)
    return out


def _grams(text: Column) -> Column:
    """The ``ORDER`` characters up to each character and up to the end, with line breaks before the first and as the end."""
    around = F.concat(F.lit("\n" * (ORDER - 1)), text, F.lit("\n"))
    return F.regexp_extract_all(around, F.lit(f"(?s)(?=(.{{{ORDER}}}))"), F.lit(1))


def train(urls: DataFrame) -> DataFrame:
    """How often each n-gram of one to ``ORDER`` characters occurs in ``urls(text, rejected)``, by model."""
    rejected = F.col("rejected").cast("long")
    longest = (urls.select(F.explode(_grams(F.col("text"))).alias("gram"), (1 - rejected).alias("accepted"), rejected.alias("rejected"))
               .groupBy("gram").agg(*(F.sum(m).alias(m) for m in MODELS)))
    ends = F.array(*(F.struct(F.lit(n).alias("n"), F.substring("gram", ORDER + 1 - n, n).alias("gram")) for n in range(1, ORDER + 1)))
    counts = longest.select(F.explode(ends).alias("end"), *MODELS).groupBy("end.n", "end.gram").agg(*(F.sum(m).alias(m) for m in MODELS))
    return stored(counts, "url-ngrams")


def _log_odds(counts: DataFrame, totals: dict[str, int]) -> DataFrame:
    """For each of the longest n-grams, the difference of its last character's log-probabilities under the two models, in ``UNIT``."""
    shorter = None
    for n in range(1, ORDER + 1):
        grams = counts.where(F.col("n") == n)
        if shorter is None:
            seen, before = {m: F.lit(totals[m]) for m in MODELS}, {m: F.lit(1 / 256) for m in MODELS}
        else:
            context = Window.partitionBy(F.substring("gram", 1, n - 1))
            grams = grams.select("*", *(F.sum(m).over(context).alias(f"{m}_seen") for m in MODELS))
            grams = grams.join(shorter, F.substring("gram", 2, n - 1) == F.col("end"))
            seen, before = {m: F.col(f"{m}_seen") for m in MODELS}, {m: F.col(f"{m}_p") for m in MODELS}
        p = {m: (F.col(m) + PRIOR * before[m]) / (seen[m] + PRIOR) for m in MODELS}
        if n < ORDER:
            shorter = grams.select(F.col("gram").alias("end"), *(p[m].alias(f"{m}_p") for m in MODELS))
    odds = F.log(p["rejected"]) - F.log(p["accepted"])
    return grams.select("gram", F.round(odds / UNIT).cast("long").alias("odds"), (F.col("accepted") + F.col("rejected")).alias("times"))


def score(urls: DataFrame, counts: DataFrame, totals: dict[str, int]) -> DataFrame:
    """``row`` and ``score`` of ``urls(row, text)``: the mean log-odds of a URL's characters for being rejected."""
    odds = stored(_log_odds(counts, totals), "url-log-odds")
    common = F.col("times") >= COMMON * sum(totals.values())
    grams = urls.select("row", F.explode(_grams(F.col("text"))).alias("gram"))
    often = F.broadcast(odds.where(common).select("gram", "odds"))
    found = grams.join(often, "gram").unionByName(grams.join(often, "gram", "left_anti").join(odds.where(~common).select("gram", "odds"), "gram"))
    return found.groupBy("row").agg((F.sum("odds") * UNIT / F.count("odds")).alias("score"))


def judge(pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block) for each row of ``pages``."""
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    host, path = F.col("host"), F.col("path")
    rejected = F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, REJECTED_WORDS)))
    ruled = matching_rule(host, path, rules, value=True)
    rows = stored(rows.select("*", matching_rule(host, path, rules).alias("rule"), ruled.alias("ruled"), F.concat(host, path).alias("text"),
                              F.monotonically_increasing_id().alias("row"),
                              rejected.alias("rejected")), "urls")
    counts = train(rows.select("text", "rejected"))
    totals = counts.where("n = 1").agg(*(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MODELS)).first().asDict()
    scored = stored(rows.join(score(rows.select("row", "text"), counts, totals), "row"), "url-scores")
    limit = float("inf")
    if all(totals.values()):
        limit = scored.where(~F.col("rejected")).agg(F.percentile_approx("score", 1 - MAX_LOST, 10_000)).first()[0]
    bad = (F.col("score") > F.greatest(F.lit(limit), F.lit(0.0))) & (F.col("text") != "")
    return scored.select("page_id", "host", "path", "rule", "score", F.coalesce("ruled", F.when(bad, "block").otherwise("allow")).alias("verdict"))
