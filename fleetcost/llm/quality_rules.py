"""Quality rules whose limits follow the corpus instead of being fixed.

Two rules are absolute: a text has ``MIN_WORDS`` words or more, and repeated
five-word windows cover at most ``MAX_REPEATED`` percent of them.  The others
compare a text with texts like it.  For every language and source, mergeable
quantile sketches summarise each measure over the texts that pass the absolute
rules, copies counted once, and the sketches of a language's sources merge into those
of the language.  A text goes if a measure lies beyond the limits of its source or
those of its language.  A source where most texts are bad is thus still held to its
language, and one with few texts has limits no narrower than its language's.

Null and empty texts have no words, so they fail the first rule.  A null
language or source is a group of its own.  Repeated rows get the same verdict.
Input columns named like an output column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.common import let, stored, words_of
from fleetcost.session import checkpointed

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 20

# Symbols and characters for each word, and the share of lines that repeat one before, each with what it is counted over.
# A limit lies SPREAD times as far from the median as the 0.75 quantile (above) or the 0.25 quantile (below). In texts with
# fewer words or lines than the language's median, it is wider by the root of the ratio, as means over few vary more.
# Where most texts have none, these quantiles are equal. The distance is then the noise of counting: a typical text can't
# tell a rate below one in its length from zero, and by chance rates vary with the root of it over the text's own length.
SPREAD = 8.0
MEASURES = {"n_symbols": "n_words", "word_chars": "n_words", "n_dup_lines": "n_lines"}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeat_words(words: Column) -> Column:
    """How many words lie in five-word windows that occur twice or more."""
    def covered(hashes: Column) -> Column:
        # Equal windows are neighbours once sorted; their places are then sorted again, to count each word once.
        places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0))
                .otherwise(let(let(places, repeated), total)))

    def repeated(places: Column) -> Column:
        equal = F.filter(places, lambda p, i: p["h"].eqNullSafe(F.get(places, i - 1)["h"]) | p["h"].eqNullSafe(F.get(places, i + 1)["h"]))
        return F.sort_array(F.transform(equal, lambda p: p["i"]))

    def total(at: Column) -> Column:
        rest = F.size(at) - 1
        new = F.zip_with(F.slice(at, 2, rest), F.slice(at, 1, rest), lambda i, before: F.least(i - before, F.lit(WINDOW)))
        return F.aggregate(new, F.lit(WINDOW), lambda n, more: n + more)

    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.size(hashes) - (WINDOW - 1)),
                           lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))))

    return (F.when(F.size(words) <= WINDOW, F.lit(0))
            .otherwise(let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), covered)))


def _lines(text: Column) -> Column:
    """The lines of a text that aren't blank; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")


def text_counts(text: Column) -> Column:
    """A struct with the ``COUNTS`` of a text."""
    lines, text = _lines(text), F.coalesce(text, F.lit(""))
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeat_words(words).cast("long").alias("n_repeat_words"),
    ))


def _quantiles(sketches: DataFrame, keys: list[str], name: str) -> DataFrame:
    """For each group: an array with the median of every measure and the spread on both sides, and its median lengths."""
    def spread(sketch: str) -> Column:
        at = F.kll_sketch_get_quantile_double(sketch, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        return let(at, lambda q: F.struct(q[1].alias("median"), (q[1] - q[0]).alias("below"), (q[2] - q[1]).alias("above")))
    typical = F.struct(*(F.kll_sketch_get_quantile_double(x, F.lit(0.5)).alias(x) for x in ("n_words", "n_lines")))
    return sketches.select(*keys, F.array(*map(spread, MEASURES)).alias(name), typical.alias(f"{name}_typical"))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", whole: bool = False) -> DataFrame:
    """``docs`` with the ``COUNTS`` of each text, ``base_failed`` (an absolute rule) and ``kept``.

    The rows are stored once with their counts, so that texts are counted
    a single time, without their texts.  ``whole`` tells that other columns hold the
    texts too: the rows then go to a checkpoint, which Spark can clean up after use.
    """
    names = [c for c in docs.columns if c.lower() not in {*COUNTS, "base_failed", "kept"} and c != text]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"),
                       F.struct(F.col(lang).alias("lang"), F.col(source).alias("source")).alias("like"),
                       text_counts(F.col(text)).alias("counts"), F.size(_lines(F.col(text))).alias("n_lines"))
    rows = checkpointed(rows) if whole else stored(rows, "quality-counts")
    n = F.col("counts.n_words")
    failed = (n < MIN_WORDS) | (100 * F.col("counts.n_repeat_words") > MAX_REPEATED * n)
    lengths = {"n_words": F.greatest(n, F.lit(1)).cast("double"), "n_lines": F.greatest("n_lines", F.lit(1)).cast("double")}
    measures = {m: F.col(f"counts.{m}") / lengths[over] for m, over in MEASURES.items()}

    good = rows.where(~failed).select("like", "counts", "n_lines").distinct()
    sketched = {**lengths, **measures}
    by_source = stored(good.groupBy("like").agg(*(F.kll_sketch_agg_double(v).alias(m) for m, v in sketched.items())), "quality-sketches")
    by_lang = (by_source.groupBy(F.struct("like.lang", F.lit(None).cast("string").alias("source")).alias("like"))
               .agg(*(F.kll_merge_agg_double(m).alias(m) for m in sketched)))
    own, shared = _quantiles(by_source, ["like"], "own"), _quantiles(by_lang, ["like.lang"], "shared")
    limits = stored(own.join(shared, F.col("like.lang").eqNullSafe(F.col("lang")))
                    .select(F.col("like").alias("group"), "own", "shared", "shared_typical"), "quality-limits")

    within = F.lit(True)
    for i, (m, value) in enumerate(measures.items()):
        length, typical = lengths[MEASURES[m]], F.col("shared_typical")[MEASURES[m]]
        wider, noise = F.sqrt(F.greatest(typical / length, F.lit(1.0))), 1 / F.sqrt(typical * length)
        for group in (F.col("own")[i], F.col("shared")[i]):
            below, above = (SPREAD * F.greatest(wider * F.greatest(group[side], F.col("shared")[i][side]), noise) for side in ("below", "above"))
            within = within & value.between(group["median"] - below, group["median"] + above)
    return (rows.join(limits, F.col("like").eqNullSafe(F.col("group")), "left")
            .select("row.*", "counts.*", failed.alias("base_failed"), (~failed & F.coalesce(within, F.lit(True))).alias("kept")))


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their own columns only."""
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(text).alias("text"),
                        F.col(lang).alias("lang"), F.col(source).alias("source"))
    return judge(whole, whole=True).where("kept").select("doc.*")
