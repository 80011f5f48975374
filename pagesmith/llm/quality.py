"""Quality rules whose thresholds follow the data, per language and source.

Every document gets a few shares that junk text drives up: symbols, capitals, repeated
lines, words that echo the one before. Mergeable quantile sketches of each share are kept per language and source. A
document is rejected when a share lies far above the middle half of its own group. The
fewer documents a group has, the more the merged sketches of its language count, and for
small languages those of all documents. All work is done by DataFrame functions.

Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesmith.llm.columns import computed, once

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[^#*$%&|<>]+"
WINDOW = 8
#: Each share with the least spread assumed for it (a tenth of the median at least), so
#: that a group of equal documents does not reject all others.
SHARES = {"symbol_share": 0.003, "capital_share": 0.012, "repeated_line_share": 0.1, "echoed_word_share": 0.03}
#: A share may exceed its group's median by so many times the spread below the median.
REACH = 6.0
#: Documents with which a group's own limits weigh as much as those of what it is part of.
HALFWAY = 20


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of eight words that occur at least twice in the array."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = once(placed, lambda s: F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])))
        starts = F.array_sort(F.transform(again, lambda x: x["i"]))
        new = once(starts, lambda s: F.transform(s, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(x - F.get(s, i - 1), F.lit(WINDOW)))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    runs = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    found = once(runs, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, found).otherwise(0)


def _length_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")).cast("bigint")


def with_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``signals``: n_words, word_chars (code points in
    words), n_symbols, n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words and the shares. A null text has no words."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, SPACE), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    read = computed(docs, _words=words, _lines=lines)
    counts = F.struct(
        F.size("_words").cast("bigint").alias("n_words"),
        _length_without(body, SPACE).alias("word_chars"),
        _length_without(body, SYMBOLS).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("bigint").alias("n_repeat_words"),
        _length_without(body, "[^A-Z]+").alias("n_capitals"),
        F.size("_lines").alias("n_lines"),
        F.size(F.filter("_words", lambda w, i: w == F.get("_words", i - 1))).alias("n_echoed_words"),
    )
    counted = computed(read, _counts=counts).drop("_words", "_lines")
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(f"_counts.{part}"), F.col(f"_counts.{whole}")), F.lit(0.0))
    signals = F.struct(
        "_counts.*",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"),
        share("n_echoed_words", "n_words").alias("echoed_word_share"),
    )
    return counted.withColumn("signals", signals).drop("_counts")


def base_failed() -> Column:
    """Under 20 words, or over 30 % of the words in repeated runs."""
    n, repeated = F.col("signals.n_words"), F.col("signals.n_repeat_words")
    return (n < 20) | (100 * repeated > 30 * n)


def thresholds(signalled: DataFrame) -> DataFrame:
    """Per language and source the highest share of each kind that is kept: a row for each
    group. Only documents that pass the fixed rules are learned from."""
    sketches = signalled.where(~base_failed()).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(F.col(f"signals.{s}")).alias(s) for s in SHARES]
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(s).alias(s) for s in SHARES]]

    def limits(of: DataFrame, prefix: str) -> DataFrame:
        def limit(name: str) -> Column:
            middle, low = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)) for q in (0.5, 0.1))
            return middle + REACH * F.greatest(middle - low, middle / 10, F.lit(SHARES[name]))

        rest = [c for c in ("lang", "source") if c in of.columns]
        return of.select(*rest, F.col("n").alias(f"{prefix}_n"), F.struct(*[limit(s).alias(s) for s in SHARES]).alias(prefix))

    own, language = limits(sketches, "own"), limits(sketches.groupBy("lang").agg(*merged), "language").withColumnRenamed("lang", "of")
    whole = limits(sketches.agg(*merged).where("n > 0"), "whole")
    known = own.join(language, F.col("lang").eqNullSafe(F.col("of")), "left").join(whole, F.lit(True), "left")

    def blended(name: str) -> Column:
        limit = F.col(f"whole.{name}")
        for part in ("language", "own"):
            weight = F.col(f"{part}_n") / (F.col(f"{part}_n") + HALFWAY)
            limit = weight * F.col(f"{part}.{name}") + (1 - weight) * limit
        return limit

    return known.select("lang", "source", F.struct(*[blended(s).alias(s) for s in SHARES]).alias("limits"))


def judged(signalled: DataFrame, limits: DataFrame) -> DataFrame:
    """``signalled`` with ``base_failed`` and ``kept``. A document of a group without
    thresholds is judged by the fixed rules alone."""
    to = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("limits").alias("_limits"))
    met = signalled.join(to, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    within = F.lit(True)
    for s in SHARES:
        within &= F.coalesce(F.col(f"signals.{s}") <= F.col(f"_limits.{s}"), F.lit(True))
    marked = met.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & within)
    return marked.drop("_lang", "_source", "_limits")
