"""Groups of words that are spelling variants of one another.

Words one edit apart (an inserted, deleted or replaced letter) are found over a reduced
alphabet: letters are dealt to a few symbols, and each reduced word asks for all strings
of symbols one edit from it. Words near each other are at most one edit apart there too,
so a join of these strings with the reduced vocabulary misses none; the pairs it brings
are then checked on the words themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from string import digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesmith.llm.batches import by_bytes, lists, utf8
from pagesmith.session import checkpointed, ship_package

#: Letters of a word: A-Z, and U+00C0 to U+00FF.
LETTERS = "a-zÀ-ÿ"
#: Words longer than this are matched by their halves.
LONG = 64
#: An odd multiplier, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Distinct words that a task counts before it passes them on, and characters it splits at once.
COUNTED, TEXT_AT_ONCE = 300_000, 1 << 20


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)``: the words of all texts, A-Z in lower case, and how often they occur."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, gap = re.compile(f"[{LETTERS}]{{{min_length},}}").findall, re.compile(f"[^{LETTERS}]")
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])
            seen.clear()
            return batch

        for whole in batches:
            for batch in by_bytes(whole, "text"):
                for raw in utf8(batch.column("text")):
                    text, at = raw.lower().decode(), 0  # bytes.lower() changes A-Z alone
                    while at < len(text):
                        cut = gap.search(text, at + TEXT_AT_ONCE)
                        end = cut.end() if cut else len(text)
                        seen.update(find(text, at, end))
                        at = end
                        if len(seen) > COUNTED:
                            yield counted()
        yield counted()

    counts = docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def reduced_alphabet(words: DataFrame, symbols: int) -> tuple[str, str]:
    """The letters of all words, and beside each the symbol it is dealt to, so that every
    symbol stands for about as many letters of the vocabulary as any other."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").groupBy("letter").count()
    weight, dealt = dict.fromkeys(digits[:symbols], 0), {}
    for letter, n in letters.orderBy(F.desc("count"), "letter").collect():  # 90 letters at most
        dealt[letter] = symbol = min(weight, key=weight.get)
        weight[symbol] += n
    return "".join(dealt), "".join(dealt.values())


def string_keys(words: pa.Array, symbols: int, edited: bool) -> pa.Array:
    """64-bit keys of each string of digits below ``symbols``: its own, or, if ``edited``,
    those of all strings of digits one edit from it as well, each once. Null gives none.

    A key is the polynomial sum(symbol * BASE^place), places counted from the end, so an
    edited string's key comes from the sums before and after the edit."""
    import numpy as np

    sizes = pc.fill_null(pc.binary_length(words), 0).to_numpy()
    parts, order = [], []
    with np.errstate(over="ignore"):
        for n in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == n)
            order.append(rows)
            if not n:
                parts.append(lists(np.empty(0, np.int64), [0] * len(rows), pa.int64()))
                continue
            text = "".join(words.take(pa.array(rows)).to_pylist()).encode()
            power = np.uint64(BASE) ** np.arange(n + 2, dtype=np.uint64)
            terms = (np.frombuffer(text, np.uint8).reshape(-1, n).astype(np.uint64) - 47) * power[n - 1 :: -1][:n]
            before = np.concatenate([np.zeros((len(rows), 1), np.uint64), terms.cumsum(axis=1, dtype=np.uint64)], axis=1)
            own = before[:, -1:]
            after = own - before  # after[:, i] sums the places from i on
            found = [own]
            if edited:
                # symbols before a deleted one move one place down: times the inverse of BASE
                found.append(before[:, :-1] * np.uint64(INVERSE) + after[:, 1:])
                for c in range(1, symbols + 1):
                    found.append(own - terms + power[n - 1 :: -1][:n] * np.uint64(c))
                    found.append(before * np.uint64(BASE) + power[n::-1][: n + 1] * np.uint64(c) + after)
            keys = np.sort(np.concatenate(found, axis=1), axis=1)
            new = np.concatenate([np.ones((len(rows), 1), bool), keys[:, 1:] != keys[:, :-1]], axis=1)
            parts.append(lists(keys[new].view(np.int64), new.sum(axis=1), pa.int64()))
    return pa.concat_arrays(parts).take(pa.array(np.argsort(np.concatenate(order)))) if parts else pa.array([], pa.list_(pa.int64()))


def halves(word: Column) -> Column:
    """The first and last half of a word, and of one a letter shorter: words one edit apart
    have one of these in common. Each as a 64-bit key."""
    parts = [F.concat(F.lit(side), cut(word, F.floor((F.length(word) - less) / 2).cast("int"))) for side, cut in (("<", F.left), (">", F.right)) for less in (0, 1)]
    return F.array_distinct(F.array(*map(F.xxhash64, parts)))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: all pairs of different words one edit apart, in both
    directions. ``words`` is ``(word, n)``, each word once.

    More words take more symbols (the eighth root of their number), so the pairs to check
    grow about as the words do."""
    symbols = min(10, max(4, round(words.count() ** 0.125)))
    letters, dealt = reduced_alphabet(words, symbols)
    if not letters:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n"))
    size = F.length("word")
    reduced = F.when(size <= LONG, F.translate("word", letters, dealt))

    def keyed(edited: bool) -> Column:
        keys = F.arrow_udf(lambda words: string_keys(words, symbols, edited), "array<bigint>")(reduced)
        return F.explode(F.concat(keys, F.when(size >= LONG, halves(F.col("word"))).otherwise(F.array().cast("array<bigint>")))).alias("key")

    asks = words.select("word", keyed(edited=True))
    holds = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), keyed(edited=False))
    found = asks.join(holds, "key").where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    return found.select("word", "near", "near_n").distinct()


def last_forms(links: DataFrame) -> DataFrame:
    """``(word, root)`` for every row of ``(word, form)``, following forms to the last one.
    Each pass doubles the steps taken."""
    roots = checkpointed(links.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of at least ``min_length``
    letters that occurs ``min_count`` times in ``docs`` (``text``; other columns are left
    out, and repeated rows count each time). A null or empty text has no words.

    ``form`` is the commonest word one edit away (ties: the first in code-point order) if it
    occurs at least ``dominance`` times as often as the word, else null; ``root`` is where
    the forms lead, or the word itself."""
    words = checkpointed(word_counts(docs, min_length, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("near").alias("n_near"), best)
    common = -F.col("best.order") >= dominance * F.col("n")
    judged = checkpointed(
        words.join(near, "word", "left").select(
            "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.order")).alias("form_n")
        )
    )
    roots = last_forms(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
