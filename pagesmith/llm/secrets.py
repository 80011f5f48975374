"""Secrets in text: known forms, and strings too random to have been written by a person.

Known forms are assignments to secret names, access keys and long hexadecimal runs. Other
long strings go through a battery of tests. The characters' encoding is inferred; a
likelihood ratio then compares an even draw from that alphabet with written text, whose
letters follow each other as in the documents' own words and which seldom changes between
capitals, small letters, digits and signs. A chi-squared, a runs and a serial-correlation
test ask whether the string is as even and as unordered as chance would make it. Long
strings give strong evidence and short ones little, so the share of false finds is held
within each class of encoding and length. All work is done by DataFrame functions;
positions count code points.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagesmith.llm.columns import computed, once

#: Known forms in order of precedence: pattern and least length, of group 2 where it has one.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
#: Encodings in order of choice: pattern and alphabet. Digits alone are numbers, not secrets.
ENCODINGS = {
    "hex": (r"^(?=.*\d)(?=.*[a-f])[0-9a-f]+$", "0123456789abcdef"),
    "letters": (r"^([A-Za-z]?[a-z]+|[A-Z]+)$", ascii_lowercase),
    "upper": (r"^(?=.*\d)(?=.*[A-Z])[A-Z0-9]+$", digits + ascii_uppercase),
    "lower": (r"^(?=.*\d)(?=.*[a-z])[a-z0-9]+$", digits + ascii_lowercase),
    "base64": (r"[A-Za-z]", ascii_uppercase + ascii_lowercase + digits + "+/-_="),
}
#: All characters of a candidate.
CHARACTERS = ENCODINGS["base64"][1]
#: How often written text, names in code included, goes on with the same kind of character.
SAME_KIND = 0.75
#: Share of letters that written text takes evenly, for words of languages the documents lack.
ANY_LETTER = 0.2
#: Share of false finds accepted in each class.
FALSE_SHARE = 0.001
SPANS = "array<struct<start:int,end:int,kind:string,rank:int,value:string>>"


def matches(text: Column, pattern: str, kind: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """The leftmost non-overlapping matches as spans; those whose ``group`` is shorter than
    ``least`` are dropped. Positions follow from the lengths of the matches and of the
    text between them."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(found.alias("m"), between.alias("gap"), values.alias("v"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["m"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), x["m"].alias("value"))
        kept = F.when(F.length(x["v"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    spans = F.aggregate(F.filter(parts, lambda x: x["m"].isNotNull()), first, step, lambda state: state["spans"])
    return F.when(F.rlike(text, F.lit(pattern)), spans).otherwise(F.array().cast(SPANS))


def letter_pairs(docs: DataFrame, text: str = "text") -> dict[tuple[str, str], int]:
    """How often each small letter follows another, or a space at the start, in the words of
    ``docs``. Only words shorter than any candidate count, so that keys teach nothing."""
    words = docs.select(F.explode(F.split(F.lower(F.col(text)), "[^a-z0-9]+")).alias("word")).where(F.rlike("word", F.lit("^[a-z]{2,15}$")))
    each = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.substring(F.concat(F.lit(" "), "word"), i, F.lit(2)))
    counts = each.select("n", F.explode(pairs).alias("pair")).groupBy("pair").agg(F.sum("n").alias("n"))
    return {(r.pair[0], r.pair[1]): r.n for r in counts.collect()}


def written_costs(pairs: dict[tuple[str, str], int]) -> list[float]:
    """``-ln`` of the probability that written text goes on with a character, for each
    character (and the start, which comes last) and each next one."""
    kinds = {c: kind for kind, of in (("upper", ascii_uppercase), ("lower", ascii_lowercase), ("digit", digits), ("sign", "+/-_=")) for c in of}
    sizes = {"digit": len(digits), "sign": 5}
    goes_on = {"upper": ("upper", "lower"), "lower": ("lower",), "digit": ("digit",), "sign": ("sign",), None: ()}
    totals = {a: sum(pairs.get((a, b), 0) + 1 for b in ascii_lowercase) for a in " " + ascii_lowercase}

    def cost(a: str, b: str) -> float:
        same = goes_on[kinds.get(a)]
        on = kinds[b] in same
        kind = SAME_KIND / len(same) if on else (1 - SAME_KIND if same else 1) / (4 - len(same))
        if kinds[b] in sizes:
            return -math.log(kind / sizes[kinds[b]])
        before = a.lower() if on else " "
        follows = (pairs.get((before, b.lower()), 0) + 1) / totals[before]
        return -math.log(kind * ((1 - ANY_LETTER) * follows + ANY_LETTER / 26))

    return [cost(a, b) for a in CHARACTERS + " " for b in CHARACTERS]


def tested(span: Column, costs: Column) -> Column:
    """A candidate span with its encoding, length class and a bound ``p`` on the probability
    that written text looks as random; ``p`` is 1 where chance would not make the string.
    ``costs`` is the array of ``written_costs``."""
    value = span["value"]
    name, alphabet = F.lit(None).cast("string"), F.lit("")
    for encoding, (pattern, letters) in reversed(ENCODINGS.items()):
        fits = F.rlike(value, F.lit(pattern))
        name, alphabet = (F.when(fits, F.lit(x)).otherwise(y) for x, y in ((encoding, name), (letters, alphabet)))
    places = lambda text, of: F.transform(F.split(text, ""), lambda c: F.instr(of, c) - 1)

    def battery(x: Column) -> Column:
        n, k = F.size(x["at"]).cast("double"), F.length(x["alphabet"]).cast("double")
        steps = F.transform(x["all"], lambda b, i: F.get(costs, F.coalesce(F.get(x["all"], i - 1), F.lit(len(CHARACTERS))) * len(CHARACTERS) + b))
        written = F.aggregate(steps, F.lit(0.0), lambda total, c: total + c)
        # A ratio of likelihoods exceeds 1 / p with probability p at most; any encoding could have been the one.
        ratio = written - n * F.log(k) - math.log(len(ENCODINGS))
        counts = F.transform(F.array_distinct(x["at"]), lambda a: F.size(F.filter(x["at"], lambda b: a == b)).cast("double"))
        squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
        uneven = (k * squares / n - n - (k - 1)) / F.sqrt(2 * (k - 1))
        middle = (k - 1) / 2
        next_to = F.transform(F.slice(x["at"], 2, F.size(x["at"])), lambda b, i: F.struct(F.get(x["at"], i).alias("a"), b.alias("b")))
        high = F.size(F.filter(x["at"], lambda a: a > middle)).cast("double")
        turns = F.size(F.filter(next_to, lambda p: (p["a"] > middle) != (p["b"] > middle))).cast("double")
        expected = 2 * high * (n - high) / n
        runs = F.abs(turns - expected) / F.sqrt(F.greatest(F.lit(1.0), expected * (expected - 1) / (n - 1)))
        product = F.aggregate(next_to, F.lit(0.0), lambda t, p: t + (p["a"] - middle) * (p["b"] - middle))
        serial = F.abs(product) / F.sqrt(n - 1) / ((k * k - 1) / 12)
        by_chance = (uneven < 4.5) & (runs < 3.5) & (serial < 3.5)
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            x["name"].alias("encoding"),
            F.floor(F.log2(n) * 2).cast("int").alias("length_class"),
            F.when(by_chance, F.exp(-F.greatest(F.lit(0.0), F.least(F.lit(600.0), ratio)))).otherwise(1.0).alias("p"),
        )

    folded = F.when(name == "letters", F.lower(value)).otherwise(value)
    read = F.struct(name.alias("name"), alphabet.alias("alphabet"), folded.alias("folded"), places(value, F.lit(CHARACTERS)).alias("all"))
    placed = once(read, lambda r: r.withField("at", F.transform(places(r["folded"], r["alphabet"]), lambda a: a.cast("double"))))
    return once(placed, battery)


def with_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``known`` (spans of known forms by start, then kind) and ``tested``
    (other long strings with their test results, held against the words of all ``docs``).
    A null text has none."""
    costs = F.split(F.lit(" ".join(f"{c:.4f}" for c in written_costs(letter_pairs(docs, text)))), " ").cast("array<double>")
    body = F.coalesce(F.col(text), F.lit(""))
    forms = [matches(body, pattern, kind, rank, group, least) for rank, (kind, (pattern, group, least)) in enumerate(FORMS.items())]
    known = F.array_sort(F.concat(*forms), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["rank"] - b["rank"]))
    found = computed(docs, known=known, _other=matches(body, CANDIDATE, "random", len(FORMS)))
    free = F.filter("_other", lambda c: F.rlike(c["value"], F.lit("[A-Za-z]")) & ~F.exists("known", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    return computed(found, tested=F.transform(free, lambda c: tested(c, costs))).drop("_other")


def cutoffs(found: DataFrame, false_share: float = FALSE_SHARE) -> dict[tuple[str, int], float]:
    """For each encoding and length class the largest ``p`` to report, by the
    Benjamini-Hochberg rule over all candidates of the class. The classes are few: five
    encodings and two lengths for each doubling."""
    each = found.select(F.explode("tested").alias("t")).select("t.*")
    bins = each.groupBy("encoding", "length_class", F.floor(-F.log10("p") * 20).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("encoding", "length_class")
    ranked = bins.withColumn("better", F.sum("n").over(group.orderBy(F.desc("bin")))).withColumn("all", F.sum("n").over(group))
    largest = F.pow(F.lit(10.0), -F.col("bin") / 20)
    fit = ranked.where(largest <= false_share * F.col("better") / F.col("all"))
    return {(r.encoding, r.length_class): r.p for r in fit.groupBy("encoding", "length_class").agg(F.max(largest).alias("p")).collect()}


def all_spans(limits: dict[tuple[str, int], float]) -> Column:
    """Known spans and reported random strings (kind ``random``) by start, then kind."""
    by_class = F.create_map(*[F.lit(x) for (name, size), p in sorted({("none", 0): -1.0, **limits}.items()) for x in (f"{name}:{size}", float(p))])

    def reported(t: Column) -> Column:
        name = F.concat_ws(":", t["encoding"], t["length_class"].cast("string"))
        return t["p"] <= F.coalesce(F.try_element_at(by_class, name), F.lit(-1.0))

    new = F.transform(
        F.filter("tested", reported),
        lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.lit("random").alias("kind"), F.lit(len(FORMS)).alias("rank"), F.lit("").alias("value")),
    )
    return F.array_sort(F.concat("known", new), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["rank"] - b["rank"]))


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span replaced; spans that overlap become one mask."""

    def step(state: Column, s: Column) -> Column:
        new = F.concat(state["text"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mask))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], new).otherwise(state["text"]).alias("text"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rebuilt = F.aggregate(spans, first, step, lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)
