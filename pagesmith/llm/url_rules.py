"""URL filter: listed rules first, then association rules mined from the URLs they decide.

Every URL that a listed rule decides is a labelled example. FP-growth mines the
combinations of URL tokens (host parts, words of the path, query keys) that go with a
verdict; combinations with enough support and confidence become rules for the other URLs,
if they hold in several domains, each looked at alone: what one site does with a path says
little about others.
The mined rules are matched through an inverted index: each is stored under its rarest
token, and a URL looks up the rules under its own tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks the verdict among a URL's tokens; no token contains a space.
VERDICT = "verdict "
#: Tasks that share pages with the same tokens.
SHARES = 32


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (lower case) and ``path``; both are empty for a null URL or
    one without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = _ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def listed_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest of the ``(host/path, verdict)`` rules that fits ``host`` and ``path``, as
    a struct of rule and verdict; null for none. A rule fits its host and all subdomains
    where the path starts with its own. The list is short and written by hand."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))) & F.startswith(F.col("path"), F.lit(slash + path))
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def url_tokens(url: str = "url") -> Column:
    """Distinct tokens of a URL with ``host`` and ``path``: parts of the host, words of the
    path that hold no digit, and keys of the query."""
    tagged = lambda parts, tag: F.transform(F.filter(parts, lambda p: (p != "") & ~F.rlike(p, F.lit(r"[\d\s]"))), lambda p: F.concat(F.lit(tag), p))
    query = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda pair: F.substring_index(pair, "=", 1))
    return F.array_distinct(F.concat(tagged(F.split("host", r"\."), "host:"), tagged(F.split(F.lower("path"), r"[/.]"), "path:"), tagged(keys, "query:")))


def mined_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """``(index, tokens, verdict, confidence, support)`` from ``tokens`` and ``verdict``:
    combinations found in ``min_support`` of the rows that have the verdict in
    ``min_confidence`` of them. ``index`` is a rule's rarest token. A combination that
    adds tokens to another without being surer is pruned when rules are chosen."""
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit(VERDICT)))
    rules = rules.select(F.array_sort("antecedent").alias("tokens"), F.replace(F.col("consequent")[0], F.lit(VERDICT), F.lit("")).alias("verdict"), "confidence", "support")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    each = rules.select("*", F.explode("tokens").alias("token")).join(single, "token")
    return each.groupBy("tokens", "verdict", "confidence", "support").agg(F.min(F.struct("freq", "token")).alias("rarest")).select(
        F.col("rarest.token").alias("index"), "tokens", "verdict", "confidence", "support"
    )


def matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (``tokens``) beside each rule that has all its tokens (``needed``) among theirs."""
    looked_up = urls.select("*", F.explode("tokens").alias("index"))
    found = looked_up.join(rules.select("index", F.col("tokens").alias("needed"), F.col("verdict").alias("mined"), "confidence", "support"), "index")
    return found.where(F.size(F.array_except("needed", "tokens")) == 0)


def carried_over(rules: DataFrame, labelled: DataFrame, min_domains: int, min_confidence: float) -> DataFrame:
    """The rules that each domain bears out by itself: among its own matching rows the verdict
    has ``min_confidence``. That must hold in ``min_domains`` domains, and in that share of
    all domains where the rule matches. ``labelled`` has ``tokens``, ``domain`` and ``verdict``."""
    rows = labelled.groupBy("tokens", "domain", "verdict").count()
    right = F.sum(F.when(F.col("verdict") == F.col("mined"), F.col("count")).otherwise(0))
    alone = matches(rows, rules).groupBy("needed", "mined", "domain").agg((right / F.sum("count") >= min_confidence).alias("holds"))
    held = alone.groupBy("needed", "mined").agg(F.count_if("holds").alias("domains"), F.count(F.lit(1)).alias("of"))
    kept = held.where((F.col("domains") >= min_domains) & (F.col("domains") >= min_confidence * F.col("of")))
    return rules.join(kept.select(F.col("needed").alias("tokens"), F.col("mined").alias("verdict")), ["tokens", "verdict"], "left_semi")


def mined_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the surest mined rule for each distinct ``tokens`` array that one
    matches; of equally sure rules that with more support, then with fewer tokens."""
    order = F.struct("confidence", "support", -F.size("needed"), F.concat_ws(" ", "needed"), "mined")
    return matches(urls.select("tokens").distinct(), rules).groupBy("tokens").agg(F.max_by("mined", order).alias("mined"))


def judged(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", default: str = "allow",
           min_domains: int = 2, min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``. Where no listed rule fits,
    ``rule`` is null and the mined rules decide; where none of those matches, as for a
    null URL, the verdict is ``default``. A domain is the last two parts of a host. Repeated URLs get the same verdict each."""
    columns = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    read = with_parts(pages.select(columns), url).select("*", listed_rule(rules).alias("_listed"), url_tokens(url).alias("_tokens"))
    examples = read.where(F.col("_listed").isNotNull()).select(
        F.col("_tokens").alias("tokens"), F.substring_index("host", ".", -2).alias("domain"), "_listed.verdict"
    )
    mining = carried_over(mined_rules(examples, min_support, min_confidence), examples, min_domains, min_confidence)
    open_urls = read.where(F.col("_listed").isNull() & (F.size("_tokens") > 0)).select(F.col("_tokens").alias("tokens"))
    # many pages can have the same tokens: they are dealt to several tasks, each with all verdicts
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("_share")
    mined = mined_verdicts(open_urls, mining).select(F.col("tokens").alias("_tokens"), "mined", shares)
    dealt = read.withColumn("_share", F.pmod(F.monotonically_increasing_id(), F.lit(SHARES)).cast("int"))
    return dealt.join(mined, ["_tokens", "_share"], "left").select(
        *columns, "host", "path", F.col("_listed.rule").alias("rule"), F.coalesce("_listed.verdict", "mined", F.lit(default)).alias("verdict")
    )
