"""URL verdicts: explicit rules first, mined token combinations for the rest.

A label column, or else the explicit rules, say which addresses are blocked.
FP-growth mines which combinations of address tokens (host labels and path segments) go with being
blocked; combinations with enough support and confidence become association
rules. Without labels, addresses that no rule fits count as not blocked there,
so a combination that is common among them never blocks the rest. An inverted index from token
to rule finds, by a join, the rules whose tokens an unjudged address holds in
full.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULE_TOKENS = 10  # of an address that rules may combine: subsets of more are too many to mine
LEAST_ROWS = 5    # addresses that a rule rests on, at any support

# (verdict, host followed by the start of the path). The longest fitting rule wins.
DEFAULT_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _explicit(rules: list[tuple[str, str]], value: int) -> Column:
    """The chosen part of the longest rule that fits columns host and path."""
    found = []
    for rule in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = rule[1].partition("/")
        fits = (((F.col("host") == host) | F.col("host").endswith("." + host))
                & F.col("path").startswith(slash + path))
        found.append(F.when(fits, F.lit(rule[value])))
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def _tokens() -> Column:
    labels = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x))
    steps = F.transform(F.split("path", "/"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(labels, steps),
                                     lambda x: ~x.isin("host:", "path:")))


def mine_rules(examples: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Association rules from tokens to ``block``: rule_id, tokens, confidence, support.

    ``examples`` has columns tokens and verdict. Allowing is the default and
    needs no rule. Rules combine the RULE_TOKENS frequent tokens of an address
    that go with blocking most, so its length does not matter.
    """
    count = examples.count()
    least = max(min_support * count, LEAST_ROWS)
    frequent = (examples.select(F.explode("tokens").alias("token"), "verdict").groupBy("token")
                .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("verdict") == "block").alias("blocked"))
                .where(F.col("rows") >= least)
                .select("token", F.struct(-F.col("blocked") / F.col("rows"), -F.col("rows"), "token")
                        .alias("place")))
    # An address has each token once, so at most (mean tokens / min_support) are frequent.
    telling = (examples.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
               .join(F.broadcast(frequent), "token").groupBy("tokens")
               .agg(F.slice(F.sort_array(F.collect_list("place")), 1, RULE_TOKENS)["token"].alias("telling")))
    verdict = F.concat(F.lit("verdict="), F.col("verdict"))
    baskets = examples.join(telling, "tokens").select(F.array_append("telling", verdict).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, least / max(count, 1)),
                     minConfidence=min_confidence).fit(baskets)
    return (model.associationRules
            .where(F.col("consequent")[0] == "verdict=block")
            .select(F.xxhash64("antecedent").alias("rule_id"), F.col("antecedent").alias("tokens"),
                    "confidence", "support"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] | None = None,
               min_support: float = 0.01, min_confidence: float = 0.9,
               id_col: str = "page_id", url_col: str = "url",
               label_col: str | None = None) -> DataFrame:
    """Allow or block every row by its address.

    A rule fits its host and all subdomains when the path starts with the
    rule's path; the longest fitting rule decides. Addresses without a rule
    are blocked when a mined rule fits, and allowed otherwise. A null address, or one without
    ``://``, has an empty host and path and is allowed. Repeated rows each get
    their verdict. Other columns are ignored, and an empty table or one
    without judged addresses simply mines no rule.

    ``label_col`` names a column with ``block``, ``allow`` or null. Then rules
    are mined from the labelled rows alone. Labels are examples: they do not
    decide the verdict of their own row.

    Returns page_id, host, path, rule (null without one), verdict and
    confidence (of the surest mined rule, null elsewhere).
    """
    rules = DEFAULT_RULES if rules is None else rules
    parts = (pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                          url_path(F.col(url_col)).alias("path"),
                          (F.col(label_col) if label_col else F.lit(None)).cast("string")
                          .alias("label"))
             .withColumn("rule", _explicit(rules, 1))
             .withColumn("given", _explicit(rules, 0)))
    known = F.col("label") if label_col else F.coalesce("given", F.lit("allow"))
    labelled = parts.where("host != ''").select(
        _tokens().alias("tokens"), known.alias("verdict")).where("verdict is not null")
    mined = mine_rules(labelled, min_support, min_confidence)
    index = mined.select("rule_id", F.size("tokens").alias("needed"), "confidence",
                         F.explode("tokens").alias("token"))
    open_urls = parts.where("given is null and host != ''").select("host", "path").distinct()
    fitting = (open_urls.select("host", "path", F.explode(_tokens()).alias("token"))
               .join(index, "token")
               .groupBy("host", "path", "rule_id", "needed", "confidence")
               .agg(F.count(F.lit(1)).alias("hits")).where("hits = needed"))
    best = fitting.groupBy("host", "path").agg(F.max("confidence").alias("confidence"))
    return parts.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("given", F.when(F.col("confidence").isNotNull(), "block"), F.lit("allow"))
        .alias("verdict"), F.when(F.col("given").isNull(), F.col("confidence")).alias("confidence"))
