"""URL filters: fixed host and path rules first, then rules mined from labelled pages.

FP-growth finds combinations of URL tokens that labelled pages have in common with the label "unwanted".
Combinations with enough support and confidence become rules; an inverted index from the rarest token of each
rule to the rule finds the few that a page could fulfil.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlens.llm.common import stored

UNWANTED = "unwanted"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens: host labels, path parts (numbers by their length), file endings and query names."""
    digits = lambda part: F.when(part.rlike(r"^\d+$"), F.concat(F.lit("#"), F.length(part).cast("string"))).otherwise(part)
    parts = F.transform(F.split(path, "/"), lambda p: F.concat(F.lit("path:"), digits(F.regexp_replace(p, r"\.\w+$", ""))))
    labels = F.transform(F.split(host, r"\."), lambda h: F.concat(F.lit("host:"), h))
    ending = F.array(F.concat(F.lit("ending:"), F.regexp_extract(path, r"\.(\w+)$", 1)))
    names = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1)),
                        lambda q: F.concat(F.lit("query:"), q))
    return F.filter(F.array_distinct(F.concat(labels, parts, ending, names)), lambda t: ~t.rlike(r"^\w+:$"))


def fixed_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest fitting rule, such as ``example.org/es/``, and its verdict; both null if none fits.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        of_host, slash, start = text.partition("/")
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def token_items(labelled: DataFrame, min_pages: int) -> DataFrame:
    """(token, item): what each token of (page_id, tokens, unwanted) stands for when rules are mined.

    Tokens found on exactly the same labelled pages share an item, as the folders of one deep path do; otherwise
    every subset of them would be a combination of its own. Tokens on fewer than ``min_pages`` unwanted pages can't be
    in a rule and have no item. Items begin with their number of pages, so that a sorted list starts with the rarest.
    """
    mark = F.xxhash64("page_id", "tokens").cast("decimal(38,0)")
    found = (labelled.select(mark.alias("mark"), "unwanted", F.explode("tokens").alias("token")).groupBy("token")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("mark").alias("marks"), F.count_if("unwanted").alias("n_unwanted"))
             .where(F.col("n_unwanted") >= min_pages))
    named = F.concat(F.lpad(F.col("n").cast("string"), 12, "0"), F.lit(" "), F.min("token").over(Window.partitionBy("n", "marks")))
    return found.select("token", named.alias("item"))


def with_items(pages: DataFrame, items: DataFrame) -> DataFrame:
    """(page_id, row, items) for all rows of (page_id, tokens) that have any item; ``row`` is the hash of the tokens."""
    return (pages.select("page_id", F.xxhash64("tokens").alias("row"), F.explode("tokens").alias("token")).join(items, "token")
            .groupBy("page_id", "row").agg(F.array_sort(F.collect_set("item")).alias("items")))


def mine_rules(labelled: DataFrame, min_pages: int, min_confidence: float, min_lift: float = 1.5) -> DataFrame:
    """Combinations (items, confidence) that foretell ``unwanted`` in rows of (items, unwanted).

    Combinations in fewer than ``min_pages`` unwanted rows, however many rows there are, or right in less than
    ``min_confidence`` of their own are pruned, as are those that hit hardly more often than any page would
    (``min_lift``), and so is a combination that holds all items of another at least as sure.
    """
    baskets = labelled.select(F.when(F.col("unwanted"), F.array_append("items", F.lit(UNWANTED))).otherwise(F.col("items")).alias("items"))
    # Half a page less: the product with the count is rounded up to whole pages again.
    support = min(1.0, (min_pages - 0.5) / max(1, baskets.count()))
    model = FPGrowth(minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = stored(model.associationRules.where((F.col("consequent") == F.array(F.lit(UNWANTED))) & (F.col("lift") >= min_lift))
                   .select(F.array_sort("antecedent").alias("items"), "confidence"), "url-rules")
    wider = rules.select(F.col("items").alias("_fewer"), F.col("confidence").alias("_sure"), F.explode("items").alias("_item"))
    implied = (rules.withColumn("_item", F.explode("items")).join(wider, "_item")
               .where((F.size("_fewer") < F.size("items")) & (F.col("_sure") >= F.col("confidence"))
                      & (F.size(F.array_except("_fewer", "items")) == 0)).select("items").distinct())
    return rules.join(implied, "items", "left_anti")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], min_pages: int = 20,
               min_confidence: float = 0.5) -> DataFrame:
    """Judge pages (page_id, url) by ``rules``, else by what labels (page_id, unwanted) teach.

    Returns page_id, host, path, rule and verdict (``allow`` or ``block``). Every labelled page is mined;
    without labels, or for a URL that no rule covers, the verdict is ``allow``. A null URL is judged like
    an empty one. Repeated pages are judged alike and mined once; other columns are not read.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    parsed = stored(parsed.select("page_id", "host", "path", url_tokens(F.col("url"), F.col("host"), F.col("path"))
                                  .alias("tokens")), "urls")
    labelled = parsed.join(labels.where(F.col("unwanted").isNotNull()), "page_id").select("page_id", "tokens", "unwanted").distinct()
    items = stored(token_items(labelled, min_pages), "url-items")
    known = stored(with_items(parsed, items), "url-page-items")
    taught = (labelled.select("page_id", F.xxhash64("tokens").alias("row"), "unwanted").join(known, ["page_id", "row"], "left")
              .select(F.coalesce("items", F.array().cast("array<string>")).alias("items"), "unwanted"))
    mined = mine_rules(taught, min_pages, min_confidence)

    # A rule is looked up by its rarest item only.
    index = mined.select(F.col("items")[0].alias("_item"), F.col("items").alias("_needs"))
    hits = (known.select("page_id", "items", F.explode("items").alias("_item")).join(index, "_item")
            .where(F.size(F.array_except("_needs", "items")) == 0)
            .select("page_id", F.lit("block").alias("_mined")).distinct())
    rule, verdict = fixed_rule(F.col("host"), F.col("path"), rules)
    return (parsed.join(hits, "page_id", "left")
            .select("page_id", "host", "path", rule.alias("rule"),
                    F.coalesce(verdict, F.col("_mined"), F.lit("allow")).alias("verdict")))
