"""Mixing sources to target weights over a tree of domains, languages and sources.

The token budget flows from the root down: siblings share their parent's budget by weight, and what a
short sibling cannot supply goes to the other siblings before it reaches any relative further up. Each
leaf then gives whole passes over its documents plus a token prefix of one more, seeded, ordering.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlens.llm.common import constant_table, stored

BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Words separated by single spaces or line ends: a cheap stand-in for tokens; null counts as none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\n", " ")
    return F.when(F.length(spaced) == 0, 0).otherwise(
        F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) + 1).cast("long")


def share_budget(children: DataFrame, parent: list[str]) -> DataFrame:
    """Split ``parent_budget`` among the siblings of each parent by ``weight``, none above its ``capacity``.

    Siblings ordered by capacity per weight fill up one after another; the level at which the first one
    does not fill up is the common share per unit of weight of all that remain. Adds ``budget``.
    """
    order = [F.col("capacity") / F.col("weight"), *(F.col(c) for c in children.columns if c.startswith("_level"))]
    before = Window.partitionBy(*parent).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*parent).orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("parent_budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (children.withColumn("_share", level)
            .withColumn("_share", F.when(F.col("capacity") > F.col("_share") * F.col("weight"), F.col("_share")))
            .withColumn("_place", F.row_number().over(Window.partitionBy(*parent).orderBy(*order)))
            .withColumn("_share", F.min(F.when(F.col("_share").isNotNull(), F.struct("_place", "_share")))
                        .over(Window.partitionBy(*parent))["_share"])
            .withColumn("budget", F.when(F.col("_share").isNull(), F.col("capacity"))
                        .otherwise(F.least("capacity", F.col("_share") * F.col("weight"))))
            .drop("_share", "_place", "parent_budget"))


def leaf_budgets(leaves: DataFrame, n_levels: int, weights: dict[tuple, float], total: float) -> DataFrame:
    """Budget of each leaf (_level0.., tokens, capacity) after passing ``total`` down the tree.

    Branches of weight 0 are cut first, so that no relative counts on what they could supply.
    """
    spark = leaves.sparkSession
    names = [f"_level{i}" for i in range(n_levels)]
    for path, weight in weights.items():
        if weight <= 0:
            leaves = leaves.where(~reduce(Column.__and__, (F.col(n).eqNullSafe(part) for n, part in zip(names, path))))
    budgets = None
    for depth in range(1, n_levels + 1):
        nodes = leaves.groupBy(*names[:depth]).agg(F.sum("capacity").alias("capacity"))
        given = [{**dict(zip(names, path)), "weight": float(w)} for path, w in weights.items() if len(path) == depth]
        if given:
            table = constant_table(spark, given, ", ".join(f"{n} string" for n in names[:depth]) + ", weight double")
            nodes = nodes.join(F.broadcast(table), names[:depth], "left").fillna(1.0, ["weight"])
        else:
            nodes = nodes.withColumn("weight", F.lit(1.0))
        if budgets is None:
            nodes = share_budget(nodes.withColumn("parent_budget", F.lit(float(total))), [])
        else:
            above = budgets.select(*names[:depth - 1], F.col("budget").alias("parent_budget"))
            nodes = share_budget(nodes.join(above, names[:depth - 1]), names[:depth - 1])
        budgets = nodes
    return budgets.select(*names, "budget")


def mix_sources(docs: DataFrame, levels: list[Column], weights: dict[tuple, float], budget_share: float = 1.0,
                max_epochs: int = 4, seed: int = 17) -> DataFrame:
    """Rows of ``docs``, repeated or left out so that token shares follow ``weights``; adds ``epoch`` (from 0),
    in place of a column of that name.

    ``levels`` are the tree's columns from the root down (null is a child of its own); ``weights`` maps a
    path such as ``("web", "de")`` to its weight among its siblings, 1 if not named, 0 to leave it out.
    The whole budget is ``budget_share`` of the tokens in ``docs``; no document comes more than
    ``max_epochs`` times. Documents without text count no token and come with the passes of their leaf.
    Rows that are equal in every column used for ordering (id and text) are taken or left together.
    The documents themselves are never shuffled: each leaf's prefix is a cut-off in its seeded order.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    docs = docs.drop("epoch")
    keyed = docs.withColumns({n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, levels)})
    keyed = keyed.withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "text"))
    narrow = stored(keyed.select(*names, "_key", word_count(F.col("text")).alias("tokens")), "mix-sizes")

    leaves = narrow.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    leaves = stored(leaves.withColumn("capacity", F.col("tokens").cast("double") * max_epochs), "mix-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(leaves, len(levels), weights, total * budget_share).join(leaves, names)
    plan = plan.withColumn("_passes", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(1))
    plan = stored(plan.withColumn("_rest", F.col("budget") - F.col("_passes") * F.col("tokens"))
                  .select(*names, "_passes", "_rest"), "mix-plan")

    # The order of the last, partial pass: a hash of the row and the pass, cut into equal ranges so that
    # even the largest leaf is summed in many tasks.
    place = F.xxhash64("_key", "_passes")
    bucket = F.shiftright(place, 52) + BUCKETS // 2
    placed = narrow.join(plan, names).select(*names, "_rest", "tokens", place.alias("_place"), bucket.alias("_bucket"))
    in_leaf = Window.partitionBy(*names).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    crossing = (placed.groupBy(*names, "_rest", "_bucket").agg(F.sum("tokens").alias("tokens"))
                .withColumn("_end", F.sum("tokens").over(in_leaf))
                .where((F.col("_end") - F.col("tokens") < F.col("_rest")) & (F.col("_end") >= F.col("_rest")))
                .select(*names, "_bucket", (F.col("_end") - F.col("tokens")).alias("_start")))
    in_bucket = Window.partitionBy(*names).orderBy("_place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cutoff = (placed.join(crossing, [*names, "_bucket"])
              .withColumn("_end", F.col("_start") + F.sum("tokens").over(in_bucket))
              .where(F.col("_end") >= F.col("_rest")).groupBy(*names).agg(F.min("_place").alias("_cutoff")))
    plan = stored(plan.join(cutoff, names, "left"), "mix-cutoffs")

    taken = F.col("_passes") + F.when(F.col("_cutoff").isNotNull() & (place <= F.col("_cutoff")), 1).otherwise(0)
    return (keyed.join(plan, names).withColumn("_times", taken.cast("int")).where(F.col("_times") > 0)
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
            .select(*docs.columns, "epoch"))
