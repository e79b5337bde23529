"""I-Match document fingerprints over randomised lexicons.

Only terms within a band of inverse document frequency count: neither words found everywhere nor rare ones,
which typos and names bring in. A text's distinct terms are sorted and hashed once for each of several random
subsets of that lexicon. A small change of the text alters few of the hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import stored

CELLS = 1 << 17
SUBSETS = 16


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-cased words of a text; null text has none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, least: float = 0.01, most: float = 0.2) -> list[int]:
    """Hashes of the terms found in a share of ``least`` to ``most`` of all documents.

    The list holds at most (mean number of distinct terms in a document) / ``least`` terms however large the
    corpus is. Terms are first counted in a fixed number of hash cells; only those in cells with enough
    documents for a frequent term are then counted one by one.
    """
    n = docs.count()
    each = docs.select(F.explode(terms(F.col("text"))).alias("term"))
    cell = F.pmod("term", F.lit(CELLS))
    full = stored(each.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).where(F.col("n") >= least * n)
                  .select("cell"), "term-cells")
    counted = (each.join(F.broadcast(full), cell == F.col("cell")).groupBy("term").agg(F.count("*").alias("n"))
               .where(F.col("n").between(least * n, most * n)))
    return sorted(r.term for r in counted.select("term").collect())


def add_fingerprint(texts: DataFrame, text: str, out: str, words: list[int]) -> DataFrame:
    """Add ``out``, the list of hashes that make up the fingerprint of column ``text``.

    Each subset holds a random 1 / 2**k of the lexicon, with k such that a text of this size has one or two
    terms in it; subsets for k + 1 are hashed too, so that texts of similar sizes have subsets in common.
    An element reads ``k:subset:hash``; subsets without a term of the text are left out. A text without any
    term of the lexicon has one element, ``-:-:`` and the hash of all its terms.
    """
    every, known, scale = f"_{out}_every", f"_{out}_known", f"_{out}_scale"

    def hashes(k: Column) -> Column:
        parts = F.pow(F.lit(2), k).cast("long")
        near = F.filter(F.col(known), lambda t: F.pmod(t, parts) < SUBSETS)
        return F.transform(F.array_distinct(F.transform(near, lambda t: F.pmod(t, parts))), lambda subset: F.concat_ws(
            ":", k.cast("string"), subset.cast("string"),
            F.substring(F.hex(F.xxhash64(F.filter(near, lambda t: F.pmod(t, parts) == subset))), -8, 8)))

    size = F.size(known)
    held = F.filter(F.col(every), lambda t: t.isin(words)) if words else F.array().cast("array<bigint>")
    return (texts.withColumn(every, terms(F.col(text)))
            .withColumn(known, F.array_sort(held))
            .withColumn(scale, F.floor(F.log2(F.greatest(size, F.lit(1)))).cast("int"))
            .withColumn(out, F.when(size == 0, F.array(F.concat(F.lit("-:-:"), F.hex(F.xxhash64(F.array_sort(every))))))
                        .otherwise(F.concat(hashes(F.col(scale)), hashes(F.col(scale) + 1))))
            .drop(every, known, scale))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes (0 to 1) among those for subset sizes that both fingerprints have."""
    scale = lambda x: F.substring_index(x, ":", 1)
    in_both = F.array_intersect(F.transform(a, scale), F.transform(b, scale))
    count = lambda x: F.size(F.filter(x, lambda h: F.array_contains(in_both, scale(h))))
    return F.coalesce(2.0 * F.size(F.array_intersect(a, b)) / F.nullif(count(a) + count(b), F.lit(0)), F.lit(0.0))
