"""Secrets in texts: known shapes by pattern, and unknown ones by the entropy of their characters.

A candidate is a long run of characters that keys are written in. A window slides over it; the counts of the
characters inside are carried from step to step, so each step only touches the character that leaves and the one that
enters. Windows with an entropy above that of names and words are joined to spans. Everything is one column
expression: a text is scanned where it lies, without a shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A secret of a known shape: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


class Alphabet(NamedTuple):
    """Characters that a kind of key is written in, and the entropy in bits from which a window of them is suspicious."""

    characters: str
    bits: float


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: The first alphabet that has all characters of a candidate decides.
ALPHABETS = (Alphabet(string.hexdigits, 3.1), Alphabet(string.ascii_letters + string.digits + "+/=_-", 4.1))
#: Candidates that are no secrets: numbers, words joined by signs, UUIDs, and strings marked as examples.
ALLOWED = (
    r"[0-9_/+=-]+",
    r"(?!.*[A-Za-z][A-Z])[A-Za-z+/=_-]+", r"[A-Z+/=_-]+",
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r".*(?i:example|placeholder|dummy|changeme|xxxx).*",
)
WINDOW = 24
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern``, leftmost and without overlap: start, end (code points, end exclusive) and ``part``, a group of it."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,part:string>>").alias("found"))

    def step(done: Column, one: Column) -> Column:
        start = done["at"] + F.length(one["before"])
        end = start + F.length(one["whole"])
        return F.struct(F.coalesce(end, start).alias("at"), F.when(one["whole"].isNull(), done["found"]).otherwise(
            F.concat(done["found"], F.array(F.struct(start.alias("start"), end.alias("end"), one["part"].alias("part"))))).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(found, none, step)["found"]).otherwise(F.array())


def entropic_windows(candidate: Column, alphabet: Alphabet, window: int = WINDOW) -> Column:
    """Spans (start, end) of ``candidate`` covered by windows of ``window`` characters with an entropy of ``bits`` or more.

    The entropy of a window is log2(window) - sum(n * log2(n)) / window over the counts n of its characters. The sum
    changes by the count of one character when it enters or leaves.
    """
    size = len(alphabet.characters)
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)])
    state = F.struct(F.array_repeat(F.lit(0), size).alias("n"), F.lit(0.0).alias("sum"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    most = (math.log2(window) - alphabet.bits) * window

    def place(at: Column) -> Column:
        return F.instr(F.lit(alphabet.characters), F.substring(candidate, at, F.lit(1))) - 1

    def step(done: Column, at: Column) -> Column:
        def moved(c: Column) -> Column:
            entering, leaving = F.get(done["n"], c["new"]), F.get(done["n"], c["old"])
            changed = F.when(c["new"] == c["old"], 0.0).otherwise(
                F.get(weight, entering + 1) - F.get(weight, entering)
                - F.coalesce(F.get(weight, leaving) - F.get(weight, leaving - 1), F.lit(0.0)))
            counts = F.when(c["new"] == c["old"], done["n"]).otherwise(F.transform(
                done["n"], lambda n, i: n + (i == c["new"]).cast("int") - (i == c["old"]).cast("int")))
            return F.struct(counts.alias("n"), (done["sum"] + changed).alias("sum"), done["spans"].alias("spans"))

        def joined(new: Column) -> Column:
            hot = F.struct((at - window).alias("start"), at.alias("end"))
            last = F.element_at(new["spans"], -1)
            spans = (F.when((at < window) | (new["sum"] > most), new["spans"])
                     .when(F.size(new["spans"]) == 0, F.array(hot))
                     .when(last["end"] < at - window, F.concat(new["spans"], F.array(hot)))
                     .otherwise(F.concat(F.slice(new["spans"], F.lit(1), F.size(new["spans"]) - 1),
                                         F.array(F.struct(last["start"].alias("start"), at.alias("end"))))))
            return F.struct(new["n"].alias("n"), new["sum"].alias("sum"), spans.alias("spans"))

        places = F.struct(place(at).alias("new"), F.when(at > window, place(at - window)).otherwise(-1).alias("old"))
        return let(let(places, moved), joined)

    # A window has at most as much entropy as the candidate has different characters.
    varied = F.size(F.array_distinct(F.split(candidate, ""))) >= 2 ** alphabet.bits
    return F.when(varied, F.aggregate(F.sequence(F.lit(1), F.length(candidate)), state, step)["spans"]).otherwise(F.array())


def secret_spans(text: Column, rules: Sequence[Rule] = RULES, alphabets: Sequence[Alphabet] = ALPHABETS,
                 allowed: Sequence[str] = ALLOWED, window: int = WINDOW) -> Column:
    """All secrets of a text, by start and then by kind in the order of ``rules``: start, rank, end, kind.

    Positions are code points, the end exclusive. Spans of the kind ``entropy`` come from the sliding window; a candidate
    that one of the ``allowed`` patterns matches as a whole gives none, nor does one inside a span of the rules. Null and
    empty texts have no spans. A text is scanned in full, whatever its length, and rows don't affect each other.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def by_rule(rank: int, rule: Rule) -> Column:
        long_enough = F.filter(matches(text, rule.pattern, rule.group), lambda m: F.length(m["part"]) >= rule.least)
        return F.transform(long_enough, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                                           m["end"].alias("end"), F.lit(rule.kind).alias("kind")))

    known = F.concat(F.array().cast(SPANS), *[by_rule(i, r).cast(SPANS) for i, r in enumerate(rules)])
    every = "".join(sorted(set("".join(a.characters for a in alphabets))))
    run = "[" + "".join("\\" + c if c in "-[]^\\" else c for c in every) + f"]{{{window},}}"

    def suspicious(candidate: Column) -> Column:
        spans = F.array().cast("array<struct<start:int,end:int>>")
        for a in reversed(alphabets):
            of_alphabet = F.translate(candidate["part"], a.characters, "") == ""
            spans = F.when(of_alphabet, entropic_windows(candidate["part"], a, window)).otherwise(spans)
        fine = candidate["part"].rlike("^(" + "|".join(f"({p})" for p in allowed) + ")$") if allowed else F.lit(False)
        return F.transform(F.when(fine, F.array()).otherwise(spans), lambda s: F.struct(
            (candidate["start"] + s["start"]).alias("start"), F.lit(len(rules)).alias("rank"),
            (candidate["start"] + s["end"]).alias("end"), F.lit("entropy").alias("kind")))

    def completed(known: Column) -> Column:
        found = F.flatten(F.transform(matches(text, run), suspicious)).cast(SPANS)
        new = F.filter(found, lambda s: ~F.exists(known, lambda k: (k["start"] <= s["start"]) & (s["end"] <= k["end"])))
        return F.array_sort(F.concat(known, new))

    return let(known, completed)


def without_secrets(text: Column, spans: Column) -> Column:
    """``text`` with each span of :func:`secret_spans` replaced by its kind in brackets; overlapping spans give one."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.when(s["start"] >= done["at"], F.concat(done["text"], between, F.lit("["), s["kind"], F.lit("]")))
                        .otherwise(done["text"]).alias("text"), F.greatest(done["at"], s["end"]).alias("at"))

    return F.aggregate(spans, start, step, lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.length(text))))
