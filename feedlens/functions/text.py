"""Text cleaning, tokenising, extraction and text statistics as JVM-side column expressions.

Null text is treated as the empty string everywhere. Stop lists are passed as Python sequences
of bounded size (see :func:`feedlens.sources.tables.stop_list`) and become array literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions import patterns as P


def _text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))


def _squash(c: Column) -> Column:
    """Collapse every whitespace run to one space and trim the ends."""
    return F.trim(F.regexp_replace(c, P.WS_RUN, " "))


def _not_stop(token: Column, stop_words: Sequence[str]) -> Column:
    """True when ``token`` is not a stop word. A literal IN list is planned as a hash-set lookup."""
    words = sorted(set(stop_words))
    if not words:
        return F.lit(True)
    return ~token.isin(words)


def whitespace_tokens(col: Column | str) -> Column:
    """Maximal non-whitespace runs, in order (an empty text gives an empty array)."""
    return F.regexp_extract_all(_text(col), F.lit(P.NONWS_RUN), F.lit(0))


def clean_basic(col: Column | str) -> Column:
    """Feature cleaner: delete http links, then Markdown links; squash whitespace. Case and punctuation stay."""
    c = F.regexp_replace(_text(col), P.URL, "")
    c = F.regexp_replace(c, P.MDLINK, "")
    return _squash(c)


def clean_batch(col: Column | str) -> Column:
    """Batch-file cleaner: like :func:`clean_basic` but the first pass also deletes www links."""
    c = F.regexp_replace(_text(col), P.URL_OR_WWW, "")
    c = F.regexp_replace(c, P.MDLINK, "")
    return _squash(c)


def remove_stopwords(col: Column | str, stop_words: Sequence[str]) -> Column:
    """Drop whitespace tokens whose lower-case form is a stop word; keep order, case, punctuation, repeats."""
    kept = F.filter(whitespace_tokens(col), lambda t: _not_stop(F.lower(t), stop_words))
    return F.array_join(kept, " ")


def clean_ingest(col: Column | str, stop_words: Sequence[str]) -> Column:
    """Ingest cleaner: delete links and every non-alphanumeric, lower-case, drop stop words."""
    c = F.regexp_replace(_text(col), P.URL, "")
    c = F.regexp_replace(c, P.MDLINK, "")
    c = F.lower(F.regexp_replace(c, P.NOT_ALNUM_OR_WS, ""))
    tokens = F.regexp_extract_all(c, F.lit(P.NONWS_RUN), F.lit(0))
    return F.array_join(F.filter(tokens, lambda t: _not_stop(t, stop_words)), " ")


def tokenize_alpha(col: Column | str, min_len: int = 2, max_len: int = 15) -> Column:
    """Topic-feature tokens: lower-cased runs of non-digit word characters, 2-15 long, not starting with '_'."""
    runs = F.regexp_extract_all(F.lower(_text(col)), F.lit(P.ALPHA_RUN), F.lit(0))
    return F.filter(runs, lambda t: (F.length(t) >= min_len) & (F.length(t) <= max_len) & ~t.startswith("_"))


def tokenize_words(col: Column | str, stop_words: Sequence[str] = ()) -> Column:
    """Lower-cased maximal runs of two or more word characters, minus stop words."""
    words = F.regexp_extract_all(F.lower(_text(col)), F.lit(P.WORD_RUN2), F.lit(0))
    if stop_words:
        words = F.filter(words, lambda t: _not_stop(t, stop_words))
    return words


def tokenize_ngrams(col: Column | str, stop_words: Sequence[str] = ()) -> Column:
    """Words of :func:`tokenize_words`, followed by every adjacent pair of them joined by a space.

    Pairs are formed after stop-word removal, so 'use of data' gives 'use', 'data', 'use data'.
    """
    words = tokenize_words(col, stop_words)
    return F.transform(
        F.array(words),
        lambda w: F.concat(
            w,
            F.transform(F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
                        lambda x, i: F.concat(F.element_at(w, i + 1), F.lit(" "), x)),
        ),
    )[0]


def extract_hashtags(col: Column | str) -> Column:
    """Hashtags of the lower-cased text without '#', in order with repeats."""
    return F.regexp_extract_all(F.lower(_text(col)), F.lit(P.HASHTAG), F.lit(1))


def extract_mentions(col: Column | str, pattern: str = P.MENTION) -> Column:
    """User mentions without '@', case kept, in order with repeats."""
    return F.regexp_extract_all(_text(col), F.lit(pattern), F.lit(1))


def text_length(col: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.length(_text(col)).cast("bigint")


def word_count(col: Column | str) -> Column:
    """Number of maximal non-whitespace runs."""
    return F.regexp_count(_text(col), F.lit(P.NONWS_RUN)).cast("bigint")


def avg_word_len(col: Column | str) -> Column:
    """Code points of the non-whitespace runs divided by their number; 0 without words."""
    t = _text(col)
    chars = F.length(F.regexp_replace(t, P.WS, "")).cast("double")
    n = F.regexp_count(t, F.lit(P.NONWS_RUN))
    return F.when(n > 0, chars / n).otherwise(F.lit(0.0))


def has_url(col: Column | str) -> Column:
    """1 when the text holds 'http' followed by a non-whitespace character, else 0."""
    return _text(col).rlike(P.URL).cast("int")


def uppercase_ratio(col: Column | str) -> Column:
    """Share of code points with the Uppercase property over all code points; 0 for ''."""
    t = _text(col)
    return (F.regexp_count(t, F.lit(P.UPPER)) / F.greatest(F.length(t), F.lit(1))).cast("double")


def punctuation_count(col: Column | str) -> Column:
    """Code points that are neither letters, numbers, '_' nor whitespace (emoji count)."""
    return F.regexp_count(_text(col), F.lit(P.PUNCT)).cast("bigint")
