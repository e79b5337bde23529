"""Column expressions: every function here maps Columns to a Column and runs inside the JVM."""

from feedlens.functions.text import (
    clean_basic, clean_batch, clean_ingest, remove_stopwords, whitespace_tokens,
    tokenize_alpha, tokenize_words, tokenize_ngrams, extract_hashtags, extract_mentions,
    text_length, word_count, avg_word_len, has_url, uppercase_ratio, punctuation_count,
)
from feedlens.functions.time import epoch_to_timestamp, parse_datetime_text, parse_datetime
