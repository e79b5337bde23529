"""Regular expressions shared by the text functions (Java regex syntax).

Java's ``\\s``, ``\\w`` and ``.`` differ from the Unicode-aware classes that social text needs,
so every class is spelled out with Unicode properties:

* whitespace is Unicode White_Space plus the information separators U+001C-U+001F;
* a word character is a Unicode letter, a Unicode number or ``_``;
* punctuation is anything that is neither a word character nor whitespace (emoji included).
"""

WS_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"
WS = f"[{WS_CLASS}]"
WS_RUN = f"{WS}+"
NONWS = f"[^{WS_CLASS}]"
NONWS_RUN = f"{NONWS}+"
WORD = r"[\p{L}\p{N}_]"
UPPER = r"\p{IsUppercase}"
PUNCT = rf"[^\p{{L}}\p{{N}}_{WS_CLASS}]"

# Links: 'http' plus a non-whitespace run (no word boundary, case-sensitive).
URL = f"http{NONWS}+"
# 'www', any one character but a newline, then a non-whitespace run ("awww nice" -> "a").
WWW = f"www.{NONWS}+"
URL_OR_WWW = f"(?d){URL}|{WWW}"
# Markdown link '[label](target)', shortest match, no newline inside; label and target both go.
MDLINK = r"(?d)\[.*?\]\(.*?\)"
# Everything but ASCII letters, ASCII digits and whitespace.
NOT_ALNUM_OR_WS = f"[^A-Za-z0-9{WS_CLASS}]"

HASHTAG = f"#({WORD}+)"
MENTION = r"@([A-Za-z0-9_]+)"

# Runs of word characters that are not decimal digits (digits split runs).
ALPHA_RUN = r"[\p{L}\p{N}_&&[^\p{Nd}]]+"
# Runs of two or more word characters.
WORD_RUN2 = f"{WORD}{{2,}}"

# ASCII punctuation (Python's string.punctuation), stripped from token edges by the sentiment scorer.
ASCII_PUNCT = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""
