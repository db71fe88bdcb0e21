"""Scalar text and value functions, all built from Spark's own expressions.

Each function maps Columns to a Column, so any number of them fuse into one
projection inside whole-stage code generation. Only the cascade of replacements
calls back into Python, on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: tab to carriage return, the four
# information separators, next-line and every Unicode space separator (Zs, Zl,
# Zp). A zero-width space (U+200B) is not white space.
WHITESPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"
WORD_PATTERN = rf"[^{WHITESPACE_CLASS}]+"
WHITESPACE_RUN = rf"[{WHITESPACE_CLASS}]+"

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCT = r"\p{Punct}"

# Quote characters that become tokens of their own after folding.
SPLIT_QUOTES = "«“‘„»”’"

# Whole tokens that the word tokenizer splits in two.
TOKEN_SPLITS = {
    "cannot": ("can", "not"),
    "gonna": ("gon", "na"),
    "wanna": ("wan", "na"),
    "gotta": ("got", "ta"),
    "gimme": ("gim", "me"),
    "lemme": ("lem", "me"),
}

# Runs of two or more word characters: the bag-of-words token pattern.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Sentence boundary: '!', '?' or '.' followed by one ASCII space.
SENTENCE_BOUNDARY = r"[!?.] "

# Summary phrases that hint at a star rating, first hit wins.
STAR_HINTS = [
    ("five star", " excellent"),
    ("four star", " okay"),
    ("three star", " terrible"),
    ("two star", " terrible"),
    ("one star", " terrible"),
]

# Strong phrases that stand in for class-distinctive terms.
POSITIVE_MESSAGE = "love best awesome"
NEGATIVE_MESSAGE = "terrible disgusting awful"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_votes(col: Column | str) -> Column:
    """Helpful votes as a number: commas removed, missing or unreadable as 0."""
    return F.coalesce(F.regexp_replace(_c(col), ",", "").try_cast("double"), F.lit(0.0))


def vote_weight(votes: Column | str) -> Column:
    """2 for 5 < v < 20, 3 for v > 20, otherwise 1 (so exactly 20 weighs 1)."""
    v = _c(votes)
    return (F.when((v > 5) & (v < 20), F.lit(2))
            .when(v > 20, F.lit(3)).otherwise(F.lit(1)).cast("int"))


def has_image(col: Column | str) -> Column:
    """An image list is present, even when empty; null means none."""
    return _c(col).isNotNull()


def image_weight(col: Column | str) -> Column:
    return F.when(has_image(col), F.lit(2)).otherwise(F.lit(1)).cast("int")


def word_count(col: Column | str) -> Column:
    """Maximal runs of non-white-space characters; '' gives 0, null stays null."""
    return F.regexp_count(_c(col), F.lit(WORD_PATTERN))


def uppercase_ratio(col: Column | str) -> Column:
    """ASCII capitals over all characters; null for null or empty text."""
    c = _c(col)
    return F.try_divide(F.regexp_count(c, F.lit("[A-Z]")).cast("double"), F.length(c))


def pattern_count(col: Column | str, pattern: str) -> Column:
    return F.regexp_count(_c(col), F.lit(pattern))


def awesome_count(col: Column | str) -> Column:
    """Mentions of 'awesome' or 'Awesome'; other casings do not count."""
    return pattern_count(col, "[Aa]wesome")


def fold_text(col: Column | str) -> Column:
    """Lower-case, then delete ASCII punctuation in place; null becomes ''."""
    return F.regexp_replace(F.lower(F.coalesce(_c(col), F.lit(""))), ASCII_PUNCT, "")


def split_sentences(col: Column | str) -> Column:
    """Pieces between sentence boundaries; empty pieces are kept."""
    return F.split(_c(col), SENTENCE_BOUNDARY, -1)


def star_hint(col: Column | str) -> Column:
    """Append a sentiment word to summaries that mention a star rating."""
    c = _c(col)
    low = F.lower(c)
    out = None
    for phrase, suffix in STAR_HINTS:
        cond = low.contains(phrase)
        out = F.when(cond, F.concat(c, F.lit(suffix))) if out is None else out.when(
            cond, F.concat(c, F.lit(suffix)))
    return out.otherwise(c)


def replace_polar_terms(col: Column | str, positive: Sequence[str], negative: Sequence[str],
                        positive_message: str = POSITIVE_MESSAGE,
                        negative_message: str = NEGATIVE_MESSAGE) -> Column:
    """Ordered cascade of replacements of ' term' by ' message'.

    Positive terms go first, then negative ones. Each step rewrites the output
    of the previous one, matching is case-sensitive and word prefixes match.
    """
    steps = [(f" {term}", f" {message}") for terms, message in ((positive, positive_message), (negative, negative_message)) for term in terms]

    @F.arrow_udf("string")
    def rewrite(texts: pa.Array) -> pa.Array:  # hundreds of nested expressions would be too long to compile
        out = texts.to_pylist()
        for i, text in enumerate(out):
            if text:
                for old, new in steps:
                    text = text.replace(old, new)
                out[i] = text
        return pa.array(out, pa.string())

    return rewrite(_c(col))


def split_words(col: Column | str) -> Column:
    """Split at runs of Unicode white space, dropping empty pieces."""
    return F.filter(F.split(_c(col), WHITESPACE_RUN, -1), lambda t: t != F.lit(""))


def split_token_forms(tokens: Column) -> Column:
    """Split whole tokens such as 'cannot' into the tokenizer's two parts."""
    def one(t: Column) -> Column:
        expr = None
        for whole, (a, b) in TOKEN_SPLITS.items():
            cond = t == F.lit(whole)
            pair = F.array(F.lit(a), F.lit(b))
            expr = F.when(cond, pair) if expr is None else expr.when(cond, pair)
        return expr.otherwise(F.array(t))
    return F.flatten(F.transform(tokens, one))


def folded_tokens(col: Column | str) -> Column:
    """Tokens of folded text: lower-cased, ASCII punctuation deleted, split at
    white space, curly and angle quotes split off, and joined forms split."""
    folded = F.regexp_replace(F.lower(_c(col)), ASCII_PUNCT, "")
    spaced = F.regexp_replace(folded, f"([{SPLIT_QUOTES}])", " $1 ")
    return split_token_forms(split_words(spaced))


# Word tokenizer for cased, punctuated text: clitics (n't, 's, 'm, 'd, 'll,
# 're, 've) split from their word, words with inner hyphens or periods kept,
# ellipses kept, and every other non-space character a token of its own.
CASED_TOKEN_PATTERN = (
    r"[\p{L}\p{N}_]+(?=n't\b)|n't\b|'(?:s|m|d|ll|re|ve|S|M|D|LL|RE|VE)\b"
    r"|[\p{L}\p{N}_]+(?:(?!'(?:s|m|d|ll|re|ve|S|M|D|LL|RE|VE)\b)[-.'][\p{L}\p{N}_]+)*"
    r"|\.\.\.|[^\s\p{L}\p{N}_]"
)


def cased_tokens(col: Column | str) -> Column:
    """Tokens of cased text with punctuation kept as separate tokens."""
    c = F.regexp_replace(_c(col), "[“”]", '"')
    return split_token_forms(F.regexp_extract_all(c, F.lit(CASED_TOKEN_PATTERN), 0))


def term_tokens(col: Column | str) -> Column:
    """Bag-of-words tokens: runs of two or more word characters of the
    lower-cased text. Null text gives an empty list."""
    return F.coalesce(F.regexp_extract_all(F.lower(_c(col)), F.lit(TERM_PATTERN), 0),
                      F.array().cast("array<string>"))


def bigrams(tokens: Column) -> Column:
    """Pairs of consecutive tokens joined by one space."""
    n = F.size(tokens)
    return F.when(n < 2, F.array().cast("array<string>")).otherwise(
        F.zip_with(F.slice(tokens, 1, n - 1), F.slice(tokens, 2, n - 1),
                   lambda a, b: F.concat_ws(" ", a, b)))


def ngram_terms(tokens: Column, ngrams: tuple[int, ...] = (1, 2)) -> Column:
    parts = []
    if 1 in ngrams:
        parts.append(tokens)
    if 2 in ngrams:
        parts.append(bigrams(tokens))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def shift_transform(col: Column | str, shift: float = 1.0, fn: str = "sqrt") -> Column:
    """f(x + shift) for f in sqrt, log or square; sqrt and log need x + shift > 0."""
    x = _c(col) + F.lit(shift)
    if fn == "sqrt":
        return F.sqrt(x)
    if fn == "log":
        return F.log(x)
    if fn == "square":
        return F.pow(x, 2)
    raise ValueError(f"unknown shift transform {fn!r}; use sqrt, log or square")
