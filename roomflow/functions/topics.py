"""Topic-exchange pattern matching.

A routing key and a binding pattern are words separated by ``.``; empty words
count and the empty key is one empty word.  In a pattern ``*`` stands for
exactly one word, ``#`` for zero or more words, and any other word only for
the identical text.  Matching is done by translating the pattern into an
anchored regular expression over the key prefixed with a dot, so every word
is ``\\.`` followed by its text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for one word, for zero or more words, and the characters that
# must be escaped to be taken literally.
ONE_WORD = r"\.[^.]*"
ANY_WORDS = r"(?:\.[^.]*)*"
REGEX_SPECIALS = r"\^$.|?*+()[]{}"


def _escape(word: str) -> str:
    return "".join("\\" + c if c in REGEX_SPECIALS else c for c in word)


def pattern_regex(pattern: str) -> str:
    """Anchored Java regex for one binding pattern (Python side, for literals)."""
    parts = []
    for word in pattern.split("."):
        if word == "*":
            parts.append(ONE_WORD)
        elif word == "#":
            parts.append(ANY_WORDS)
        else:
            parts.append(r"\." + _escape(word))
    return "^" + "".join(parts) + r"\z"


def pattern_regex_col(pattern: Column) -> Column:
    """Anchored Java regex for a column of binding patterns; NULL stays NULL."""
    words = F.split(pattern, r"\.", -1)
    escaped = F.transform(
        words,
        lambda w: F.when(w == "*", F.lit(ONE_WORD))
        .when(w == "#", F.lit(ANY_WORDS))
        .otherwise(F.concat(F.lit("\\."), F.regexp_replace(w, r"([\\^$.|?*+()\[\]{}])", r"\\$1"))),
    )
    return F.concat(F.lit("^"), F.array_join(escaped, ""), F.lit(r"\z"))


def dotted(key: Column) -> Column:
    return F.concat(F.lit("."), key)


def matches_pattern(key: Column, pattern: str | None) -> Column:
    """Predicate: the routing key matches one literal binding pattern.

    A pattern without wildcards is an equality, which Spark can push down to
    the scan; a NULL pattern matches nothing.
    """
    if pattern is None:
        return F.lit(False)
    if not any(w in ("*", "#") for w in pattern.split(".")):
        return key == F.lit(pattern)
    return dotted(key).rlike(pattern_regex(pattern))


def matches_pattern_col(key: Column, pattern: Column) -> Column:
    """Predicate: the routing key matches a pattern held in a column."""
    return F.coalesce(F.regexp(dotted(key), pattern_regex_col(pattern)), F.lit(False))
