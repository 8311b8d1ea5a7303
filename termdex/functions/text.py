"""Column expressions for cleaning text and cutting it into terms.

The indexer lower-cases text, deletes every character other than the ASCII
letters a-z, the space and the line ends CR and LF, and takes each maximal run
of letters as a term.  Deleting (rather than replacing) means punctuation and
tabs inside a word join its halves: ``don't`` becomes ``dont``.  Line ends
survive the deletion so that words on adjacent lines never fuse.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything the indexer deletes after lower-casing: all but a-z, space, CR, LF.
DROPPED_CHARACTERS = r"[^a-z \r\n]"
# A term: a maximal run of ASCII letters in cleaned text.
TERM_RUN = "[a-z]+"
# The legacy per-line cleaner keeps only a-z and the space.
LEGACY_DROPPED_CHARACTERS = "[^a-z ]"


def clean_text(text: Column) -> Column:
    """Lower-case ``text`` and delete all but a-z, space, CR and LF (null stays null)."""
    return F.regexp_replace(F.lower(text), DROPPED_CHARACTERS, "")


def term_array(text: Column) -> Column:
    """The terms of ``text`` in order, repeats kept; null for null text."""
    return F.regexp_extract_all(clean_text(text), F.lit(TERM_RUN), 0)


def legacy_line_tokens(line: Column) -> Column:
    """Tokens of one line as the legacy line-by-line indexer produced them.

    The line is cut at CR into pieces (a CR that ends the line adds no empty
    piece, as a CRLF line end is one line end).  Each piece is lower-cased and
    stripped of everything but a-z and the space.  A piece that is then empty
    gives one empty-string token, a piece of spaces only gives none, and any
    other piece gives its right-trimmed text split at runs of spaces, so a
    leading space yields a leading empty token.
    """
    body = F.regexp_replace(line, r"\r\z", "")
    pieces = F.split(body, "\r")
    cleaned = F.transform(
        pieces, lambda p: F.regexp_replace(F.lower(p), LEGACY_DROPPED_CHARACTERS, "")
    )
    per_piece = F.transform(
        cleaned,
        lambda p: F.when(p == "", F.array(F.lit("")))
        .when(F.rtrim(p) == "", F.array().cast("array<string>"))
        .otherwise(F.split(F.rtrim(p), " +")),
    )
    return F.flatten(per_piece)


def base_name(path: Column) -> Column:
    """The text after the last '/' of a path, exactly as written."""
    return F.substring_index(path, "/", -1)


def is_readable_name(name: Column) -> Column:
    """False for side files whose base name starts with '_' or '.' (readers skip them)."""
    return ~(name.startswith("_") | name.startswith("."))


def split_keywords(keywords: str | Iterable[str]) -> list[str]:
    """Keyword pieces as given on a command line: split at spaces, empty pieces dropped.

    A string is split at single spaces; an iterable has each element split the
    same way, so ``["a b", "c"]`` gives ``["a", "b", "c"]``.  Case and
    punctuation are kept.
    """
    if isinstance(keywords, str):
        items = [keywords]
    else:
        items = list(keywords)
    pieces: list[str] = []
    for item in items:
        if item is None:
            continue
        pieces.extend(p for p in str(item).split(" ") if p)
    return pieces


def keyword_piece_array(text: Column) -> Column:
    """Spark-side split of a keyword string at single spaces, empty pieces dropped."""
    return F.filter(F.split(text, " "), lambda p: p != "")
