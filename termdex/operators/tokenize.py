"""From text to word occurrences.

A corpus is any DataFrame with a document column and a text column; a
document may span many rows (lines of a file, turns of a conversation).
Tokenizing is a per-row projection plus one ``explode``, so it runs inside a
single whole-stage-codegen span and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.functions.text import clean_text, legacy_line_tokens, term_array


def normalize(corpus: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its cleaned form: lower case, only a-z, space, CR, LF kept."""
    return corpus.withColumn(text, clean_text(F.col(text)))


def tokenize(corpus: DataFrame, doc: str = "doc", text: str = "text") -> DataFrame:
    """One row ``(term, doc)`` per token occurrence, repeats kept; null text gives none."""
    return corpus.select(
        F.explode(term_array(F.col(text))).alias("term"), F.col(doc).alias("doc")
    )


def tokenize_keep_empty(lines: DataFrame, doc: str = "doc", line: str = "line") -> DataFrame:
    """Occurrences as the legacy line-by-line indexer produced them, empty term included.

    ``lines`` holds one row per line.  See
    :func:`termdex.functions.text.legacy_line_tokens` for how a line is cut.
    """
    return lines.select(
        F.explode(legacy_line_tokens(F.col(line))).alias("term"), F.col(doc).alias("doc")
    )
