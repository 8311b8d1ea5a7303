"""Column expressions shared by the operators: text cleaning, tokens, keywords, layouts."""

from termdex.functions.layout import (
    braces_line,
    checked_name,
    doc_list_line,
    entry_text,
    index_line_entries,
    index_line_term,
    index_line_well_formed,
)
from termdex.functions.text import (
    base_name,
    clean_text,
    is_readable_name,
    keyword_piece_array,
    legacy_line_tokens,
    split_keywords,
    term_array,
)

__all__ = [
    "base_name",
    "braces_line",
    "checked_name",
    "clean_text",
    "doc_list_line",
    "entry_text",
    "index_line_entries",
    "index_line_term",
    "index_line_well_formed",
    "is_readable_name",
    "keyword_piece_array",
    "legacy_line_tokens",
    "split_keywords",
    "term_array",
]
