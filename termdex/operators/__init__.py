"""DataFrame-to-DataFrame operators of the engine."""

from termdex.operators.index import (
    build_postings,
    flatten_index,
    merge_builds,
    merge_indexes,
    nest_postings,
    rank_postings,
    shard_index,
    sort_postings,
    term_frequencies,
)
from termdex.operators.ranking import ordinal_rank
from termdex.operators.search import (
    keyword_bag,
    lookup,
    match,
    rank_documents,
    score_documents,
    search,
    search_doc_lists,
    search_per_term,
)
from termdex.operators.tokenize import normalize, tokenize, tokenize_keep_empty

__all__ = [
    "build_postings",
    "flatten_index",
    "keyword_bag",
    "lookup",
    "match",
    "merge_builds",
    "merge_indexes",
    "nest_postings",
    "normalize",
    "ordinal_rank",
    "rank_documents",
    "rank_postings",
    "score_documents",
    "search",
    "search_doc_lists",
    "search_per_term",
    "shard_index",
    "sort_postings",
    "term_frequencies",
    "tokenize",
    "tokenize_keep_empty",
]
