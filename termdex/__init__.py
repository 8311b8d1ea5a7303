"""termdex: an inverted-index and keyword-search engine built on Spark DataFrames.

The engine turns text (a folder of files, or any table with an id and a text
column) into postings ``(term, doc, tf)``, stores, shards, merges, imports and
exports that index, and answers keyword searches ranked by raw term frequency:
one combined ranking summed over all keywords, one ranking per keyword, or the
ranked document names per keyword.

Layout:

* ``termdex.functions`` - column expressions: text cleaning, tokens, keyword
  parsing, the text layouts of index and result lines.
* ``termdex.sources``   - readers for corpora and stored indexes, writers for
  Parquet and text output, and the storage-root convention.
* ``termdex.operators`` - DataFrame-to-DataFrame operators (tokenize, index,
  rank, search, merge, change-feed maintenance, statistics).
* ``termdex.plans``     - whole jobs over the project's tables, each a function
  of ``(spark, tables_dir)`` returning a DataFrame.
* ``termdex.streaming`` - Structured Streaming jobs that keep an index current
  or answer searches as input arrives.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
