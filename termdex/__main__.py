"""Command line: build an index from text files and search it.

    python -m termdex index CORPUS OUT [--shards N] [--by-path] [--parquet]
    python -m termdex combined INDEX OUT KEYWORD... [--repeats sum|last|all]
    python -m termdex per-term INDEX OUT KEYWORD... [--repeats sum|last|all]
    python -m termdex doc-lists INDEX OUT KEYWORD... [--repeats sum|last|all]

``CORPUS`` is a file, folder or glob of text files.  ``index`` writes the
text layout ``term<TAB>{doc=tf, ...}`` in term-sorted shards (or Parquet
postings with ``--parquet``), replacing earlier output.  The searches read
either layout, of one index or a glob of several, and write their result lines to
``OUT``, replacing earlier output.  ``--repeats`` says what counts when several indexes hold a
document's count of a term: their sum, the last in name order, or all.  Combined and per-term searches lower-case the keywords, the
document-list search matches them as typed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from termdex.operators.index import DUPLICATE_POLICIES, build_postings, merge_builds
from termdex.operators.search import search, search_doc_lists, search_per_term
from termdex.sources.files import read_corpus
from termdex.sources.results import export_results
from termdex.sources.storage import save_postings
from termdex.sources.text_index import export_index, load_indexes

# Each search with the layout of its result and what it does with repeated postings.
SEARCHES = {
    "combined": (search, "combined", "sum"),
    "per-term": (search_per_term, "per_term", "last"),
    "doc-lists": (search_doc_lists, "doc_list", "all"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m termdex")
    sub = parser.add_subparsers(dest="command", required=True)
    index = sub.add_parser("index", help="build an index from text files")
    index.add_argument("corpus")
    index.add_argument("out")
    index.add_argument("--shards", type=int, default=None, help="term-sorted output files")
    index.add_argument("--by-path", action="store_true", help="name documents by full path")
    index.add_argument("--parquet", action="store_true", help="store Parquet postings")
    for name, (_, _, repeats) in SEARCHES.items():
        cmd = sub.add_parser(name, help=f"{name} search of a stored index")
        cmd.add_argument("index")
        cmd.add_argument("out")
        cmd.add_argument("keywords", nargs="+")
        cmd.add_argument("--repeats", choices=DUPLICATE_POLICIES, default=repeats,
                         help="postings that several indexes hold (default: %(default)s)")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"termdex {args.command}").getOrCreate()
    if args.command == "index":
        corpus = read_corpus(spark, args.corpus, doc_id="path" if args.by_path else "name")
        postings = build_postings(corpus, doc="doc", text="line")
        if args.parquet:
            save_postings(postings, args.out)
        else:
            export_index(postings, args.out, shards=args.shards)
        return 0
    run, layout, _ = SEARCHES[args.command]
    postings = merge_builds(load_indexes(spark, args.index), args.repeats)
    result = run(postings, args.keywords)
    export_results(result, args.out, layout)
    return 0


if __name__ == "__main__":
    sys.exit(main())
