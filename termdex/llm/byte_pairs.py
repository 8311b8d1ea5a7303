"""Byte-level BPE encoding and decoding with recursive SQL.

Spark deals out the documents.  Within a task, the distinct pieces of text go
through an in-process DuckDB: a recursive query joins neighbouring tokens
with the merge table and contracts the pair of lowest rank, until no pair is
left.  An ordered aggregation turns ids back into bytes.  Pieces recur all the
time, so a task encodes each of them once.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from termdex.llm.words import gather, slices, texts_of

# White space as the split pattern means it, also where Python's own notion differs.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
SPLIT_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

# Pieces up to this many bytes are contracted one pair at a time.
SHORT = 100
PIECES_PER_QUERY = 20_000
# Pieces whose ids a Python worker remembers between batches.
REMEMBERED_PIECES = 400_000

# One row per piece.  ``best`` is the pair to contract: rank * 65536 + position.
ENCODE_SHORT = """
WITH RECURSIVE parts AS (
    SELECT piece, tokens, 0::BIGINT AS best FROM start
    UNION ALL
    (WITH pairs AS (
        SELECT piece, i, tokens[i] AS l, tokens[i + 1] AS r
        FROM (SELECT piece, tokens, unnest(range(1, len(tokens))) AS i FROM parts WHERE best IS NOT NULL)
    ), chosen AS (
        SELECT piece, min(merged * 65536 + i) AS best FROM pairs JOIN merges USING (l, r) GROUP BY piece
    )
    SELECT piece,
           CASE WHEN c.best IS NULL THEN tokens
                ELSE tokens[:(c.best % 65536) - 1] || [(c.best // 65536)::INTEGER] || tokens[(c.best % 65536) + 2:]
           END,
           c.best
    FROM parts LEFT JOIN chosen c USING (piece) WHERE parts.best IS NOT NULL)
)
SELECT piece, tokens FROM parts WHERE best IS NULL
"""

# One row per token.  Each round contracts every other pair of lowest rank in
# each run of such pairs, not just the first, where no new pair can rank lower.
ENCODE_LONG = """
WITH RECURSIVE parts AS (
    SELECT piece, place, token, false AS done
    FROM (SELECT piece, unnest(tokens) AS token, unnest(range(len(tokens))) AS place FROM start)
    UNION ALL
    (WITH pairs AS (
        SELECT p.*, merged, together, min(merged) OVER (PARTITION BY piece) AS least
        FROM (SELECT piece, place, token, lead(token) OVER (PARTITION BY piece ORDER BY place) AS next
              FROM parts WHERE NOT done) p
        LEFT JOIN merges ON l = token AND r = next
    ), hits AS (
        SELECT *, coalesce(merged = least, false) AS hit, row_number() OVER (PARTITION BY piece ORDER BY place) AS i
        FROM pairs
    ), runs AS (
        SELECT *, row_number() OVER (PARTITION BY piece, hit ORDER BY place) AS j FROM hits
    ), chosen AS (
        SELECT *, hit AND CASE WHEN together
            THEN row_number() OVER (PARTITION BY piece, hit, i - j ORDER BY place) % 2 = 1 ELSE j = 1 END AS contract
        FROM runs
    )
    SELECT piece, place, CASE WHEN contract THEN merged::INTEGER ELSE token END, least IS NULL
    FROM (SELECT *, lag(contract) OVER (PARTITION BY piece ORDER BY place) AS gone FROM chosen)
    WHERE gone IS NOT TRUE)
)
SELECT piece, list(token ORDER BY place) AS tokens FROM parts WHERE done GROUP BY piece
"""

DECODE = """
SELECT piece, unhex(string_agg(hex, '' ORDER BY place)) AS bytes
FROM (SELECT piece, unnest(tokens) AS token, unnest(range(len(tokens))) AS place FROM encoded)
JOIN vocabulary USING (token) GROUP BY piece
"""


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Tokens and their ranks, from lines of a base64 token and its rank."""
    with open(rank_file, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens that forms another one.

    ``together``: no pair with the merged token ranks below it, so contracting
    one occurrence never changes which pair comes next.
    """
    merges = [
        (ranks[t[:i]], ranks[t[i:]], rank)
        for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
    ]
    l, r, merged = (np.array(c, np.int64) for c in zip(*merges, strict=True)) if merges else [np.empty(0, np.int64)] * 3
    lowest = np.full(max(ranks.values()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, l, merged)
    np.minimum.at(lowest, r, merged)
    return pa.table({
        "l": l.astype(np.int32), "r": r.astype(np.int32), "merged": merged, "together": lowest[merged] > merged,
    })


class PieceCoder:
    """Encodes and decodes pieces of text in an in-process database."""

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb
        import regex

        self.split = regex.compile(SPLIT_PATTERN).findall
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, tuple[bytes, bytes]] = {}
        self._load("merges", merge_table(ranks))
        self._load("vocabulary", pa.table({
            "token": pa.array(ranks.values(), pa.int32()), "hex": [t.hex() for t in ranks],
        }))

    def _load(self, name: str, rows: pa.Table) -> None:
        self.db.register("incoming", rows)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS FROM incoming")
        self.db.unregister("incoming")

    def _encode(self, pieces: list[bytes], query: str) -> None:
        lengths = np.array([len(p) for p in pieces])
        tokens = pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()),
            self.bytes[np.frombuffer(b"".join(pieces), np.uint8)],
        )
        self._load("start", pa.table({"piece": np.arange(len(pieces)), "tokens": tokens}))
        self.db.execute(f"CREATE OR REPLACE TABLE encoded AS {query}")
        ids = self.db.sql("FROM encoded ORDER BY piece").to_arrow_table()["tokens"].combine_chunks()
        texts = self.db.sql(f"{DECODE} ORDER BY piece").to_arrow_table()["bytes"].to_pylist()
        bounds, data = ids.offsets.to_numpy() * 4, ids.values.to_numpy().astype("<i4").tobytes()
        for piece, a, b, text in zip(pieces, bounds[:-1], bounds[1:], texts, strict=True):
            self.known[piece.decode()] = (data[a:b], text)

    def learn(self, pieces: set[str]) -> None:
        """Make the ids and the decoded bytes of ``pieces`` known."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        new = [p.encode() for p in pieces if p not in self.known]
        short = [p for p in new if len(p) <= SHORT]
        for start in range(0, len(short), PIECES_PER_QUERY):
            self._encode(short[start : start + PIECES_PER_QUERY], ENCODE_SHORT)
        for piece in new:
            if len(piece) > SHORT:
                self._encode([piece], ENCODE_LONG)

    def chunks(self, chunks: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Ids (32-bit integers) and decoded bytes of each chunk of text."""
        pieces = [self.split(c) for c in chunks]
        self.learn({p for own in pieces for p in own})
        known = self.known
        return ([b"".join([known[p][0] for p in own]) for own in pieces],
                [b"".join([known[p][1] for p in own]) for own in pieces])


@lru_cache(maxsize=1)
def _coder(lines: bytes) -> PieceCoder:
    return PieceCoder({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines.splitlines())})


def chunk_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Offsets, codes and distinct chunks of texts cut before each space that starts a word.

    The split pattern always starts a piece there, so chunks can be split
    into pieces one by one.  A text in which white space follows a space stays
    one chunk.
    """
    texts = texts_of(column)
    lists = pc.split_pattern(texts, " ")
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    coded = lists.flatten().dictionary_encode()
    codes, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
    joined = np.array([not w or w[0].isspace() for w in words], bool)[codes]
    starts = offsets[:-1]
    joined[starts] = False
    whole = np.add.reduceat(joined, starts) > 0 if len(starts) else np.empty(0, bool)
    chunks = [" " + w for w in words]
    # A text's first chunk has no space before it.
    first = lists.flatten().take(pa.array(starts)).dictionary_encode()
    codes[starts] = len(chunks) + first.indices.to_numpy()
    chunks += first.dictionary.to_pylist()
    if whole.any():
        rows = np.flatnonzero(whole)
        keep = np.ones(len(codes), bool)
        for row in rows:
            keep[offsets[row] + 1 : offsets[row + 1]] = False
        codes[offsets[rows]] = len(chunks) + np.arange(len(rows))
        chunks += texts.take(pa.array(rows)).to_pylist()
        codes, offsets = codes[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]
    used, codes = np.unique(codes, return_inverse=True)
    return offsets, codes, [chunks[c] for c in used]


def _rows(lines: bytes, id_column: str, text_column: str):
    def run(batches):
        coder = _coder(lines)
        for batch in batches:
            for part in slices(batch, text_column):
                offsets, codes, chunks = chunk_texts(part.column(text_column))
                ids, decoded = coder.chunks(chunks)
                bounds, data = gather(pa.array(ids, pa.binary()), codes, offsets)
                tokens = pa.ListArray.from_arrays(
                    pa.array(bounds // 4, pa.int32()), np.frombuffer(data, "<i4", bounds[-1] // 4)
                )
                bounds, data = gather(pa.array(decoded, pa.binary()), codes, offsets)
                texts = pa.Array.from_buffers(
                    pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), data]
                )
                yield pa.record_batch({"id": part.column(id_column), "ids": tokens, "decoded": texts})

    return run


def encode_and_decode(
    docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token ids of every text, and the bytes that those ids stand for.

    Returns ``(id_column, ids array<int>, decoded binary)``, a row for each
    row of ``docs``.  Names of special tokens in a text are ordinary text.  A
    null or empty text has no ids.  Other columns of ``docs`` are ignored.
    """
    with open(rank_file, "rb") as f:
        lines = f.read()
    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        _rows(lines, id_column, text_column), f"id {id_type}, ids array<int>, decoded binary"
    ).withColumnRenamed("id", id_column)
