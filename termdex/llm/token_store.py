"""Token ids of a corpus in ORC files, ordered by document id.

The files hold one row per document.  ORC stores the id lists with integer
run-length encoding, and keeps a row index and a Bloom filter on the document
id for each stripe, so training jobs can read stripes in parallel and a
lookup of single documents skips all the others.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termdex.llm.words import code_words, gather, slices

# A compressed stripe of this many bytes is one unit of parallel reading and of pruning.
STRIPE_BYTES = 32 << 20
ROWS_PER_INDEX_ENTRY = 1000
# Words whose ids a Python worker remembers between batches.
REMEMBERED_WORDS = 500_000
WORDS_PER_CALL = 2_000


@lru_cache(maxsize=1)
def _encoder(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    # The names of special tokens are ordinary text when a document holds them.
    tokenizer.encode_special_tokens = True
    return WordEncoder(tokenizer)


class WordEncoder:
    """Ids of single words, as little-endian 32-bit integers.

    For tokenizers that never join characters across white space: there, the
    ids of a text are those of its words in order, and a word is encoded once
    per batch of texts.  Words that a batch holds more than once are remembered
    for the next ones; most others never return.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}

    def __call__(self, words: list[str], times: np.ndarray) -> list[bytes]:
        """The ids of each of the distinct ``words``, which occur ``times`` times."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        known = self.known
        fresh = self._encode([w for w in words if w not in known])
        ids = [known[w] if w in known else fresh[w] for w in words]
        known.update((words[k], ids[k]) for k in np.flatnonzero(times > 1))
        return ids

    def _encode(self, new: list[str]) -> dict[str, bytes]:
        found = {}
        for start in range(0, len(new), WORDS_PER_CALL):
            some = new[start : start + WORDS_PER_CALL]
            encoded = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4")
            begins = np.array([b for b, _ in encoded.offsets], np.int64)
            words_at = np.cumsum([0] + [len(w) + 1 for w in some])
            cuts = np.searchsorted(begins, words_at)
            data = ids.tobytes()
            found.update((w, data[4 * a : 4 * b]) for w, a, b in zip(some, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
        return found


def _token_rows(definition: str, end_id: int):
    def run(batches):
        encode, before = _encoder(definition), 0
        for batch in batches:
            for part in slices(batch, "text", 16_000_000):
                coded = code_words(part.column("text"), lower=False)
                times = np.bincount(coded.codes, minlength=len(coded.words))
                ids = pa.array(encode(coded.words.to_pylist(), times), pa.binary())
                bounds, data = gather(ids, coded.codes, coded.offsets)
                ends = bounds[1:] // 4
                tokens = np.insert(np.frombuffer(data, "<i4", bounds[-1] // 4), ends, end_id)
                offsets = np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "shard": part.column("shard"),
                    "shard_start": before + offsets[:-1], "n_tokens": np.diff(offsets),
                    "tokens": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens),
                })
                before += int(offsets[-1])

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``docs (doc_id, text)`` and write the ids at ``path`` in ascending ``doc_id`` order.

    Every document ends with ``end_id``; a null, empty or blank text has no
    other token.  Each file covers a range of ids, so file order is document
    order.  Rows without an id come first, and rows with equal ids lie in the
    order of their texts.  Other columns of ``docs`` are not stored.  The
    tokenizer definition is read here and sent along with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(
        _token_rows(definition, end_id),
        f"doc_id {id_type}, shard int, shard_start long, n_tokens long, tokens array<int>",
    )
    (
        rows.write.option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.row.index.stride", ROWS_PER_INDEX_ENTRY)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", 0.01)
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents ``(doc_id, start, n_tokens, tokens)``.

    ``start`` is the number of ids in all documents before this one.  It comes
    from the sizes of the files' shards, a column read without the ids.  There
    is one such size per task that wrote, few enough to go to every reader.
    """
    stored = spark.read.orc(path)
    sizes = stored.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return stored.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "tokens"
    )


def _checksum_rows(batches):
    from zlib import crc32

    for batch in batches:
        tokens = batch.column("tokens")
        data = tokens.values.to_numpy().astype("<u4", copy=False)
        offsets = tokens.offsets.to_numpy()
        sums = [crc32(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.record_batch({
            **{c: batch.column(c) for c in ("doc_id", "start", "n_tokens")}, "ids_crc32": pa.array(sums, pa.int64()),
        })


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)``: the CRC of each document's ids as 32-bit integers."""
    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(_checksum_rows, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
