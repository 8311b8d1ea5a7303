"""Benchmark passages in documents, found by greedy string tiling.

A document that holds a test passage spoils that test, also when the passage
was cut up or its sentences were reordered.  So a document isn't searched for
the passage as such: the passage is covered with tiles, each a run of words
that both have, longest first, and what counts is the share that tiles cover.

Only documents that share a run of a few words with a passage are tiled at
all.  These seeds are joined as rows; a fixed-size bitmap of the benchmark's
seeds keeps almost all of a document's word runs out of that join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.llm.store import stored
from termdex.llm.words import code_words, slices, windows

# Slots of the seed bitmap: half a megabyte, however large the benchmark.
SLOTS = 1 << 22


def lists(values: np.ndarray, lengths: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()), values.view(np.int64))


def _item_rows(least: int):
    """Word hashes and seeds of every passage."""

    def run(batches):
        for batch in batches:
            coded = code_words(batch.column("text"))
            words = coded.hashes()[coded.codes]
            seeds = [np.unique(windows(words[a:b], least)) for a, b in zip(coded.offsets[:-1], coded.offsets[1:], strict=True)]
            yield pa.record_batch({
                "item": batch.column("item"), "item_id": batch.column("item_id"), "item_words": lists(words, coded.counts()),
                "seeds": lists(np.concatenate([*seeds, words[:0]]), [len(s) for s in seeds]),
            })

    return run


def _seeded_rows(bitmap: np.ndarray, least: int):
    """Documents with a seed in ``bitmap``: those seeds, and the words around them.

    A tile consists of seeds throughout, so words outside of seeds are left
    out; a zero stands between runs.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                coded = code_words(part.column("text"))
                words = coded.hashes()[coded.codes]
                hashes = windows(words, least)
                ends = np.repeat(coded.offsets[1:], coded.counts())[: len(hashes)]
                slot = (hashes % np.uint64(SLOTS)).astype(np.int64)
                hit = (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
                places = np.flatnonzero(hit & (np.arange(len(hashes)) + least <= ends))
                rows = np.searchsorted(coded.offsets, places, side="right") - 1
                found, starts = np.unique(rows, return_index=True)
                seeds, near = [], []
                for own in np.split(places, starts[1:]) if len(found) else []:
                    seeds.append(np.unique(hashes[own]))
                    runs = np.split(own, np.flatnonzero(np.diff(own) > least) + 1)
                    near.append(np.concatenate([x for r in runs for x in (words[r[0] : r[-1] + least], words[:1] * np.uint64(0))]))
                kept = part.take(pa.array(found))
                yield pa.record_batch({
                    "document": kept.column("document"), "doc_id": kept.column("doc_id"),
                    "seeds": lists(np.concatenate([*seeds, words[:0]]), [len(s) for s in seeds]),
                    "words": lists(np.concatenate([*near, words[:0]]), [len(s) for s in near]),
                })

    return run


def matches(text: np.ndarray, passage: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``text`` and in ``passage`` where runs of ``size`` words agree."""
    a, b = windows(text, size), windows(passage, size)
    order = np.argsort(b, kind="stable")
    at = np.searchsorted(b[order], a).clip(max=max(len(b) - 1, 0))
    places = np.flatnonzero(b[order][at] == a) if len(a) and len(b) else np.empty(0, np.int64)
    return places, order[at[places]] if len(places) else places


def tile(text: np.ndarray, passage: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(place in passage, place in text, length)``, longest first.

    Rolling hashes find the greatest length at which unmarked runs still
    agree; all such runs that don't overlap are marked, and so on down to
    ``least`` words.
    """
    text, passage = text.copy(), passage.copy()
    text[text == 0] = np.arange(1, 1 + (text == 0).sum(), dtype=np.uint64)
    marks, tiles, longest = np.uint64(1 << 62), [], min(len(text), len(passage))
    while longest >= least:
        low, high = least - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(matches(text, passage, middle)[0]) else (low, middle - 1)
        longest = low
        if longest < least:
            break
        while True:
            # Marking a tile can uncover another place for the same words, so look again.
            free_text, free_passage, new = -1, np.ones(len(passage), bool), 0
            for a, b in zip(*matches(text, passage, longest), strict=True):
                if a >= free_text and free_passage[b : b + longest].all():
                    tiles.append((int(b), int(a), longest))
                    free_text, new = a + longest, new + 1
                    free_passage[b : b + longest] = False
            for b, a, size in tiles[len(tiles) - new :]:
                text[a : a + size] = marks + np.arange(size, dtype=np.uint64)
                passage[b : b + size] = marks + np.arange(size, 2 * size, dtype=np.uint64)
                marks += np.uint64(2 * size)
            if not new:
                break
        longest -= 1
    return tiles


def _tiled_rows(least: int):
    def run(batches):
        for batch in batches:
            texts, passages = batch.column("words"), batch.column("item_words")
            covered, count = [], []
            for a, b in zip(texts, passages, strict=True):
                tiles = tile(a.values.to_numpy().view(np.uint64), b.values.to_numpy().view(np.uint64), least)
                covered.append(sum(t[2] for t in tiles) / len(b))
                count.append(len(tiles))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "item_id": batch.column("item_id"),
                "coverage": pa.array(covered, pa.float64()), "n_tiles": pa.array(count, pa.int64()),
            })

    return run


def find_overlaps(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.6) -> DataFrame:
    """Documents that hold at least the share ``coverage`` of a passage in runs of ``least`` words or more.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns ``(doc_id, item_id, coverage,
    n_tiles)``, a row for each pair of a document and a passage, for repeated
    rows too.  Null texts match nothing, nor do passages of fewer than
    ``least`` words.
    """
    item_type, doc_type = (df.schema[c].dataType.simpleString() for df, c in ((benchmark, "item_id"), (docs, "doc_id")))
    items = stored(
        benchmark.select(F.monotonically_increasing_id().alias("item"), "item_id", "text").mapInArrow(
            _item_rows(least), f"item long, item_id {item_type}, item_words array<long>, seeds array<long>"
        ),
        "benchmark-items",
    )
    seeds = items.select("item", F.explode("seeds").alias("seed"))
    # The remainder of the seed as an unsigned number: at most SLOTS distinct values.
    used = seeds.select(F.expr(f"seed & {SLOTS - 1}").cast("int").alias("slot")).distinct().toArrow()["slot"].to_numpy()
    bits = np.zeros(SLOTS, bool)
    bits[used] = True
    seeded = stored(
        docs.select(F.monotonically_increasing_id().alias("document"), "doc_id", "text").mapInArrow(
            _seeded_rows(np.packbits(bits, bitorder="little"), least),
            f"document long, doc_id {doc_type}, seeds array<long>, words array<long>",
        ),
        "seeded-documents",
    )
    pairs = seeded.select("document", F.explode("seeds").alias("seed")).join(seeds, "seed").select("document", "item").distinct()
    tiled = (
        pairs.join(seeded.select("document", "doc_id", "words"), "document")
        .join(items.select("item", "item_id", "item_words"), "item")
        .select("doc_id", "item_id", "words", "item_words")
        .mapInArrow(_tiled_rows(least), f"doc_id {doc_type}, item_id {item_type}, coverage double, n_tiles long")
    )
    return tiled.where(F.col("coverage") >= coverage)


def drop_overlapping(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id no passage is found under, with their columns."""
    return docs.join(find_overlaps(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
