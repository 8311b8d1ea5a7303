"""Words of many texts at once, as codes into a dictionary of distinct words.

A word is a run of characters other than ASCII white space (space, and the
controls from tab to carriage return).  The work is done per Arrow batch by
vectorised kernels, so a corpus of a few hundred million words costs seconds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers of 64-bit hash arithmetic: one for sequences, two for final mixing.
SEQUENCE = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


@dataclass
class CodedWords:
    """Words of a batch of texts: text ``i`` holds ``codes[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    words: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each distinct word, equal in every task and run."""
        return hash_strings(self.words)

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    if len(strings) == 0:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def texts_of(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """``column`` as one string array in which a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column, "")


def split_words(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, pa.Array]:
    """Offsets of each text and all words in order; ``lower`` maps A-Z to a-z only."""
    texts = texts_of(column)
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    words = lists.flatten()
    # White space at either end of a text leaves an empty piece there.
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    if not full.all():
        offsets = np.concatenate(([0], np.cumsum(full)))[offsets]
        words = words.filter(pa.array(full))
    return offsets, words


def code_words(column: pa.Array, lower: bool = True) -> CodedWords:
    offsets, words = split_words(column, lower)
    coded = words.dictionary_encode()
    return CodedWords(offsets, coded.indices.to_numpy(), coded.dictionary)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values (empty when there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= SEQUENCE
        out += hashes[k : k + n]
    return mix(out)


def slices(batch: pa.RecordBatch, text: str, size: int = 4_000_000):
    """``batch`` cut into runs of rows holding about ``size`` bytes of text each.

    Keeps the working memory of a task bounded however long the texts are; a
    single text longer than ``size`` is a run of its own, never cut.  Memory that
    Arrow keeps for later is given back after each run, as a Python worker
    outlives its task and would hold it while others work.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def gather(parts: pa.Array, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Buffer]:
    """Join the binary ``parts`` that ``codes`` name: where each text's bytes start, and all bytes."""
    if len(codes) == 0:
        return np.zeros(len(offsets), np.int64), pa.py_buffer(b"")
    taken = parts.take(pa.array(codes))
    bounds = np.frombuffer(taken.buffers()[1], np.int32)[: len(codes) + 1]
    return bounds[offsets].astype(np.int64), taken.buffers()[2]
