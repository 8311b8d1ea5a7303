"""Texts rearranged for fill-in-the-middle training.

A text is cut at two line ends into prefix, middle and suffix, and written with
the middle last, so that a model learns to fill it in.  Cuts are found without
counting every text anew: a rolling hash over the bytes ends a chunk wherever
the last bytes match a pattern, so passages that documents share fall into the
same chunks.  Each task remembers how many lines and characters a chunk holds,
under the chunk's whole content, and the sums over a text's chunks tell in which one
a cut lies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.llm.words import slices, texts_of

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# A chunk ends where this many low bits of the rolling hash are zero: every 1,024 bytes on average.
CHUNK_BITS = 10
# Bytes of chunks that a task remembers at a time.
REMEMBERED_BYTES = 64 << 20
# Multiplier of the rolling hash over the last 16 bytes.
STEP = 0x9E3779B1


@dataclass
class Cuts:
    """How texts are rearranged: ``rate`` per cent of them, ``suffix_first`` per cent of those with the suffix first."""

    seed: int = 0
    rate: int = 100
    suffix_first: int = 50


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where chunks of ``data`` end, by the 16 bytes before each end alone."""
    if len(data) < 16:
        return np.empty(0, np.int64)
    rolled = data.astype(np.uint32) + np.uint32(1)
    for width in (1, 2, 4, 8):
        rolled = rolled[:-width] * np.uint32(pow(STEP, width, 2**32)) + rolled[width:]
    # The high bits depend on all bytes of the window.
    return np.flatnonzero(rolled >> np.uint32(32 - CHUNK_BITS) == 0) + 16


class ChunkCounts:
    """Lines and characters of chunks, remembered under their content."""

    def __init__(self):
        self.known: dict[bytes, tuple[int, int, bool]] = {}
        self.size = 0

    def __call__(self, chunk: bytes) -> tuple[int, int, bool]:
        """Line ends, characters, and whether the chunk holds a mark."""
        counts = self.known.get(chunk)
        if counts is None:
            if self.size > REMEMBERED_BYTES:
                self.known, self.size = {}, 0
            counts = chunk.count(b"\n"), _characters(chunk), _marked(chunk)
            self.known[chunk] = counts
            self.size += len(chunk)
        return counts


def _characters(data: bytes) -> int:
    """Code points that start in ``data``."""
    return int(np.count_nonzero(np.frombuffer(data, np.int8) >= -64))


def _marked(data: bytes) -> bool:
    return PREFIX in data or SUFFIX in data or MIDDLE in data


class ChunkedText:
    """A text as chunks, with the lines and characters up to each of their ends."""

    def __init__(self, text: bytes, ends: np.ndarray, counts: ChunkCounts):
        self.text = text
        self.bounds = [0, *ends.tolist(), len(text)]
        found = [counts(text[a:b]) for a, b in zip(self.bounds[:-1], self.bounds[1:], strict=True)]
        self.lines = np.cumsum([0] + [f[0] for f in found])
        self.characters = np.cumsum([0] + [f[1] for f in found])
        # A mark may also lie across the end of a chunk.
        self.marked = any(f[2] for f in found) or any(_marked(text[max(0, b - 2) : b + 2]) for b in self.bounds[1:-1])
        self.n_lines = int(self.lines[-1]) + (not text.endswith(b"\n") and text != b"")

    def line_end(self, line: int) -> tuple[int, int]:
        """Bytes and characters up to the end of line number ``line``, counted from 1; 0 is the start."""
        if line == 0:
            return 0, 0
        if line > self.lines[-1]:
            return len(self.text), int(self.characters[-1])
        k = int(np.searchsorted(self.lines, line)) - 1
        start, end = self.bounds[k], self.bounds[k + 1]
        breaks = np.flatnonzero(np.frombuffer(self.text, np.uint8, end - start, start) == 10)
        at = start + int(breaks[line - self.lines[k] - 1]) + 1
        return at, int(self.characters[k]) + _characters(self.text[start:at])


def rearrange(text: ChunkedText, draws: list[int], cuts: Cuts) -> tuple[str, int | None, int | None, bytes]:
    """Form, characters of prefix and middle, and the text rearranged by four random numbers."""
    if not text.text or text.marked or draws[2] % 100 >= cuts.rate:
        return "plain", None, None, text.text
    first, second = sorted(d % (text.n_lines + 1) for d in draws[:2])
    (a, before), (b, until) = text.line_end(first), text.line_end(second)
    prefix, middle, suffix = text.text[:a], text.text[a:b], text.text[b:]
    if draws[3] % 100 < cuts.suffix_first:
        return "spm", before, until - before, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return "psm", before, until - before, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def _rearranged_rows(cuts: Cuts):
    def run(batches):
        counts = ChunkCounts()
        for batch in batches:
            for part in slices(batch, "text"):
                texts = texts_of(part.column("text"))
                offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
                data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
                rows = []
                for a, b, draw in zip(offsets[:-1], offsets[1:], part.column("draw").to_pylist(), strict=True):
                    ends = chunk_ends(data[a:b])
                    text = ChunkedText(data[a:b].tobytes(), ends[ends < b - a], counts)
                    draws = [int(draw[k : k + 8], 16) for k in range(0, 32, 8)]
                    rows.append((text.n_lines, *rearrange(text, draws, cuts)))
                n, form, prefix, middle, output = zip(*rows, strict=True)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_lines": pa.array(n, pa.int64()), "form": pa.array(form, pa.string()),
                    "prefix_chars": pa.array(prefix, pa.int64()), "middle_chars": pa.array(middle, pa.int64()),
                    "output": pa.array(output, pa.binary()).cast(pa.string()),
                })

    return run


def fill_in_middle(docs: DataFrame, cuts: Cuts | None = None) -> DataFrame:
    """Rearrange every text of ``docs (doc_id, text)``; one row ``(doc_id, n_lines, form, prefix_chars, middle_chars, output)`` each.

    The form is ``psm`` (``<P>``prefix``<S>``suffix``<M>``middle), ``spm``
    (``<S>``suffix``<P>``prefix``<M>``middle) or ``plain``: texts that are null or empty,
    that hold one of the marks, or that chance leaves alone stay as they are,
    a null one empty.  Chance depends on the seed and the document's id alone,
    so repeated rows are cut alike, as are all rows without an id.  Other
    columns are ignored.
    """
    cuts = cuts or Cuts()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    draw = F.sha2(F.concat(F.lit(f"{cuts.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return docs.select("doc_id", "text", draw.alias("draw")).mapInArrow(
        _rearranged_rows(cuts),
        f"doc_id {id_type}, n_lines long, form string, prefix_chars long, middle_chars long, output string",
    )


def restore(rearranged: DataFrame) -> DataFrame:
    """Add ``restored``, the text that ``output`` was made from."""
    pieces = F.split("output", "<[PSM]>", -1)
    first, second, middle = (F.get(pieces, F.lit(k)) for k in (1, 2, 3))
    text = F.when(F.col("form") == "psm", F.concat(first, middle, second))
    return rearranged.withColumn("restored", text.when(F.col("form") == "spm", F.concat(second, middle, first)).otherwise(F.col("output")))
