"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their sets of word
shingles reaches a threshold.  Comparing all pairs is out of the question, so
candidates come from a partition of the shingle universe:

* Documents are put in bands by set size, such that linked ones lie in the
  same band or in neighbouring ones.  Every pair of bands has a largest
  number ``h`` of shingles by which linked sets can differ.
* A hash deals all shingles to ``h + 1`` segments.  By the pigeonhole
  principle, linked sets have a segment in which they agree fully, and one
  such segment is followed by one in which they differ by one shingle at
  most.
* So the shingles a document has in each segment make an index key.  A
  segment that holds next to nothing would match half the corpus; there it is
  cheaper to pay for the neighbourhood of the following segment: a key for
  its full subset and for each subset with one shingle deleted.

Documents that share a key are compared by parity sketches first: a shingle
that only one of them has flips one bit, so more unequal bits than shingles
they may differ by rule a link out.  What remains forms small groups, inside
which all sets are compared exactly.  Exact copies count as one set throughout.
Keys and groups with many documents are cut into blocks that different tasks
compare block against block, and every comparison returns a spanning forest of
what it found, not all pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.llm.components import connected_components
from termdex.llm.store import stored
from termdex.llm.words import SEQUENCE, code_words, mix, slices, windows

# Segments with fewer shingles than this are indexed with their successor's neighbourhood.
SPARSE = 1
# Sets that one task compares with as many others at a time.
BLOCK = 1024
# Columns of the membership matrix built at a time.
COLUMNS = 4096


def shingle_sets(column: pa.Array, words: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and sorted distinct shingle hashes of each text of ``column``."""
    coded = code_words(column)
    hashes = coded.hashes()[coded.codes]
    sets = []
    for start, end in zip(coded.offsets[:-1], coded.offsets[1:], strict=True):
        if end > start:
            own = windows(hashes[start:end], min(words, end - start))
            own.sort()
            sets.append(own[np.diff(own, prepend=~own[:1]) != 0])
        else:
            sets.append(np.empty(0, np.uint64))
    offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))
    return offsets, np.concatenate(sets) if sets else np.empty(0, np.uint64)


def segment_sums(groups: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """64-bit digest of the values in each of ``n`` groups, whatever their order."""
    low = np.bincount(groups, values & np.uint64(0xFFFFFFFF), n).astype(np.uint64)
    high = np.bincount(groups, values >> np.uint64(32), n).astype(np.uint64)
    return low + (high << np.uint64(32))


def set_digests(offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """One signed 64-bit id for each set, equal for equal sets."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return mix(segment_sums(owner, mix(shingles), len(offsets) - 1)).view(np.int64)


def parity_sketches(offsets: np.ndarray, shingles: np.ndarray) -> list[bytes]:
    """For each set, the parity of its number of shingles in each of two to four slots per shingle."""
    sketches = []
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        slots = 64 << max(0, int(2 * (end - start) - 1).bit_length() - 6)
        own = (shingles[start:end] % np.uint64(slots)).astype(np.int64)
        sketches.append(np.packbits(np.bincount(own, minlength=slots) & 1).tobytes())
    return sketches


def most_different(sizes: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Number of shingles by which a set of ``size`` may differ from linked sets of ``sizes``."""
    return (100 - percent) * (sizes + size) // (100 + percent)


def band_starts(percent: int, largest: int) -> np.ndarray:
    """Smallest set size of each band; linked sizes are at most one band apart."""
    starts = [1]
    while starts[-1] <= largest * 100 // percent + 1:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def index_keys(offsets: np.ndarray, shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(owner, key)``: linked but unequal sets share at least one key."""
    sizes = np.diff(offsets)
    starts = band_starts(percent, int(sizes.max(initial=1)))
    own_band = np.searchsorted(starts, sizes, side="right") - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    found = []
    for step in (0, 1):
        band = own_band + step
        longest = starts[np.minimum(band + 1, len(starts) - 1)] - 1
        # Equal sets alone link where no difference is allowed; digests find those.
        segments = np.where(sizes > 0, (100 - percent) * 2 * longest // (100 + percent) + 1, 0)
        segments[segments == 1] = 0
        first = np.concatenate(([0], np.cumsum(segments)))
        used = segments[owner] > 0
        of, own = owner[used], shingles[used]
        salted = mix(own + band[of].astype(np.uint64) * SEQUENCE)
        place = first[of] + (salted % segments[of].astype(np.uint64)).astype(np.int64)
        total, held = segment_sums(place, salted, first[-1]), np.bincount(place, minlength=first[-1])
        set_of = np.repeat(np.arange(len(sizes)), segments)
        label = mix((np.arange(first[-1]) - first[set_of]).astype(np.uint64) + (band[set_of].astype(np.uint64) << np.uint64(32)))
        key = mix(total + label)
        dense = held >= SPARSE
        found.append((set_of[dense], key[dense]))
        # The successor of a set's last segment is its first.
        sparse = np.flatnonzero(~dense)
        after = np.where(sparse + 1 < first[set_of[sparse] + 1], sparse + 1, first[set_of[sparse]])
        found.append((set_of[sparse], mix(key[sparse] + total[after])))
        order = np.argsort(place, kind="stable") if len(sparse) else place[:0]
        begin = np.searchsorted(place[order], after)
        count = held[after]
        pick = np.repeat(begin - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        found.append((np.repeat(set_of[sparse], count),
                      mix(np.repeat(key[sparse] + total[after], count) - salted[order][pick])))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _member_rows(words: int, id_column: str, text_column: str):
    """Set id, set size and sketch of every document."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, text_column):
                offsets, shingles = shingle_sets(part.column(text_column), words)
                sizes = np.diff(offsets)
                yield pa.record_batch({
                    "id": part.column(id_column),
                    "digest": pa.array(set_digests(offsets, shingles), mask=sizes == 0),
                    "n_shingles": sizes, "sketch": pa.array(parity_sketches(offsets, shingles), pa.binary()),
                })

    return run


def _index_rows(percent: int, words: int, text_column: str):
    """Index entries ``(key, digest)``; copies that are met together are indexed once."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, text_column):
                offsets, shingles = shingle_sets(part.column(text_column), words)
                digests, one = np.unique(set_digests(offsets, shingles), return_index=True)
                sizes, order = np.diff(offsets), np.zeros(len(offsets) - 1, np.int64) - 1
                order[one] = np.arange(len(one))
                kept = np.repeat(order >= 0, sizes)
                ids = digests[order[order >= 0]]
                owner, keys = index_keys(np.concatenate(([0], np.cumsum(sizes[order >= 0]))), shingles[kept], percent)
                yield pa.record_batch({"key": keys.view(np.int64), "digest": ids[owner]})

    return run


def _shared_rows(batches):
    """Entries whose key several sets have, from entries sorted by key and digest."""
    held = np.empty((2, 0), np.int64)
    shared_before = False
    for batch in batches:
        rows = np.concatenate([held, [batch.column("key").to_numpy(), batch.column("digest").to_numpy()]], axis=1)
        new = np.ones(rows.shape[1], bool)
        new[1:] = (np.diff(rows) != 0).any(axis=0)
        rows = rows[:, new]
        # The last entry waits for the one that follows it.
        same = rows[0, 1:] == rows[0, :-1]
        shared = np.append(same, False) | np.concatenate(([shared_before], same))
        if rows.shape[1]:
            shared_before = bool(len(same) and same[-1]) or rows.shape[1] == 1 and shared_before
        ready = rows[:, :-1][:, shared[:-1]]
        yield pa.record_batch({"key": ready[0], "digest": ready[1]})
        held = rows[:, -1:]
    if shared_before:
        yield pa.record_batch({"key": held[0], "digest": held[1]})


def _set_rows(words: int, text_column: str):
    """The shingle set of each candidate; a repeated id's other texts are left out."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, text_column):
                offsets, shingles = shingle_sets(part.column(text_column), words)
                own = set_digests(offsets, shingles) == part.column("digest").to_numpy()
                sets = [shingles[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.record_batch({
                    "digest": part.column("digest"), "shingles": pa.array(sets, pa.binary()),
                }).filter(pa.array(own))

    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of ``sets``."""
    values, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    # What a single set holds is in no intersection.
    values, row, column = values[held > 1], row[held[column] > 1], (np.cumsum(held > 1) - 1)[column[held[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, len(values), COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        common += held @ held.T
    np.fill_diagonal(common, [len(s) for s in sets])
    return common


def spanning_forest(n: int, linked) -> list[tuple[int, int]]:
    """Edges that connect whatever ``linked(node, others)`` connects among ``n`` nodes."""
    edges, rest = [], np.arange(n)
    while len(rest):
        ahead, rest = [int(rest[0])], rest[1:]
        while ahead and len(rest):
            at = ahead.pop()
            found = linked(at, rest)
            edges += [(at, int(k)) for k in rest[found]]
            ahead += rest[found].tolist()
            rest = rest[~found]
    return edges


def exact_links(sets: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Spanning forest of the links between ``sets`` of shingle hashes."""
    sets = [np.frombuffer(s, np.uint64) for s in sets]
    sizes, common = np.array([len(s) for s in sets]), overlaps(sets)
    return spanning_forest(
        len(sets), lambda k, o: 100 * common[k, o] >= percent * (sizes[k] + sizes[o] - common[k, o])
    )


def possible_links(sketches: list[bytes], sizes: list[int], percent: int) -> list[tuple[int, int]]:
    """Spanning forest of the pairs that their sketches don't rule out."""
    shortest, folded = min(map(len, sketches)), []
    for sketch in sketches:
        # Slots are remainders, so adding up the halves gives the sketch with half the slots.
        bits = np.frombuffer(sketch, np.uint64).reshape(-1, shortest // 8)
        folded.append(np.bitwise_xor.reduce(bits, axis=0))
    bits, sizes = np.array(folded), np.array(sizes)
    return spanning_forest(
        len(sizes),
        lambda k, o: np.bitwise_count(bits[o] ^ bits[k]).sum(axis=1, dtype=np.int64) <= most_different(sizes[o], sizes[k], percent),
    )


def _compared_rows(compare, columns: tuple[str, ...]):
    """Edges ``(a, b)`` that ``compare`` finds in each comparison ``(part, low, high)`` of a sorted partition."""

    def edges(rows: list[tuple]) -> list[tuple[int, int]]:
        own = list({row[0]: row for row in rows}.values())
        return [(own[a][0], own[b][0]) for a, b in compare(*zip(*[row[1:] for row in own], strict=True))] if len(own) > 1 else []

    def batch_of(found: list[tuple[int, int]]) -> pa.RecordBatch:
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    def run(batches):
        at, rows, found = None, [], []
        for batch in batches:
            values = [batch.column(c).to_pylist() for c in ("part", "low", "high", "digest", *columns)]
            for part, low, high, *row in zip(*values, strict=True):
                if (part, low, high) != at:
                    found += edges(rows)
                    at, rows = (part, low, high), []
                rows.append(tuple(row))
            yield batch_of(found)
            found = []
        yield batch_of(edges(rows))

    return run


def in_blocks(members: DataFrame) -> DataFrame:
    """Deal the sets of each ``part`` to comparisons ``(part, low, high)`` of two blocks.

    A part of up to ``BLOCK`` sets is a single comparison.
    """
    blocks = members.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(blocks, "part").withColumn("own", F.expr("int(pmod(xxhash64(digest), blocks))"))
    return dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "digest"
    )


def compared(rows: DataFrame, compare, *columns: str) -> DataFrame:
    order = ("part", "low", "high")
    return rows.repartition(*order).sortWithinPartitions(*order).mapInArrow(_compared_rows(compare, columns), "a long, b long")


def similarity_components(
    docs: DataFrame, percent: int = 90, words: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents by links of at least ``percent`` per cent shingle similarity.

    Returns a row for each row of ``docs``: its id, ``n_shingles`` (size of its
    set) and ``component_id``, the smallest id that links lead to, itself
    included.  A shingle is a run of ``words`` words, told apart after mapping
    A-Z to a-z; a document with fewer has its whole word sequence as its one
    shingle.  A null,
    empty or blank text has none and links with nothing.  A row without an id
    counts as a copy at most: it takes its set's component but lends it no
    links of its own.  Repeated rows are returned as often as they came.
    Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    members = stored(
        docs.mapInArrow(_member_rows(words, "id", "text"), f"id {id_type}, digest long, n_shingles long, sketch binary"),
        "shingle-sets",
    )
    holders = (
        members.where("id is not null and digest is not null").groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    )
    index = docs.select("text").mapInArrow(_index_rows(percent, words, "text"), "key long, digest long")
    shared = stored(
        index.repartition("key").sortWithinPartitions("key", "digest").mapInArrow(_shared_rows, "key long, digest long"),
        "shared-keys",
    )
    # Near copies share many keys; keys with the same sets need one comparison.
    content = shared.groupBy("key").agg(F.expr("bit_xor(xxhash64(digest))").alias("part"))
    parts = stored(shared.join(content, "key").select("part", "digest").distinct(), "sets-to-compare")
    possible = compared(
        in_blocks(parts).join(holders.drop("id"), "digest"),
        partial(possible_links, percent=percent), "sketch", "n_shingles",
    )
    groups = stored(in_blocks(connected_components(possible).selectExpr("root AS part", "node AS digest")), "groups")
    sets = docs.join(holders.select("id", "digest").join(groups.select("digest").distinct(), "digest"), "id").mapInArrow(
        _set_rows(words, "text"), "digest long, shingles binary"
    )
    links = compared(groups.join(sets, "digest"), partial(exact_links, percent=percent), "shingles")

    roots = connected_components(links).withColumnsRenamed({"node": "digest"})
    placed = members.join(roots, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    named = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return placed.join(named, "root", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """The rows of ``docs`` without those that a document of a smaller ``doc_id`` stands for.

    Rows without an id stay, and so do all rows that share the id of the one
    that stays.
    """
    groups = similarity_components(docs, percent, words)
    spare = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(spare, "doc_id", "left_anti").select(docs.columns)
