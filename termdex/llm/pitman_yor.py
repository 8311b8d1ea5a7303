"""Likelihood of texts under a hierarchical Pitman-Yor language model.

Every word serves as a context: a restaurant whose customers are the words that
follow it, seated at tables that each serve one word.  A new table gets its
word from the parent restaurant, which all contexts share, so what a rare
context has not seen is filled in from the whole corpus.  Gibbs sampling seats
the customers again and again, and the predictive probabilities of the samples
are averaged.

Contexts and words are dealt into segments by their hashes, and each pair of
segments is a cell with the word pairs between them.  So a frequent context is
spread over many cells, as is a frequent word.  In a sweep every cell seats its
own customers; then the tables are summed for each context and for each word,
and the sums go back to the cells.  A cell gets each pair once from a block of
texts, however often it occurs there, and returns one score for it.  The number
of cells grows with the corpus, not their size.

As all words of a context are seated at once, each sees the tables of the sweep
before, its own too.  That opens some tables too many where the language has only
a few words; from a few hundred on, scores are close to those of seating one by one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termdex.llm.store import discard, kept, release_shuffles, stored
from termdex.llm.words import code_words, slices

# Tokens in one cell, on average.
CELL_TOKENS = 2_000_000
# Text in one block of documents, in bytes.
BLOCK_BYTES = 8_000_000
# Hash that stands for the end of a text; it sorts last.
END = np.uint64(2**64 - 1)
# What a row for a cell holds.
CONTEXTS, WORDS, TOKENS = 0, 1, 2


@dataclass
class Seating:
    """How the sampler seats customers."""

    discount: float = 0.75
    strength: float = 1.0
    burn_in: int = 5
    samples: int = 10
    seed: int = 0


def reseat(customers: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Number of tables after the customers of every dish have sat down anew, one after another.

    ``fresh`` is the weight of a new table.  Once a dish has many customers,
    those who come next hardly change the odds, so they are seated in runs of
    a few per cent at a time.
    """
    tables, active = np.minimum(customers, 1), np.flatnonzero(customers > 1)
    seated = 1
    while len(active):
        run = max(1, seated // 16)
        odds = fresh[active] / (fresh[active] + seated - discount * tables[active])
        if run == 1:
            tables[active] += rng.random(len(active)) < odds
        else:
            tables[active] += rng.binomial(np.minimum(run, customers[active] - seated), odds)
        seated += run
        active = active[customers[active] > seated]
    return tables


@dataclass
class Parent:
    """Totals of the restaurant that all contexts share; unseen words count as one more word."""

    words: int
    customers: int = 0
    tables: int = 0

    def fresh(self, seating: Seating) -> float:
        """Weight of a new table for one word."""
        return (seating.strength + seating.discount * self.tables) / (self.words + 1)

    def chances(self, customers: np.ndarray, tables: np.ndarray, seating: Seating) -> np.ndarray:
        return (customers - seating.discount * tables + self.fresh(seating)) / (seating.strength + self.customers)


def seat_cell(cell: int, sweep: int, pairs: np.ndarray, opened: np.ndarray, chances: np.ndarray, seating: Seating) -> np.ndarray:
    """Tables of each of a cell's ``pairs`` (context, word, customers) in a sweep.

    The same on every call, also if pairs without customers are among them.
    """
    context, word, customers = pairs
    fresh = (seating.strength + seating.discount * opened[context]) * chances[word]
    return reseat(customers, fresh, seating.discount, np.random.default_rng((seating.seed, sweep, cell)))


def cell_predictive(
    cell: int, pairs: np.ndarray, guests: np.ndarray, opened: np.ndarray, served: np.ndarray, parents: list[Parent], seating: Seating
) -> np.ndarray:
    """Averaged probability of each pair of a cell, also of those without customers.

    ``opened`` has the tables of each context after every sweep from the last
    one of the burn-in, ``served`` the parent's customers and tables of each
    word before each sampled sweep.
    """
    context, word, customers = pairs
    total = np.zeros(len(context))
    for k, parent in enumerate(parents):
        chances = parent.chances(*served[k], seating)
        tables = seat_cell(cell, seating.burn_in + k, pairs, opened[k], chances, seating)
        total += (seating.strength + seating.discount * opened[k + 1][context]) * chances[word] + customers - seating.discount * tables
    return total / (seating.strength + guests[context]) / len(parents)


def _pack(values: np.ndarray, kind: type = np.int64) -> bytes:
    """The values compressed: first the lowest byte of each, then the next, as high bytes are mostly alike."""
    width = np.dtype(kind).itemsize
    raw = np.ascontiguousarray(values, kind).view(np.uint8).reshape(-1, width).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True) if size else b"", np.uint8)
    return np.ascontiguousarray(raw.reshape(width, -1).T).reshape(-1).view(kind)


def _pack_changes(rows: np.ndarray) -> bytes:
    """What changes from row to row, which is little: the gaps between changed places, and the changes."""
    changes = np.diff(rows, axis=0, prepend=0).ravel()
    places = np.flatnonzero(changes)
    return _pack(np.stack([np.diff(places, prepend=0), changes[places]]))


def _unpack_changes(data: bytes, rows: int, width: int) -> np.ndarray:
    gaps, changes = _unpack(data).reshape(2, -1)
    flat = np.zeros(rows * width, np.int64)
    flat[np.cumsum(gaps)] = changes
    return np.cumsum(flat.reshape(rows, width), axis=0)


def _block_rows(batches):
    """Blocks of documents: word codes in the order of the hashes, and how often each word occurs in training texts."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, "text", BLOCK_BYTES):
            coded = code_words(part.column("text"))
            hashes = coded.hashes()
            order = np.argsort(hashes)
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            codes = np.insert(place[coded.codes], coded.offsets[1:], len(order))
            sizes = coded.counts() + 1
            trained = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False), sizes)
            words = np.append(hashes[order], END).view(np.int64)
            one = pa.array([0, part.num_rows], pa.int32())
            yield pa.record_batch({
                "block": [block], "doc_id": pa.ListArray.from_arrays(one, part.column("doc_id")),
                "held_out": pa.ListArray.from_arrays(one, part.column("held_out")),
                "sizes": pa.array([sizes], pa.list_(pa.int64())), "codes": pa.array([_pack(codes, np.int32)], pa.binary()),
                "words": pa.array([words], pa.list_(pa.int64())),
                "seen": pa.array([np.bincount(codes[trained], minlength=len(words))], pa.list_(pa.int64())),
            })
            block += 1


def _blocks(batch: pa.RecordBatch):
    """Each row's columns: lists of numbers as arrays, without a Python object for each value."""
    for k in range(batch.num_rows):
        row = {name: batch.column(name)[k] for name in batch.schema.names}
        yield {
            name: v.values if isinstance(v, pa.ListScalar) and not pa.types.is_struct(v.type.value_type) else v.as_py()
            for name, v in row.items()
        }


def _word_lists(side: int):
    """The words of each block by segment: equal ranges of the hashes."""

    def run(batches):
        for batch in batches:
            for row in _blocks(batch):
                segment = (row["words"].to_numpy().view(np.uint64) >> np.uint64(32)) * np.uint64(side) >> np.uint64(32)
                cuts = pa.array(np.searchsorted(segment, np.arange(side + 1, dtype=np.uint64)), pa.int32())
                yield pa.record_batch({
                    "segment": np.arange(side), "block": np.full(side, row["block"]),
                    "words": pa.ListArray.from_arrays(cuts, row["words"]), "seen": pa.ListArray.from_arrays(cuts, row["seen"]),
                })

    return run


def _number_words(table: pa.Table) -> pa.Table:
    """Place of each block's words among all of the segment, with their counts; block -1 has the counts of all."""
    sizes = table["words"].combine_chunks().value_lengths().to_numpy()
    words = table["words"].combine_chunks().flatten().to_numpy().view(np.uint64)
    distinct, place = np.unique(words, return_inverse=True)
    counts = np.bincount(place, table["seen"].combine_chunks().flatten().to_numpy(), len(distinct)).astype(np.int64)
    parts = np.split(place, np.cumsum(sizes)[:-1])
    n = len(parts) + 1
    return pa.table({
        "segment": pa.array([table["segment"][0].as_py()] * n, pa.int64()),
        "block": pa.array([*table["block"].to_pylist(), -1], pa.int64()),
        "places": pa.array([*[_pack(p, np.int32) for p in parts], None], pa.binary()),
        "counts": pa.array([*[_pack(counts[p]) for p in parts], _pack(counts)], pa.binary()),
        "tokens": pa.array([0] * (n - 1) + [counts.sum()], pa.int64()),
        "known": pa.array([0] * (n - 1) + [(counts > 0).sum()], pa.int64()),
        "words": pa.array([0] * (n - 1) + [len(counts)], pa.int64()),
    })


def _cell_rows(side: int, total: int, distinct: int):
    """The word pairs of each block by cell, and which texts they occur in; cell -1 has what is known of each text.

    That is its id and size, its known words, and its score under single words.
    """

    def run(batches):
        for batch in batches:
            for row in _blocks(batch):
                places = [_unpack(x["places"], np.int32) for x in row["numbers"]]
                segment = np.repeat(np.arange(side), [len(p) for p in places])
                place = np.concatenate(places)
                counts = np.concatenate([_unpack(x["counts"]) for x in row["numbers"]])
                codes, sizes = _unpack(row["codes"], np.int32), row["sizes"].to_numpy()
                text = np.repeat(np.arange(len(sizes)), sizes)
                base = np.log10((counts + 1) / (total + distinct + 1))
                one = pa.array([0, len(sizes)], pa.int32())
                yield pa.record_batch({
                    **_cell_row(-1, row["block"]),
                    "doc_id": pa.ListArray.from_arrays(one, row["doc_id"]), "held_out": pa.ListArray.from_arrays(one, row["held_out"]),
                    "sizes": pa.array([sizes], pa.list_(pa.int64())),
                    "known": pa.array([np.bincount(text, counts[codes] > 0, len(sizes)).astype(np.int64)], pa.list_(pa.int64())),
                    "base": pa.array([np.bincount(text, base[codes], len(sizes))], pa.list_(pa.float64())),
                })
                # A text starts after an end.
                before = np.concatenate(([len(place) - 1], codes[:-1])).astype(np.int64)
                trained = ~row["held_out"].to_numpy(zero_copy_only=False)
                order = np.argsort(before * len(place) + codes, kind="stable")
                cell = segment[before[order]] * side + segment[codes[order]]
                by_cell = np.argsort(cell, kind="stable")
                order, cell = order[by_cell], cell[by_cell]
                before, after, text = before[order], codes[order], text[order]
                cuts = np.flatnonzero(np.diff(cell, prepend=-1, append=-1))
                for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                    b, a, t = before[start:end], after[start:end], text[start:end]
                    first = np.flatnonzero((np.diff(b, prepend=-1) != 0) | (np.diff(a, prepend=-1) != 0))
                    times = np.diff(first, append=len(b))
                    learned = np.add.reduceat(trained[t].astype(np.int64), first)
                    pairs = np.stack([np.diff(place[b[first]], prepend=0), place[a[first]], learned])
                    nothing = {name: pa.nulls(1, pa.list_(kind)) for name, kind in (
                        ("doc_id", row["doc_id"].type), ("held_out", pa.bool_()), ("sizes", pa.int64()), ("known", pa.int64()), ("base", pa.float64()),
                    )}
                    yield pa.record_batch(
                        _cell_row(int(cell[start]), row["block"], _pack(pairs, np.int32), _pack(times, np.int32), _pack(t, np.int32)) | nothing
                    )

    return run


def _cell_row(cell: int, block: int, *packed: bytes) -> dict:
    pairs, times, texts = packed or (None, None, None)
    return {
        "cell": pa.array([cell], pa.int64()), "block": pa.array([block], pa.int64()), "pairs": pa.array([pairs], pa.binary()),
        "times": pa.array([times], pa.binary()), "texts": pa.array([texts], pa.binary()),
    }


def _merge_pairs(packed: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct pairs of a cell in order (context, word, customers), and for each block its pairs' places among them."""
    blocks = [_unpack(p, np.int32).reshape(3, -1) for p in packed]
    keys = np.concatenate([np.cumsum(b[0], dtype=np.int64) << 32 | b[1] for b in blocks])
    distinct, place = np.unique(keys, return_inverse=True)
    customers = np.bincount(place, np.concatenate([b[2] for b in blocks]), len(distinct)).astype(np.int64)
    places = np.split(place, np.cumsum([b.shape[1] for b in blocks])[:-1])
    return np.stack([distinct >> 32, distinct & 0xFFFFFFFF, customers]), places


def _count_pairs(table: pa.Table) -> pa.Table:
    pairs = _merge_pairs(table["pairs"].to_pylist())[0]
    return pa.table({"cell": [table["cell"][0].as_py()], "pairs": pa.array([_pack(pairs[:, pairs[2] > 0])], pa.binary())})


def _seat_rows(side: int, sweep: int, parent: Parent, seating: Seating):
    """Seat the customers of each cell, and count the tables of its contexts and words."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                pairs = _unpack(row["pairs"]).reshape(3, -1)
                if sweep < 0:
                    tables = np.ones(pairs.shape[1], np.int64)
                else:
                    chances = parent.chances(*_unpack(row["words"]).reshape(2, -1), seating)
                    tables = seat_cell(row["cell"], sweep, pairs, _unpack(row["contexts"]), chances, seating)
                yield pa.record_batch({
                    "axis": pa.array([CONTEXTS, WORDS], pa.int32()), "segment": list(divmod(row["cell"], side)),
                    "data": pa.array([_pack(np.bincount(pairs[k], tables)) for k in (0, 1)], pa.binary()),
                })

    return run


def _sum_tables(lengths: dict[int, int], sweep: int, parent: Parent, seating: Seating):
    """Tables of all contexts of a segment; or the parent's customers for all words of one, seated anew."""

    def run(table: pa.Table) -> pa.Table:
        axis, segment = table["axis"][0].as_py(), table["segment"][0].as_py()
        total = np.zeros(lengths[segment], np.int64)
        for data in table["data"].to_pylist():
            part = _unpack(data).astype(np.int64)
            total[: len(part)] += part
        customers = tables = 0
        if axis == WORDS:
            rng = np.random.default_rng((seating.seed, sweep + 1, segment, 1))
            above = reseat(total, np.full(len(total), parent.fresh(seating)), seating.discount, rng)
            customers, tables = int(total.sum()), int(above.sum())
            total = np.stack([total, above])
        return pa.table({
            "axis": pa.array([axis], pa.int32()), "segment": [segment], "data": pa.array([_pack(total)], pa.binary()),
            "customers": [customers], "tables": [tables],
        })

    return run


def _to_cells(segments: DataFrame, side: int) -> DataFrame:
    """A copy of each segment's row for every cell of its contexts or words."""
    others = F.sequence(F.lit(0), F.lit(side - 1))
    cells = F.when(F.col("axis") == CONTEXTS, F.transform(others, lambda k: F.col("segment") * side + k)).otherwise(
        F.transform(others, lambda k: k * side + F.col("segment"))
    )
    return segments.withColumn("cell", F.explode(cells))


def _stack_sweeps(table: pa.Table) -> pa.Table:
    """What the sweeps left for a segment, as changes from sweep to sweep."""
    rows = sorted(table.to_pylist(), key=lambda r: r["sweep"])
    data = np.stack([_unpack(r["data"]) for r in rows])
    return pa.table({
        "axis": pa.array([rows[0]["axis"]], pa.int32()), "segment": [rows[0]["segment"]],
        "data": pa.array([_pack_changes(data)], pa.binary()),
    })


def _score_cell(parents: list[Parent], seating: Seating):
    """The score of each pair that a block has in a cell."""

    def run(table: pa.Table) -> pa.Table:
        rows = {kind: [] for kind in (CONTEXTS, WORDS, TOKENS)}
        for row in table.to_pylist():
            rows[row["axis"]].append(row)
        tokens, n = sorted(rows[TOKENS], key=lambda r: r["block"]), len(parents)
        if not tokens:
            return pa.table({"cell": pa.array([], pa.int64()), "block": pa.array([], pa.int64()), "scores": pa.array([], pa.binary())})
        pairs, places = _merge_pairs([r["data"] for r in tokens])
        (context,), (word,) = rows[CONTEXTS], rows[WORDS]
        guests = _unpack(context["texts"])
        opened, served = np.zeros((n + 1, len(guests)), np.int64), np.zeros((n, 2, len(_unpack(word["texts"]))), np.int64)
        if context["data"]:
            opened = _unpack_changes(context["data"], n + 1, len(guests))
        if word["data"]:
            served = _unpack_changes(word["data"], n, served[0].size).reshape(served.shape)
        scores = np.log10(cell_predictive(tokens[0]["cell"], pairs, guests, opened, served, parents, seating))
        return pa.table({
            "cell": pa.array([r["cell"] for r in tokens], pa.int64()), "block": pa.array([r["block"] for r in tokens], pa.int64()),
            "scores": pa.array([_pack(scores[p], np.float32) for p in places], pa.binary()),
        })

    return run


def _sum_scores(batches):
    """What the pairs of a cell add to the scores of a block's texts."""
    for batch in batches:
        for row in _blocks(batch):
            scores = np.repeat(_unpack(row["scores"], np.float32), _unpack(row["times"], np.int32))
            sums = np.bincount(_unpack(row["texts"], np.int32), scores)
            yield pa.record_batch({"block": [row["block"]], "scores": pa.array([_pack(sums, np.float64)], pa.binary())})


def _result_rows(total: int):
    def run(batches):
        for batch in batches:
            for row in _blocks(batch):
                score = np.zeros(len(row["sizes"]))
                for data in row["scores"].to_pylist():
                    part = _unpack(data, np.float64)
                    score[: len(part)] += part
                yield pa.record_batch({
                    "doc_id": row["doc_id"], "held_out": row["held_out"], "n_tokens": row["sizes"],
                    "n_known": row["known"], "train_tokens": np.full(len(score), total, np.int64),
                    "base_score": row["base"], "score": score,
                })

    return run


def score_texts(docs: DataFrame, held_out: Column, seating: Seating | None = None) -> DataFrame:
    """log10 probability of every text in ``docs (doc_id, text)``.

    The model learns from the rows where ``held_out`` isn't true.  A text's
    tokens are its words, A-Z taken as a-z, and an end; a null or empty text is
    just an end.  Returns ``(doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score)``: tokens of the text, those that occur in
    training texts, tokens of all training texts, and the scores under single
    words with add-one smoothing and under the model.  Repeated rows each count
    and are each returned; other columns are ignored.
    """
    seating = seating or Seating()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    spark = docs.sparkSession
    blocks_path, blocks = kept(
        docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")).mapInArrow(
            _block_rows,
            f"block long, doc_id array<{id_type}>, held_out array<boolean>, sizes array<long>, codes binary,"
            " words array<long>, seen array<long>",
        ),
        "word-blocks",
    )
    tokens = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    side = max(1, math.ceil(math.sqrt(tokens / CELL_TOKENS)))
    numbers = stored(
        blocks.select("block", "words", "seen")
        .mapInArrow(_word_lists(side), "segment long, block long, words array<long>, seen array<long>")
        .groupBy("segment")
        .applyInArrow(_number_words, "segment long, block long, places binary, counts binary, tokens long, known long, words long"),
        "word-numbers",
    )
    everywhere = numbers.where("block = -1")
    total, distinct = everywhere.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "known")]).first()
    by_block = numbers.where("block >= 0").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("segment", "places", "counts"))).alias("numbers")
    )
    cells = stored(
        blocks.select("block", "doc_id", "held_out", "sizes", "codes").join(by_block, "block")
        .mapInArrow(
            _cell_rows(side, total, distinct),
            "cell long, block long, pairs binary, times binary, texts binary,"
            f" doc_id array<{id_type}>, held_out array<boolean>, sizes array<long>, known array<long>, base array<double>",
        ),
        "word-pairs",
    )
    del blocks, by_block
    discard(spark, blocks_path)
    in_cells = cells.where("cell >= 0")
    states, parents = _sample(in_cells, everywhere, side, distinct, seating)
    stacked = states.groupBy("axis", "segment").applyInArrow(_stack_sweeps, "axis int, segment long, data binary")
    # A segment that training texts don't reach has no tables.
    guests = everywhere.select("segment", F.explode(F.array(F.lit(CONTEXTS), F.lit(WORDS))).alias("axis"), F.col("counts").alias("texts"))
    vectors = _to_cells(guests.join(stacked, ["axis", "segment"], "left"), side)
    scores = (
        in_cells.select("cell", F.lit(TOKENS).alias("axis"), "block", F.col("pairs").alias("data"), F.lit(None).cast("binary").alias("texts"))
        .unionByName(vectors.select("cell", "axis", F.lit(-1).cast("long").alias("block"), "data", "texts"))
        .groupBy("cell").applyInArrow(_score_cell(parents, seating), "cell long, block long, scores binary")
    )
    sums = in_cells.select("cell", "block", "times", "texts").join(scores, ["cell", "block"]).mapInArrow(_sum_scores, "block long, scores binary")
    return (
        cells.where("cell = -1").select("block", "doc_id", "held_out", "sizes", "known", "base")
        .join(sums.groupBy("block").agg(F.collect_list("scores").alias("scores")), "block")
        .mapInArrow(
            _result_rows(total),
            f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


def _sample(cells: DataFrame, everywhere: DataFrame, side: int, distinct: int, seating: Seating) -> tuple[DataFrame, list[Parent]]:
    """Run the sweeps; returns what each sampled one needs, by segment, and the parent's totals before each."""
    spark = cells.sparkSession
    lengths = {r.segment: r.words for r in everywhere.select("segment", "words").collect()}
    # Dealt out once: each sweep sends only sums to the cells.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        cells.select("cell", "pairs").groupBy("cell").applyInArrow(_count_pairs, "cell long, pairs binary")
        .repartition(parts, "cell").persist(StorageLevel.MEMORY_AND_DISK)
    )
    parent, state, sampled, parents = Parent(distinct, tables=distinct), None, [], []
    last = seating.burn_in + seating.samples - 1
    for sweep in range(-1, last + 1):
        if sweep >= seating.burn_in:
            parents.append(parent)
        if state is None:
            seated = pairs
        else:
            sums = _to_cells(state, side).groupBy("cell").agg(
                *[F.max(F.when(F.col("axis") == axis, F.col("data"))).alias(name) for axis, name in ((CONTEXTS, "contexts"), (WORDS, "words"))]
            )
            seated = pairs.join(sums, "cell")
        state = stored(
            seated.mapInArrow(_seat_rows(side, sweep, parent, seating), "axis int, segment long, data binary")
            .groupBy("axis", "segment")
            .applyInArrow(_sum_tables(lengths, sweep, parent, seating), "axis int, segment long, data binary, customers long, tables long"),
            "word-tables",
        )
        parent = Parent(distinct, *state.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("customers", "tables")]).first())
        if sweep >= seating.burn_in - 1:
            # The words' sums after the last sweep would serve a further one.
            sampled.append((state if sweep < last else state.where(F.col("axis") == CONTEXTS)).withColumn("sweep", F.lit(sweep)))
    pairs.unpersist()
    del pairs, seated
    release_shuffles(spark)
    states = sampled[0]
    for more in sampled[1:]:
        states = states.unionByName(more)
    return states.select("axis", "segment", "sweep", "data"), parents
