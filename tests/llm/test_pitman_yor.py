"""The language model: counts against plain Python, probabilities that add up, held-out texts."""

import collections
import math
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from termdex.llm import pitman_yor
from termdex.llm.pitman_yor import Parent, Seating, cell_predictive, score_texts, seat_cell


def test_probabilities_add_up():
    counts = np.random.default_rng(1).poisson(0.7, (9, 9)) * 40
    counts[4] = 0
    seating = Seating()
    context, word = np.indices(counts.shape).reshape(2, -1)
    pairs, tables = np.stack([context, word, counts.ravel()]), np.minimum(counts, 1).ravel()
    opened, served, parents = [np.bincount(context, tables).astype(int)], [], []
    for sweep in range(seating.burn_in, seating.burn_in + seating.samples):
        below = np.bincount(word, tables).astype(int)
        served.append(np.stack([below, np.minimum(below, 1)]))
        # All nine words are known, so the share of unseen ones is left over.
        parents.append(Parent(9, int(below.sum()), int(served[-1][1].sum())))
        tables = seat_cell(0, sweep, pairs, opened[-1], parents[-1].chances(*served[-1], seating), seating)
        opened.append(np.bincount(context, tables).astype(int))
    guests = counts.sum(axis=1)
    predictive = cell_predictive(0, pairs, guests, np.array(opened), np.array(served), parents, seating).reshape(9, 9)
    unseen = np.mean([
        (seating.strength + seating.discount * o) * p.fresh(seating) / (seating.strength + p.customers) / (seating.strength + guests)
        for o, p in zip(opened[1:], parents, strict=True)
    ], axis=0)
    assert np.allclose(predictive.sum(axis=1) + unseen, 1)
    assert (predictive > 0).all()


def test_rare_words_predict_each_other(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "CELL_TOKENS", 500)
    # Made-up words: 1,500 pairs, each seen three times, so no word is frequent.
    docs = [(3 * i + k, f"left{i} right{i}") for i in range(1500) for k in range(3)]
    docs += [(-1, "left7 right7"), (-2, "left7 right8")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    score = {r.doc_id: r.score for r in score_texts(frame, F.expr("doc_id < 0")).where("held_out").collect()}
    assert score[-1] > score[-2] + 2


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "CELL_TOKENS", 2000)
    rng = random.Random(2)
    # Made-up sentences in which each word all but fixes the next.
    follow = {w: rng.sample(range(60), 3) for w in range(60)}
    docs = []
    for i in range(700):
        word, words = rng.randrange(60), []
        for _ in range(rng.randrange(0, 60)):
            words.append(f"W{word}" if rng.random() < 0.98 else f"new{rng.random()}")
            word = rng.choice(follow[word])
        docs.append((i, " ".join(words) if words else rng.choice([None, "", " \t"])))
    docs += [docs[0], (None, "w1 w2")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS words", "2 AS block")
    held = F.expr("crc32(coalesce(cast(doc_id AS string), '')) % 7 = 2")
    got = collections.defaultdict(list)
    for r in score_texts(frame.repartition(4), held).collect():
        got[r.doc_id].append(r)

    tokens = lambda t: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + ["\n"]
    out = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 7 == 2
    train = collections.Counter(w for i, t in docs if not out(i) for w in tokens(t))
    n, v = sum(train.values()), len(train)
    assert sum(map(len, got.values())) == len(docs)
    score = base = 0.0
    for i, text in docs:
        r, own = got[i][0], tokens(text)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (out(i), len(own), n)
        assert r.n_known == sum(train[w] > 0 for w in own)
        assert math.isclose(r.base_score, sum(math.log10((train[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        if r.held_out:
            score, base = score + r.score, base + r.base_score
    assert score > 0.85 * base


def test_empty_table_and_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(frame.limit(0), F.lit(False)).collect() == []
    (row,) = score_texts(frame, F.lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert math.isfinite(row.score)


def _plain_scores(texts, seating, sweeps, rng):
    """log10 probability of each text by a sampler that takes out and seats one customer at a time."""
    d, strength = seating.discount, seating.strength
    words = {w for t in texts for w in t}
    pairs = [(a, b) for t in texts for a, b in zip([t[-1], *t], t, strict=False)]
    tables, parent = collections.defaultdict(lambda: collections.defaultdict(list)), collections.defaultdict(list)

    def chance(room, word, below):
        mine = room.get(word, [])
        return (sum(mine) - d * len(mine) + (strength + d * sum(map(len, room.values()))) * below) / (strength + sum(map(sum, room.values())))

    def above(word):
        return chance(parent, word, 1 / (len(words) + 1))

    def sit(room, word, below):
        """Seat one customer; true if they opened a table."""
        mine, new = room[word], (strength + d * sum(map(len, room.values()))) * below
        weights = [n - d for n in mine] + [new]
        k = rng.choices(range(len(weights)), weights)[0]
        mine[k:k + 1] = [(mine[k] if k < len(mine) else 0) + 1]
        return weights[k] == new and k == len(weights) - 1

    def leave(room, word):
        """Take out one customer; true if their table closed."""
        mine = room[word]
        k = rng.choices(range(len(mine)), mine)[0]
        mine[k] -= 1
        if mine[k] == 0:
            del mine[k]
            return True
        return False

    total = collections.Counter()
    for sweep in range(sweeps):
        for a, b in pairs:
            if sweep and leave(tables[a], b):
                leave(parent, b)
            if sit(tables[a], b, above(b)):
                sit(parent, b, 1 / (len(words) + 1))
        if sweep >= sweeps // 2:
            for a, b in set(pairs):
                total[a, b] += chance(tables[a], b, above(b)) / (sweeps - sweeps // 2)
    return [sum(math.log10(total[p]) for p in zip([t[-1], *t], t, strict=False)) for t in texts]


def test_close_to_a_sampler_that_seats_one_by_one(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(40):
        word, text = 0, []
        for _ in range(rng.randrange(5, 30)):
            word = rng.choice([word + 1, word + 1, word + 2, rng.randrange(200)]) % 200
            text.append(f"w{word}")
        texts.append(text)
    seating = Seating(burn_in=10, samples=20)
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(frame, F.lit(False), seating).collect()}
    want = _plain_scores([[*t, "\n"] for t in texts], seating, 60, rng)
    for i, score in enumerate(want):
        assert math.isclose(got[i], score, rel_tol=0.05), (i, got[i], score)


def test_a_frequent_pair_takes_no_more_room(spark, monkeypatch):
    sizes, stored = [], pitman_yor.stored

    def watch(df, job):
        frame = stored(df, job)
        if job == "word-pairs":
            sizes.append(sum(len(pitman_yor._unpack(r.pairs, np.int32)) for r in frame.where("cell >= 0").collect()))
        return frame

    monkeypatch.setattr(pitman_yor, "stored", watch)
    for times in (5, 50_000):
        frame = spark.createDataFrame([(1, "of the " * times), (2, "one of the others")], "doc_id long, text string").coalesce(1)
        assert score_texts(frame, F.lit(False), Seating(burn_in=1, samples=1)).count() == 2
    assert sizes[0] == sizes[1]
