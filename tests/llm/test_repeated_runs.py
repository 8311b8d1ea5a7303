"""Runs against trying every period, Lyndon words against their definition, and collapsed texts."""

import random
import re

import numpy as np
import pytest

from termdex.llm.repeated_runs import Repeats, collapse_runs, find_runs, lyndon_lengths


def _runs(words, repeats):
    """Every period tried at every place."""
    found, n = [], len(words)
    for q in range(1, n // repeats.times + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            run = words[start : end + q]
            smallest = next(p for p in range(1, q + 1) if run[p:] == run[:-p])
            if len(run) >= max(repeats.words, repeats.times * q) and smallest == q:
                found.append((start, len(run), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repetitive(rng):
    words = []
    while rng.random() < 0.85:
        root = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randrange(1, 6))]
        words += (root * rng.randrange(1, 9))[: rng.randrange(1, 40)]
    return words


def test_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(150):
        texts = [[rng.randrange(1, rng.choice([2, 3, 4])) for _ in range(rng.randrange(13))] for _ in range(3)]
        lengths = lyndon_lengths(np.array([0] + [s for t in texts for s in [*t, 0]])).tolist()
        at = 1
        for text in texts:
            for i in range(len(text)):
                lyndon = [j for j in range(i + 1, len(text) + 1) if all(text[i:j] < text[k:j] for k in range(i + 1, j))]
                assert lengths[at + i] == max(lyndon) - i
            at += len(text) + 1


@pytest.mark.parametrize("repeats", [Repeats(), Repeats(2, 2), Repeats(9, 3)])
def test_runs_equal_brute_force(repeats):
    rng = random.Random(2)
    for _ in range(250):
        texts = [_repetitive(rng) for _ in range(rng.randrange(4))]
        offsets = np.cumsum([0] + [len(t) for t in texts])
        got = find_runs(np.array(sum(texts, []), np.int32), offsets, repeats).tolist()
        assert got == [[o + s, n, q] for t, o in zip(texts, offsets.tolist(), strict=False) for s, n, q in _runs(t, repeats)]


def test_collapsed_documents(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "A a a A", "na " * 100_000, "x y z\n" * 4 + "end", "no " * 5, "no " * 6]
    texts += [rng.choice([" ", "\r\n\t "]).join(f"w{c}é" for c in _repetitive(rng)) for _ in range(200)]
    docs = [*enumerate(texts), (None, "go " * 9), (6, texts[6])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS words").repartition(3)
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(frame).collect()]
    want = []
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, len(words), 1)] if i == 5 else _runs(words, Repeats())
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        want.append((i, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_bad_settings_and_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert collapse_runs(empty).collect() == []
    with pytest.raises(ValueError):
        collapse_runs(empty, Repeats(times=1))
