"""The similarity join against a comparison of all pairs."""

import random
import re

from termdex.llm.shingle_join import similarity_components


def brute_components(docs, percent=90):
    def shingles(text):
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = [shingles(t) for _, t in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(d[0] for d, h in zip(docs, group) if h == g) for g in group}
    return sorted((d[0], len(s), least[g]) for d, s, g in zip(docs, sets, group))


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(300)]
    docs, base = [], [rng.choices(vocabulary, k=n) for n in (3, 9, 11, 14, 20, 33, 60, 150, 400, 1200)]
    for words in base:
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                copy += rng.choices(vocabulary, k=rng.randrange(1, 4))
            docs.append(" ".join(copy))
    # Sets so small or alike that segments stay empty, and texts with nothing in them.
    docs += [None, "", " \n\t ", "a", "A", "a b", "a\x0bb", "a b c", "A b c", "x " * 50, "X " * 51, "a b " * 40]
    docs = list(enumerate(docs, 100))
    rng.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = sorted(tuple(r) for r in similarity_components(frame).collect())
    assert got == brute_components(docs)


def test_a_group_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr("termdex.llm.shingle_join.BLOCK", 7)
    words = [f"w{i}" for i in range(90)]
    docs = [(i, " ".join(words[:i] + ["new"] + words[i + 1 :])) for i in range(60)]
    docs += [(i + 60, " ".join(words[i:])) for i in range(40)]
    got = sorted(tuple(r) for r in similarity_components(spark.createDataFrame(docs, "doc_id long, text string")).collect())
    assert got == brute_components(docs)


def test_empty_table_nulls_and_other_columns(spark):
    schema = "doc_id long, text string, digest string, root int, component_id int"
    assert similarity_components(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d", "x", 1, 2), (4, "a b c d", None, None, None), (4, "a b c d", "x", 1, 2), (3, None, "x", 1, 2)]
    got = [tuple(r) for r in similarity_components(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got, key=str) == [(3, 0, 3), (4, 2, 4), (4, 2, 4), (None, 2, 4)]
