"""Rearranged texts against a plain version that counts lines one by one, and restored ones."""

import hashlib
import random
import re

from termdex.llm import fill_in_middle as fim


def _plain(doc_id, text, cuts):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{cuts.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= cuts.rate:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < cuts.suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(fim, "CHUNK_BITS", 4)
    monkeypatch.setattr(fim, "REMEMBERED_BYTES", 20_000)
    rng = random.Random(3)
    shared = ["".join(rng.choice("abé🙂 \n\n<P>") for _ in range(300)) for _ in range(5)]
    texts = [None, "", "\n", "\n\n", "a", "no end\nof line", "<P", "x<M>y", "<S>", "\r\n \x0b", "🙂" * 50_000, "line\n" * 30_000]
    texts += ["".join(rng.choice(shared)[rng.randrange(300) :] for _ in range(rng.randrange(8))).replace("<P>", rng.choice(["", "<P>"])) for _ in range(300)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, "a\nb\nc"), (7, texts[7]), (11, texts[11])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS draw", "2 AS output").repartition(3)
    for cuts in (fim.Cuts(), fim.Cuts(seed=7, rate=60, suffix_first=0)):
        rows = fim.restore(fim.fill_in_middle(frame, cuts)).collect()
        got = [(r.doc_id, r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in rows]
        want = [(i, *_plain(i, t, cuts), t or "") for i, t in docs]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_shared_passages_fall_into_the_same_chunks():
    import numpy as np

    rng = np.random.default_rng(4)
    passage = rng.integers(0, 256, 50_000).astype(np.uint8)
    other = np.concatenate((rng.integers(0, 256, 777).astype(np.uint8), passage))
    ends = fim.chunk_ends(passage)
    assert 25 < len(ends) < 100
    assert set(ends + 777) <= set(fim.chunk_ends(other))


def test_empty_table(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
