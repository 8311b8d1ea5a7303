"""Benchmark overlaps, piece counts and page texts on small made-up rows."""

import itertools
import os
import random

import numpy as np
import pyarrow as pa

from termdex.llm.benchmark_overlap import drop_overlapping, find_overlaps, tile
from termdex.llm.page_text import common_lines, extract_main_text
from termdex.llm.piece_counts import WORD_START, TrieCounter, count_tokens, read_pieces
from termdex.llm.words import slices


def brute_tiles(text, passage, least):
    """Greedy string tiling by comparing all pairs of places; returns the sizes of the tiles."""
    free_t, free_p, sizes = [True] * len(text), [True] * len(passage), []
    while True:
        best = []
        for p, t in itertools.product(range(len(passage)), range(len(text))):
            n = 0
            while (p + n < len(passage) and t + n < len(text) and passage[p + n] == text[t + n]
                   and free_p[p + n] and free_t[t + n]):
                n += 1
            best.append((n, p, t))
        n, p, t = max(best, key=lambda x: (x[0], -x[2], -x[1]), default=(0, 0, 0))
        if n < least:
            return sorted(sizes)
        sizes.append(n)
        for k in range(n):
            free_p[p + k] = free_t[t + k] = False


def test_tiles_equal_a_comparison_of_all_places():
    rng = random.Random(1)
    for _ in range(60):
        passage = rng.sample(range(10, 60), 24)
        text = []
        for _ in range(4):
            a = rng.randrange(20)
            text += passage[a : a + rng.randrange(2, 14)] + rng.choices(range(100, 200), k=3)
        got = tile(np.array(text, np.uint64), np.array(passage, np.uint64), 3)
        assert sum(t[2] for t in got) == sum(brute_tiles(text, passage, 3))
        assert all(passage[p : p + n] == text[t : t + n] for p, t, n in got)


def test_leaks(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    items = [[word() for _ in range(30)] for _ in range(8)]
    filler = lambda: [word() for _ in range(50)]
    first = items[0]
    docs = {
        1: filler() + first + filler(), 2: first[20:] + filler() + first[10:20] + ["x"] + first[:10],
        3: filler(), 4: first[:8] + filler(), 5: " ".join(items[1]).upper().split() + items[2], 6: first[::-1],
    }
    rows = [(i, " ".join(w)) for i, w in docs.items()] + [(7, None), (8, ""), (None, " ".join(first)), (1, " ".join(docs[1]))]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS document")
    tests = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None), (None, "a b")], "item_id long, text string")
    got = sorted(((r.doc_id, r.item_id, round(r.coverage, 2)) for r in find_overlaps(frame, tests).collect()), key=str)
    assert got == [(1, 0, 1.0), (1, 0, 1.0), (2, 0, 1.0), (5, 1, 1.0), (5, 2, 1.0), (None, 0, 1.0)]
    kept = drop_overlapping(frame, tests)
    assert kept.columns == frame.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 4, 6, 7, 8, None]
    assert find_overlaps(frame.limit(0), tests).collect() == find_overlaps(frame, tests.limit(0)).collect() == []


def test_piece_counts_equal_all_cuts(spark):
    rng = random.Random(8)
    pieces = {"".join(rng.choices("abc" + WORD_START, k=rng.randrange(1, 4))): -rng.random() * 5 for _ in range(25)}
    counter = TrieCounter(pieces)

    def best(word):
        cuts = []
        for marks in itertools.product([0, 1], repeat=len(word) - 1):
            ends = [k + 1 for k, m in enumerate(marks) if m] + [len(word)]
            parts = [word[a:b] for a, b in zip([0, *ends], ends)]
            if all(p in pieces or len(p) == 1 for p in parts):
                costs = [(pieces[p], 1) if p in pieces else (len(p.encode()) * counter.byte, len(p.encode())) for p in parts]
                cuts.append((sum(c[0] for c in costs), sum(c[1] for c in costs)))
        return max(cuts)[1]

    words = ["".join(rng.choices("abcé", k=rng.randrange(1, 9))) for _ in range(200)]
    assert counter.counts(words).tolist() == [best(WORD_START + w) for w in words]

    vocabulary = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    frame = spark.createDataFrame([(1, "the time of the"), (2, None), (3, " \n"), (None, "the"), (1, "the")], "doc_id long, text string")
    got = sorted((tuple(r) for r in count_tokens(frame.selectExpr("*", "1 AS id"), vocabulary).collect()), key=str)
    assert got == [(1, 1, 1), (1, 4, 4), (2, 0, 0), (3, 0, 0), (None, 1, 1)]
    assert count_tokens(frame.limit(0), vocabulary).collect() == []


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a">A %s</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy <div>x</div> now</div>
<article><h1>%s</h1><p><b>One &amp; two<br><p>Three&#33;  four
five<i>six</i></p><p>All rights reserved.</p><aside>See also</aside></article><div id="comments"><p>Nice!</p></div>
<footer>&copy; us</footer></body>"""
PLAIN = "<body><p>Welcome to us</p><div>%s</div><p>Call &lt;now&gt;</p>"


def test_pages(spark):
    rows = [(i, f"https://a.example.org/en/{i}?x=1", PAGE % (i, f"Title {i}")) for i in range(20)]
    rows += [(i, f"http://b.example.org/{i}", PLAIN % f"Story {i}") for i in range(30, 34)]
    rows += [(50, "http://c.example.org/", PLAIN % "alone"), (51, None, None), (52, "x", ""), (None, None, "text"), (0, rows[0][1], rows[0][2])]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS host", "2 AS text")
    got = {}
    for r in extract_main_text(frame).collect():
        got.setdefault(r.page_id, []).append(r.text)
    assert got[0] == ["Title 0 One & two Three! four fivesix All rights reserved."] * 2
    assert got[7] == ["Title 7 One & two Three! four fivesix All rights reserved."]
    assert got[31] == ["Story 31"]
    assert got[50] == ["Welcome to us alone Call <now>"]
    assert (got[51], got[52], got[None]) == ([""], [""], ["text"])
    assert extract_main_text(frame.limit(0)).collect() == []


def test_copies_and_frames_keep_their_text(spark):
    site = "<p>Welcome</p><p>{}</p><p>All rights reserved</p>"
    pages = [
        # Two copies of one page, then another of the same site.
        (1, "http://a.org/x", site.format("One story")), (2, "http://a.org/x2", site.format("One story")), (3, "http://a.org/y", site.format("Two")),
        (4, "http://b.org/1", site.format("alone")), (5, "http://b.org/2", site.format("alone")),
        (6, "http://c.org/1", '<div class="site has-sidebar"><div class="menu">Home</div><article>Text<div>more</div></article></div>'),
        (7, "http://d.org/1", '<form action="/"><input><nav>Home</nav><main>Text</main></form>'),
        (8, "http://e.org/1", '<article><p>Text</p><section id="related-work">Earlier work</section><div class="box related">See also</div></article>'),
        (9, "http://f.org/1", '<article>Text</article><div class="related"><article>Teaser</article></div>'),
    ]
    for tasks in (1, 3):
        frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(tasks)
        got = {r.page_id: r.text for r in extract_main_text(frame).collect()}
        assert got == {
            1: "One story", 2: "One story", 3: "Two", 4: "Welcome alone All rights reserved", 5: "Welcome alone All rights reserved",
            6: "Text more", 7: "Text", 8: "Text Earlier work", 9: "Text",
        }


def test_longest_common_lines():
    rng = random.Random(9)
    for _ in range(200):
        a, b = (["".join(rng.choices("abcd", k=1)) for _ in range(rng.randrange(12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, j in itertools.product(range(len(a)), range(len(b))):
            table[i + 1][j + 1] = table[i][j] + 1 if a[i] == b[j] else max(table[i][j + 1], table[i + 1][j])
        assert len(common_lines(a, b)) == table[-1][-1]


def test_memory_is_given_back_after_each_slice(monkeypatch):
    released = []

    class Pool:
        def release_unused(self):
            released.append(True)

    batch = pa.record_batch({"text": ["abcd", None, "efgh", "ijkl"]})
    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    parts = [part.num_rows for part in slices(batch, "text", size=5)]
    assert sum(parts) == 4
    assert len(released) == len(parts) > 1
