"""Phrases, required and excluded keywords, and wildcards against plain versions on small random texts."""

import collections
import datetime as dt
import random
import re
from termdex.operators.index import build_postings
from termdex.operators.matching import search_boolean, search_wildcards, wildcard_terms
from termdex.operators.history import index_history, postings_as_of

from conftest import rows

LINES = "path string, line_offset bigint, doc string, line string"


def test_boolean_searches_equal_set_operations(spark):
    rng = random.Random(2)
    texts = {d: [rng.choice("abcdef") for _ in range(rng.randrange(9))] for d in range(40)}
    clauses = [(s, rng.choice("abcdefg"), rng.choice(["required", "excluded", "optional", "optional"])) for s in range(40) for _ in range(rng.randrange(1, 5))]
    postings = build_postings(spark.createDataFrame([(d, " ".join(t)) for d, t in texts.items()], "doc bigint, text string"))
    want = []
    for s in {c[0] for c in clauses}:
        role = lambda r: [t for i, t, x in clauses if i == s and x == r]
        for d, text in texts.items():
            score = sum(text.count(t) for t in role("required") + role("optional"))
            if score and all(t in text for t in role("required")) and not any(t in text for t in role("excluded")):
                want.append((s, d, score))
    assert rows(search_boolean(postings, spark.createDataFrame(clauses, "list_id bigint, term string, role string"))) == sorted(want)


def test_wildcards_equal_regular_expressions(spark):
    rng = random.Random(3)
    word = lambda letters, n: "".join(rng.choice(letters) for _ in range(rng.randrange(n)))
    terms = sorted({word("abc", 7) for _ in range(300)} - {""})
    patterns = sorted({word("abc?*", 6) for _ in range(200)} | {"*", "?", "", "abc", "a_b", "a%", "zz*"})
    got = wildcard_terms(spark.createDataFrame([(t,) for t in terms], "term string"), spark.createDataFrame([(p,) for p in patterns], "pattern string"))
    regex = {p: re.compile(re.escape(p).replace(r"\?", ".").replace(r"\*", ".*")) for p in patterns}
    assert rows(got) == sorted((p, t) for p in patterns for t in terms if regex[p].fullmatch(t))


def test_wildcard_scores(spark):
    postings = spark.createDataFrame([("which", 1, 2), ("what", 1, 1), ("rich", 2, 4)], "term string, doc bigint, tf bigint")
    patterns = spark.createDataFrame([("wh*",), ("*ich",), ("*ich",), ("rich",)], "pattern string")
    assert rows(search_wildcards(postings, patterns)) == [("*ich", 1, 1, 2), ("*ich", 2, 1, 4), ("rich", 2, 1, 4), ("wh*", 1, 2, 3)]


def test_history_equals_the_index_at_every_moment(spark):
    rng = random.Random(6)
    moment = lambda k: dt.datetime(2026, 3, 1) + dt.timedelta(hours=k)
    # Made-up changes, out of order and with ties.
    feed = [(i, rng.randrange(5), rng.randrange(1, 6), rng.choice(["upsert", "upsert", "upsert", "delete", "bad"]), moment(rng.randrange(12)),
             rng.choice([None, "", "a", "a b", "a a b", "b c", "a a"])) for i in range(80)]
    schema = "change_id bigint, doc_id bigint, version bigint, op string, changed_at timestamp, body string"
    history = index_history(spark.createDataFrame([*feed, *feed[:20]], schema))
    stored = history.collect()
    for k in range(-1, 13):
        want = []
        for doc in range(5):
            seen = [(r[2], r[4], r[0], r[3], r[5]) for r in feed if r[1] == doc and r[4] <= moment(k)
                    and (r[3] == "delete" or r[3] == "upsert" and r[5] is not None)]
            if seen and max(seen)[3] == "upsert":
                want += [(t, doc, n) for t, n in collections.Counter(max(seen)[4].split()).items()]
        assert sorted((r.term, r.doc, r.tf) for r in stored if r.valid_from <= moment(k) and (r.valid_to is None or r.valid_to > moment(k))) == sorted(want)
        if k % 5 == 0:
            assert rows(postings_as_of(history, moment(k))) == sorted(want)
    ends = {(r.term, r.doc, r.valid_to, r.tf) for r in stored}
    assert not any((r.term, r.doc, r.valid_from, r.tf) in ends for r in stored)
