import pytest
from pyspark.sql import functions as F

from termdex.operators.index import build_postings, flatten_index, merge_indexes, nest_postings
from termdex.operators.search import lookup, match, search, search_doc_lists, search_per_term

from conftest import rows

SMALL_CORPUS = [
    ("file1", "Love the person.\nLove, LOVE!\n"),
    ("file2", "A person is a person\nin love\n"),
    ("file3", "The person\n"),
    ("file4", "Nothing here\n"),
]


@pytest.fixture(scope="module")
def postings(spark):
    corpus = spark.createDataFrame(SMALL_CORPUS, "doc string, text string")
    return build_postings(corpus).cache()


def test_small_index(postings):
    assert postings.count() == 12
    assert postings.agg(F.sum("tf")).first()[0] == 16
    assert postings.select("term").distinct().count() == 8
    got = {(r.term, r.doc): r.tf for r in postings.collect()}
    assert got[("love", "file1")] == 3 and got[("person", "file2")] == 2


def test_combined_sum_or_and_case(postings):
    result = search(postings, "Person love").collect()
    assert [(r.query, r.doc, r.score) for r in result] == [
        ("person love", "file1", 4), ("person love", "file2", 3), ("person love", "file3", 1)]


def test_repeated_keywords_count_again(postings):
    result = search(postings, "person person person love").collect()
    assert [(r.doc, r.score) for r in result] == [("file2", 7), ("file1", 6), ("file3", 3)]


def test_keywords_are_not_cleaned(postings):
    result = search(postings, "person, love").collect()
    assert [(r.doc, r.score) for r in result] == [("file1", 3), ("file2", 1)]


def test_no_match_gives_no_rows_and_no_keywords_fails(postings):
    assert search(postings, "absent").count() == 0
    with pytest.raises(ValueError):
        search(postings, "  ")
    with pytest.raises(ValueError):
        search_per_term(postings, [])
    with pytest.raises(ValueError):
        search_doc_lists(postings, "")


def test_per_term_ties_by_doc_and_repeats(postings):
    got = [(r.doc, r.tf, r.rank) for r in search_per_term(postings, "PERSON").orderBy("rank").collect()]
    assert got == [("file2", 2, 1), ("file1", 1, 2), ("file3", 1, 3)]
    twice = rows(search_per_term(postings, "love love"), "doc", "tf", "rank")
    assert twice == [("file1", 3, 1), ("file1", 3, 1), ("file2", 1, 2), ("file2", 1, 2)]


def test_doc_lists_are_case_sensitive(postings):
    assert [r.docs for r in search_doc_lists(postings, "person").collect()] == [["file2", "file1", "file3"]]
    assert search_doc_lists(postings, "Person").count() == 0


def test_lookup_and_match(postings):
    assert rows(lookup(postings, ["love", "love"]), "doc", "tf") == [("file1", 3), ("file2", 1)]
    assert match(postings, ["love", "love"]).count() == 4


def test_nest_flatten_round_trip(postings):
    nested = nest_postings(postings)
    person = nested.where("term = 'person'").first().postings
    assert [(p.doc, p.tf) for p in person] == [("file2", 2), ("file1", 1), ("file3", 1)]
    assert rows(flatten_index(nested)) == rows(postings)


def test_documented_example(spark):
    postings = spark.createDataFrame(
        [("person", "file1", 100), ("person", "file2", 25), ("person", "file3", 40),
         ("love", "file1", 30), ("love", "file2", 60)], "term string, doc string, tf bigint")
    result = search(postings, "Person love").collect()
    assert [(r.doc, r.score) for r in result] == [("file1", 130), ("file2", 85), ("file3", 40)]


def test_merge_policies(spark):
    first = spark.createDataFrame([("love", "file1", 3)], "term string, doc string, tf bigint")
    second = spark.createDataFrame([("love", "file1", 5), ("love", "file2", 4)], "term string, doc string, tf bigint")
    assert rows(merge_indexes([first, second], "sum"), "doc", "tf") == [("file1", 8), ("file2", 4)]
    assert rows(merge_indexes([first, second], "last"), "doc", "tf") == [("file1", 5), ("file2", 4)]
    assert rows(merge_indexes([second, first], "last"), "doc", "tf") == [("file1", 3), ("file2", 4)]
    assert rows(merge_indexes([first, second], "all"), "doc", "tf") == [("file1", 3), ("file1", 5), ("file2", 4)]


def test_blocked_nesting_concatenates_to_whole_lists(postings):
    whole = {r.term: [(p.doc, p.tf) for p in r.postings] for r in nest_postings(postings).collect()}
    blocks = nest_postings(postings, block_size=2).collect()
    joined = {}
    for r in sorted(blocks, key=lambda r: (r.term, r.block)):
        assert len(r.postings) <= 2
        joined.setdefault(r.term, []).extend((p.doc, p.tf) for p in r.postings)
    assert joined == whole
