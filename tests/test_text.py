import pytest
from pyspark.sql import functions as F

from termdex.functions.text import legacy_line_tokens, split_keywords, term_array
from termdex.operators.tokenize import normalize, tokenize

EDGES = [
    ("Hello, World!", ["hello", "world"], ["hello", "world"]),
    ("don't re-use", ["dont", "reuse"], ["dont", "reuse"]),
    ("a\tb", ["ab"], ["ab"]),
    ("a\xa0b", ["ab"], ["ab"]),
    ("abc123def 42", ["abcdef"], ["abcdef"]),
    ("Café über straße", ["caf", "ber", "strae"], ["caf", "ber", "strae"]),
    ("\N{KELVIN SIGN}elvin", ["kelvin"], ["kelvin"]),
    ("a  b  ", ["a", "b"], ["a", "b"]),
    (" a", ["a"], ["", "a"]),
    ("1. Intro", ["intro"], ["", "intro"]),
    ("", [], [""]),
    ("1234", [], [""]),
    ("日本語", [], [""]),
    ("   ", [], []),
    ("12 34", [], []),
]


@pytest.mark.parametrize("text,default,legacy", EDGES)
def test_tokenizer_edges(spark, text, default, legacy):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(term_array(F.col("t")).alias("a"), legacy_line_tokens(F.col("t")).alias("b")).first()
    assert got["a"] == default
    assert got["b"] == legacy


def test_line_ends_separate_words_and_null_gives_nothing(spark):
    df = spark.createDataFrame([(1, "one\ntwo\r\nthree\rfour"), (2, None)], "doc int, text string")
    assert sorted(r.term for r in tokenize(df).collect()) == ["four", "one", "three", "two"]


def test_legacy_tokens_cut_at_cr_without_trailing_empty_piece(spark):
    df = spark.createDataFrame([("a\r\rb\r",)], "t string")
    assert df.select(legacy_line_tokens(F.col("t"))).first()[0] == ["a", "", "b"]


def test_normalize_keeps_spaces_and_line_ends(spark):
    df = spark.createDataFrame([(1, "A  b,\tc\nD"), (2, None)], "doc_id int, text string")
    got = {r.doc_id: r.text for r in normalize(df).collect()}
    assert got == {1: "a  bc\nd", 2: None}


def test_split_keywords():
    assert split_keywords("Person  love ") == ["Person", "love"]
    assert split_keywords(["a b", "c"]) == ["a", "b", "c"]
    assert split_keywords("   ") == []
