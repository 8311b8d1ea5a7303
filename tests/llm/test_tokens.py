"""Stored token ids and byte-pair coding against the tokenizer libraries themselves."""

import os
import random
import zlib

import numpy as np
import pytest

from termdex.llm.byte_pairs import encode_and_decode, read_ranks
from termdex.llm.token_store import read_tokens, token_checksums, write_tokens

LIBRARY_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    odd = [
        None, "", " ", "\n", "  a", "a  b", "a b ", " \n a\n\n b\t c", "I'll we've 'S x's", "héllo wörld ñ 東京 é",
        "<|endoftext|> <|startoftext|>", "x\x1cy \x1f z", "a\xa0b \xa0 c 　d", "\x85 x  y", "=" * 3000,
        "ab" * 700, "aaaa" * 5000, "12 345,67 8!? ...", "🙂🙂 👩‍👩‍👧", "İstanbul ΣΑΣ", "a " * 4000, "\x00 a", "q" * 99 + " " + "r" * 101,
    ]
    alphabet = "abc dE'sz. ,\n\té1 "
    odd += ["".join(rng.choices(alphabet, k=rng.randrange(1, 300))) for _ in range(300)]
    return odd + odd[:20]


def test_byte_pairs_equal_the_library(spark, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=LIBRARY_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS id")
    got = {r.doc_id: r for r in encode_and_decode(frame.repartition(3), path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode_ordinary(text or ""), repr(text)[:80]
        assert bytes(got[i].decoded) == (text or "").encode()


def test_token_files_equal_the_library(spark, scratch, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = [(3 * i, t) for i, t in enumerate(texts)] + [(None, "no id"), (6, "a second text")]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS shard", "0 AS tokens")
    write_tokens(frame.repartition(7), f"{scratch}/tokens", path, end_id=2)
    got = sorted(token_checksums(read_tokens(spark, f"{scratch}/tokens")).collect(), key=lambda r: r.start)
    start = 0
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    for row, (doc_id, text) in zip(got, rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), repr(text)[:80]
        start += len(ids)


def test_single_documents_are_found_by_the_files_own_indexes(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(spark.range(3000).selectExpr("id AS doc_id", "'text ' || id AS text"), f"{scratch}/t", path, end_id=2)
    one = spark.read.orc(f"{scratch}/t").where("doc_id = 1234")
    assert "EqualTo(doc_id,1234)" in one._jdf.queryExecution().toString()
    assert [r.n_tokens for r in one.collect()] == [6]


def test_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    assert encode_and_decode(empty, f"{folder}/byte_bpe_50k.tiktoken").collect() == []
    write_tokens(empty, f"{scratch}/none", f"{folder}/word_bpe_49k.json", end_id=2)
    assert read_tokens(spark, f"{scratch}/none").collect() == []
