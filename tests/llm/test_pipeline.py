"""The corpus pipeline on a small corpus with one known fate for every document."""

import os
import random

import pytest
import tiktoken

import corpus_pipeline
from termdex.llm.byte_pairs import SPLIT_PATTERN, read_ranks


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgnorstu", k=rng.randrange(2, 9))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Tables made up for the test; ``fates`` maps ids to what their documents are."""
    rng = random.Random(6)
    folder, fates, docs = str(tmp_path_factory.mktemp("tables")), {}, []

    def add(fate, text):
        fates[len(docs)] = fate
        docs.append((len(docs), text, "en", "made-up", None if text is None else len(text)))

    passages = ["".join(prose(rng, 60)) for _ in range(5)]
    for _ in range(300):
        add("clean", "\n".join(prose(rng, 40) for _ in range(3)))
    for _ in range(60):
        add("poor", " ".join(w + "%%%" for w in prose(rng, 90).split()))
    for _ in range(60):
        words = prose(rng, 100).split()
        for k in range(0, 100, 12):
            words[k] = rng.choice(["blorkhead", "snarfwit", "grumblefool"])
        add("toxic", " ".join(words))
    for k in range(10):
        add("copy", docs[k][1])
        add("copy", docs[k][1] + " tail")
    for passage in passages:
        add("leak", f"{prose(rng, 80)}\n{passage}\n{prose(rng, 80)}")
    for text in (None, "", " \n\t"):
        add("empty", text)
    add("clean", prose(rng, 30_000))
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, columns).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(f != "poor"), int(f == "toxic")) for i, f in fates.items() if i % 2 and f in ("clean", "poor", "toxic")]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(k, p) for k, p in enumerate(passages)] + [(8, None), (9, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, fates, {d[0]: d[1] for d in docs}


def test_every_document_meets_its_fate(spark, tables):
    folder, fates, texts = tables
    got = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, folder).collect()}
    kept = {fate: sum(f == fate and i in got for i, f in fates.items()) for fate in set(fates.values())}
    assert kept["poor"] == kept["empty"] == kept["leak"] == 0
    assert kept["toxic"] <= 3
    # One document of each group of copies stays, whichever it is.
    assert kept["clean"] + kept["copy"] >= 0.97 * 301
    groups = [{k, 420 + 2 * k, 421 + 2 * k} for k in range(10)]
    assert all(len(g & set(got)) <= 1 for g in groups)
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coder = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert all(list(ids) == coder.encode_ordinary(texts[i]) for i, ids in got.items())


def test_stages_keep_columns_and_take_empty_tables(spark, tables):
    folder = tables[0]
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert result.count() == 0, name
        assert name == "tokens" or result.columns == docs.columns
