import os

from termdex.__main__ import main


def _lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as f:
                out.extend(f.read().splitlines())
    return out


def test_index_then_search_from_the_command_line(spark, scratch):
    corpus = os.path.join(scratch, "corpus")
    os.makedirs(corpus)
    for name, text in [("file1", "Love the person.\nLove, LOVE!\n"), ("file2", "A person is a person\nin love\n"),
                       ("file3", "The person\n")]:
        with open(os.path.join(corpus, name), "w") as f:
            f.write(text)
    text_index = os.path.join(scratch, "index")
    assert main(["index", os.path.join(corpus, "*"), text_index, "--shards", "2"], spark) == 0
    assert "love\t{file1=3, file2=1}" in _lines(text_index)
    out = os.path.join(scratch, "combined")
    assert main(["combined", text_index, out, "Person", "love"], spark) == 0
    assert _lines(out) == ["person love\t{file1=4, file2=3, file3=1}"]
    parquet_index = os.path.join(scratch, "parquet")
    main(["index", os.path.join(corpus, "*"), parquet_index, "--parquet"], spark)
    lists = os.path.join(scratch, "lists")
    main(["doc-lists", parquet_index, lists, "person"], spark)
    assert _lines(lists) == ["person\t -> file2,  file1,  file3,  "]
    per_term = os.path.join(scratch, "per-term")
    main(["per-term", parquet_index, per_term, "love", "love"], spark)
    assert _lines(per_term) == ["love\t{file1=3, file2=1}"] * 2
