from termdex.plans.legacy import build_parity


def test_every_build_is_compared_with_its_files(spark, scratch):
    # Made-up files and builds; the second build was made from the very files.
    files = [("/data/corpus/a/x.txt", "red red blue"), ("/data/corpus/a/in/y.txt", "red"), ("/data/corpus/ab/z.txt", "red")]
    spark.createDataFrame([(p, 0, t) for p, t in files], "path string, line_offset long, line string").write.parquet(
        f"{scratch}/file_lines.parquet")
    builds = [
        ("idx-a-v1", "red\t{x.txt=1, y.txt=1, old.txt=4}"), ("idx-a-v1", "blue"), ("idx-other", "red\t{x.txt=2}"),
        ("idx-a-v2", "red\t{y.txt=1, x.txt=2}"), ("idx-a-v2", "blue\t{x.txt=1}"), ("idx-ab-v10", "green\t{z.txt=1}"),
    ]
    spark.createDataFrame([(b, "part-00000", k, t) for k, (b, t) in enumerate(builds)],
                          "index_name string, shard string, line_no long, line string").write.parquet(
        f"{scratch}/index_lines.parquet")
    assert sorted(tuple(r) for r in build_parity(spark, scratch).collect()) == [
        ("idx-a-v1", "blue", 0, 0, 0, 1), ("idx-a-v1", "red", 1, 1, 1, 0),
        ("idx-a-v2", "blue", 1, 0, 0, 0), ("idx-a-v2", "red", 2, 0, 0, 0),
        ("idx-ab-v10", "green", 0, 0, 1, 0), ("idx-ab-v10", "red", 0, 0, 0, 1),
    ]
