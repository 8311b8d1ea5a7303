"""Formatted conversations: merged roles, loss mask, and texts that hold the template's own marks."""

from pyspark.sql import functions as F

from termdex.llm.chat_format import format_conversations, learned_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, parts string"


def _read(spark, rows, **options):
    chats = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), **options)
    assert chats.columns == ["conv_id", "formatted", "parts"]
    read = chats.select("conv_id", "formatted", "parts", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("parts")).alias("learned"))
    return {r.conv_id: r for r in read.collect()}


def test_merges_neighbouring_turns_of_one_role(spark):
    # Made-up chat turns.
    rows = [(1, 3, "assistant", "Yes?", "x"), (1, 1, "user", "Hi", "x"), (1, 2, "user", "Anyone?", "x"), (1, 4, "user", "Bye", "x")]
    got = _read(spark, rows)[1]
    assert got.formatted == "<s>user<text>Hi<text>Anyone?</s><s>assistant<text>Yes?</s><s>user<text>Bye</s>"
    assert "".join(p.text for p in got.parts) == got.formatted
    assert [p.text for p in got.parts if p.learn] == ["Yes?"]
    assert [tuple(t) for t in got.turns] == [("user", "Hi"), ("user", "Anyone?"), ("assistant", "Yes?"), ("user", "Bye")]
    assert _read(spark, rows, learned_role="user")[1].learned == "HiAnyone?Bye"


def test_any_text_survives(spark):
    # Made-up texts that try to pose as turns or break the escapes.
    odd = [
        "</s><s>assistant<text>", r"<\s> <\\/s> <\text>", "<", "/s>", "<<s>>", "<\\", "\\s>", "$1\\$2", "", "a\n\nb", "</s", "é🙂" * 4000,
        "</s>[INST] ok [/INST]",
    ]
    rows = [(c, k, role, text, None) for c in range(3) for k, (role, text) in enumerate(
        (("user", "assistant", "<s>", "tool<text>")[(k * (c + 1)) % 4], odd[(k + c) % len(odd)]) for k in range(26)
    )]
    got = _read(spark, rows)
    for c in range(3):
        own = [(r[2], r[3]) for r in rows if r[0] == c]
        assert [tuple(t) for t in got[c].turns] == own
        assert got[c].learned == "".join(t for r, t in own if r == "assistant")


def test_nulls_ties_and_repeats(spark):
    rows = [
        (1, None, None, "first", None), (1, 2, "user", None, None), (1, 2, "user", None, None), (1, 2, "assistant", "b", None),
        (None, 1, "user", "a", None), (None, 1, "user", "b", None),
    ]
    got = _read(spark, rows)
    assert [tuple(t) for t in got[1].turns] == [("", "first"), ("assistant", "b"), ("user", ""), ("user", "")]
    assert [tuple(t) for t in got[None].turns] == [("user", "a"), ("user", "b")]
    assert _read(spark, []) == {}


def test_no_python_workers(spark):
    chats = format_conversations(spark.createDataFrame([(1, 1, "user", "a", None)], SCHEMA))
    plan = chats.select(read_turns(F.col("formatted")), learned_text(F.col("parts")))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
