"""Preference pairs. All conversations are made up for the tests."""

from pyspark.sql import functions as F

from loanbook.llm import queries
from loanbook.llm.preferences import assemble, format_preferences

TURNS = "conv_id long, turn int, role string, text string"


def test_pairs_split_where_they_differ(spark):
    shared = [(1, 0, "system", "be kind"), (1, 1, "user", "hi")]
    chosen = spark.createDataFrame([*shared, (1, 2, "assistant", "hello"), (1, 3, "user", "bye"), (1, 4, "assistant", "see you")], TURNS)
    rejected = spark.createDataFrame([*shared, (1, 2, "assistant", "what")], TURNS)
    pair = assemble(format_preferences(chosen, rejected)).first()
    assert pair.prompt == "<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>user\nhi<|im_end|>\n"
    assert pair.rejected == "<|im_start|>assistant\nwhat<|im_end|>\n"
    assert [pair.chosen[m.start : m.end] for m in pair.chosen_mask] == ["hello<|im_end|>\n", "see you<|im_end|>\n"]
    assert [pair.rejected[m.start : m.end] for m in pair.rejected_mask] == ["what<|im_end|>\n"]


def test_odd_turns(spark):
    chosen = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, None, None), (3, 0, "assistant", "only here"), (None, 0, "user", "x"), (4, None, "user", "x")]
    rejected = [(1, 0, "user", "a"), (2, 0, None, ""), (2, 1, "assistant", "y")]
    found = format_preferences(spark.createDataFrame(chosen, TURNS), spark.createDataFrame(rejected, TURNS))
    got = sorted((r.conv_id, r.turn, r.part, r.mask_start is not None) for r in found.collect())
    assert got == [(1, 0, "prompt", False), (2, 0, "chosen", False), (2, 0, "rejected", False), (2, 1, "rejected", True), (3, 0, "chosen", True)]
    empty = spark.createDataFrame([], TURNS)
    assert assemble(format_preferences(empty, empty)).count() == 0


def test_pairs_of_a_whole_table(spark, corpus):
    turns = queries.table(spark, corpus, "conversations").select("conv_id", "turn", "role", "text")
    # The rejected side is made up: every third turn is cut short, every seventh missing.
    worse = turns.filter("turn is null or (conv_id + turn) % 7 != 5").withColumn("text", F.expr("if((conv_id + turn) % 3 = 2, left(text, 9), text)"))
    first = lambda value: (value is not None, value or "")

    def sides(df):
        kept = {}
        for conv, turn, role, text in df.collect():
            if conv is not None and turn is not None:
                kept.setdefault(conv, {}).setdefault(turn, []).append((role, text))
        return {c: {t: min(said, key=lambda x: (first(x[0]), first(x[1]))) for t, said in ts.items()} for c, ts in kept.items()}

    chosen, rejected = sides(turns), sides(worse)
    expected = []
    for conv in chosen.keys() | rejected.keys():
        a, b = chosen.get(conv, {}), rejected.get(conv, {})
        shared = True
        for turn in sorted(a.keys() | b.keys()):
            shared = shared and a.get(turn) == b.get(turn)
            for part, side in (("prompt", a),) if shared else (("chosen", a), ("rejected", b)):
                if turn in side:
                    role, text = (x or "" for x in side[turn])
                    head, whole = f"<|im_start|>{role}\n", f"<|im_start|>{role}\n{text}<|im_end|>\n"
                    trained = part != "prompt" and role == "assistant"
                    expected.append((conv, part, turn, whole, len(head) if trained else None, len(whole) if trained else None))
    assert {e[1] for e in expected} == {"prompt", "chosen", "rejected"}
    assert sorted(map(tuple, format_preferences(turns, worse).collect()), key=repr) == sorted(expected, key=repr)


def test_very_long_turns_and_extra_columns(spark):
    rows = [(1, 0, "user", "hi", "x", 1), (1, 1, "assistant", "a" * 500_000, "x", 1)]
    chosen = spark.createDataFrame(rows, f"{TURNS}, part string, mask_start int")
    found = format_preferences(chosen, chosen.withColumn("text", F.reverse("text")))
    got = sorted((r.part, r.turn, len(r.text), r.mask_end) for r in found.collect())
    assert [g[:2] for g in got] == [("chosen", 0), ("chosen", 1), ("rejected", 0), ("rejected", 1)]
    assert got[1][2] == got[1][3] > 500_000
