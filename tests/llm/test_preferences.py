"""Preference pairs. The conversations are made up for these tests."""

from __future__ import annotations

from kestrel.llm.preferences import preference_pairs

SCHEMA = "conv_id long, turn long, role string, text string, c string"


def learnt(text: str, mask) -> list[str]:
    return [text[s.start:s.start + s.length] for s in mask]


def test_prefix_and_masks(spark):
    start = [(1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Héllo?", "x"), (1, 2, "assistant", "Yes?", "x"), (1, 3, "user", "Two?", "x")]
    chosen = [*start, (1, 4, "assistant", "It is 2 é.", "x"), (1, 5, "user", "Thanks", "x"), (1, 6, "assistant", "Bye", "x"), (1, 6, "assistant", "Bye", "y")]
    rejected = [*start, (1, 4, "assistant", "No.", "x")]
    (r,) = preference_pairs(spark.createDataFrame(chosen, SCHEMA), spark.createDataFrame(rejected, SCHEMA)).collect()
    assert r.prompt_turns == 4 and r.prompt == "<|system|>\nBe kind.<|end|>\n<|user|>\nHéllo?<|end|>\n<|assistant|>\nYes?<|end|>\n<|user|>\nTwo?<|end|>\n"
    assert r.chosen == "<|assistant|>\nIt is 2 é.<|end|>\n<|user|>\nThanks<|end|>\n<|assistant|>\nBye<|end|>\n"
    assert learnt(r.chosen, r.chosen_mask) == ["It is 2 é.<|end|>\n", "Bye<|end|>\n"]
    assert learnt(r.rejected, r.rejected_mask) == ["No.<|end|>\n"]


def test_odd_rows(spark):
    a = [(1, 0, "user", "same", "x"), (2, 0, None, None, None), (2, 1, "assistant", "long " * 50000, "x"), (3, 0, "user", "alone", "x"), (None, 0, "user", "x", "x"),
         (4, 0, "user", "one", "x"), (5, None, "user", "left", "x")]
    b = [(1, 0, "user", "same", "x"), (2, 0, "", "", "x"), (4, 0, "user", "other", "x"), (None, 0, "user", "y", "x"), (5, None, "user", "right", "x")]
    got = {r.conv_id: r for r in preference_pairs(spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)).collect()}
    assert set(got) == {2, 4, 5} and got[2].prompt_turns == 1 and got[2].rejected == "" and got[4].prompt == "" and got[2].rejected_mask == []
    empty = spark.createDataFrame([], SCHEMA)
    assert preference_pairs(empty, empty).count() == 0
