"""The conversations here are made up for the tests."""

from strata.llm.preferences import format_preferences

TURNS = "pair_id long, side string, turn long, role string, text string, prompt string"


def test_shared_turns_become_the_prompt(spark):
    rows = [(1, s, 0, "user", "Hi", "own") for s in ("chosen", "rejected")]
    rows += [(1, "chosen", 1, "assistant", "Yes", "own"), (1, "rejected", 1, "assistant", "No", "own"),
             (1, "rejected", 2, "user", "Hm <|end|>", "own"), (1, "other", 0, "user", "x", "own"), rows[0],
             (2, "chosen", 0, "user", None, "own"), (2, "rejected", 0, "user", None, "own"),
             (3, "chosen", 0, None, "only side", "own"), (None, "rejected", None, "assistant", "a", "own")]
    got = {r["pair_id"]: r for r in format_preferences(spark.createDataFrame(rows, TURNS)).collect()}
    one = got[1]
    assert (one["prompt"], one["n_prompt_turns"]) == ("<|user|>\nHi<|end|>\n", 1)
    assert one["chosen"] == "<|assistant|>\nYes<|end|>\n"
    assert one["rejected"] == "<|assistant|>\nNo<|end|>\n<|user|>\nHm < |end|><|end|>\n"
    assert [one["rejected"][r["start"]:r["end"]] for r in one["rejected_learned"]] == ["No<|end|>\n"]
    assert (got[2]["prompt"], got[2]["chosen"], got[2]["chosen_learned"]) == ("<|user|>\n<|end|>\n", "", [])
    assert (got[3]["prompt"], got[3]["rejected"], got[3]["chosen_learned"]) == ("", "", [])
    assert len(got[None]["rejected_learned"]) == 1
    assert format_preferences(spark.createDataFrame([], TURNS)).count() == 0


def test_turns_without_a_pair_stay_apart(spark):
    rows = [(None, "chosen", i, "user", f"Turn {i}", "own") for i in range(5)] + [(None, "chosen", 0, "user", "Turn 0", "own")]
    got = format_preferences(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted(r["chosen"] for r in got) == [f"<|user|>\nTurn {i}<|end|>\n" for i in range(5)]
