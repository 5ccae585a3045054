from feedlens.llm.preferences import format_preferences

TURN = "pair_id long, turn int, role string, text string"

# Made-up chat turns for the test.
CHOSEN = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "2+2?"), (1, 3, "assistant", "4"),
          (2, 0, "user", "Same"), (2, 1, "assistant", "Same"), (3, 0, None, None), (3, 0, None, None), (4, 0, "user", "Only chosen"), (None, 0, "user", "No pair")]
REJECTED = [(1, 1, "assistant", "Hello"), (1, 0, "user", "Hi"), (1, 2, "user", "2+2?"), (1, 3, "assistant", "5"), (1, 4, "user", "No"),
            (2, 0, "user", "Same"), (2, 1, "assistant", "Same"), (3, 0, "", ""), (3, 1, "assistant", "x" * 50_000)]


def test_pairs(spark):
    rows = {r.pair_id: r for r in format_preferences(spark.createDataFrame(CHOSEN, TURN), spark.createDataFrame(REJECTED, TURN)).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1].prompt_turns == 3 and rows[1].prompt == "<|user|>\nHi\n<|assistant|>\nHello\n<|user|>\n2+2?\n"
    assert [tuple(s) for s in rows[1].chosen] == [("<|assistant|>\n", False), ("4\n", True)]
    assert [tuple(s) for s in rows[1].rejected] == [("<|assistant|>\n", False), ("5\n", True), ("<|user|>\n", False), ("No\n", False)]
    assert rows[2].prompt_turns == 2 and rows[2].chosen == [] and rows[2].rejected == []
    assert rows[3].prompt_turns == 1 and rows[3].chosen == [] and len(rows[3].rejected[1].text) == 50_001
    assert rows[4].prompt == "" and len(rows[4].chosen) == 2 and rows[4].rejected == []


def test_no_rows_and_clashing_columns(spark):
    none = spark.createDataFrame([], TURN + ", a int, b int, row int, chosen string")
    assert format_preferences(none, none).count() == 0
