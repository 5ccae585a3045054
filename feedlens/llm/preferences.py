"""Preference pairs for training: a shared prompt and two masked completions.

Uses DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "\n"


def _turns(turns: DataFrame, side: str, pair_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    row = F.struct(F.col(turn_col).cast("long").alias("turn"), F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                   F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return (turns.select(F.col(pair_col).alias("pair_id"), row.alias("row")).groupBy("pair_id")
            .agg(F.transform(F.array_sort(F.collect_set("row")), lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"))).alias(side)))


def render(turns: Column) -> Column:
    """Turns as ``<|role|>`` headers, each with its text on the lines below."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit(TURN_END))), "")


def _completion(turns: Column, train_roles: tuple[str, ...]) -> Column:
    """Text segments with ``train``: true for a trained role's text and its end, false for headers and other roles."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit("<|"), t["role"], F.lit("|>\n")).alias("text"), F.lit(False).alias("train")),
        F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"), t["role"].isin(*train_roles).alias("train")))))


def format_preferences(chosen: DataFrame, rejected: DataFrame, pair_col: str = "pair_id", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text", train_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per pair: ``pair_id, prompt_turns, prompt, chosen, rejected``.

    Both inputs hold one row per turn.  The prompt is the longest run of
    leading turns with the same role and text on both sides, rendered once.
    Each completion is the rest of its side, as an array of ``(text, train)``
    segments whose texts join to the rendered turns; only segments with
    ``train`` count in the loss.

    Turns follow ``turn_col``, null first, ties by role and text; repeated rows
    count once.  Null roles and texts are empty.  A pair that only one side
    has gets an empty completion on the other.  Null pair ids are left out.
    One conversation is one training example and must fit in a row.
    """
    names = (pair_col, turn_col, role_col, text_col)
    both = (_turns(chosen.filter(F.col(pair_col).isNotNull()), "a", *names)
            .join(_turns(rejected.filter(F.col(pair_col).isNotNull()), "b", *names), "pair_id", "full")
            .withColumns({c: F.coalesce(c, F.array().cast("array<struct<role:string,text:string>>")) for c in ("a", "b")}))
    shorter = F.least(F.size("a"), F.size("b"))
    same = F.zip_with(F.slice("a", F.lit(1), shorter), F.slice("b", F.lit(1), shorter), lambda x, y: x == y)
    differs = F.array_position(same, False)
    shared = both.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(shorter).cast("int"))
    rest = {c: F.slice(c, F.col("prompt_turns") + 1, F.size(c)) for c in ("a", "b")}
    return shared.select("pair_id", "prompt_turns", render(F.slice("a", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
                         _completion(rest["a"], train_roles).alias("chosen"), _completion(rest["b"], train_roles).alias("rejected"))
