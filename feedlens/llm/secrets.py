"""Secret scans over a trigram index, with DataFrame functions only.

Each rule's regular expression gives a Boolean query over trigrams that any
match must contain.  The index lists, for every trigram in those queries, the
documents that hold it; only documents that satisfy a rule's query are
searched with its expression.  Rules without mandatory trigrams search all.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_syntax = re._parser


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


ASSIGN = Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2)
ACCESS = Rule("access", r"AKIA[A-Z0-9]{16,}")
HEX = Rule("hex", r"[0-9a-f]{24,}")
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----")

BASE_RULES = (ASSIGN, ACCESS, HEX)
RULES = (*BASE_RULES, PRIVATE_KEY)

MAX_FORMS = 64


def _forms(tokens) -> list[list[str]] | None:
    """Ways to match, each as literal runs that must occur; adjacent runs touch other characters."""
    forms = [[""]]
    for op, value in tokens:
        name = str(op)
        if name == "LITERAL":
            step = [[chr(value)]]
        elif name == "SUBPATTERN":
            step = _forms(value[3])
        elif name == "BRANCH":
            branches = [_forms(b) for b in value[1]]
            step = None if None in branches else [f for b in branches for f in b]
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[:2] == (0, 1):
            inner = _forms(value[2])
            step = None if inner is None else [[""], *inner]
        else:
            step = [["", ""]]
        if step is None or len(forms) * len(step) > MAX_FORMS:
            step = [["", ""]]
        forms = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in forms for b in step]
        if len(forms) > MAX_FORMS:
            return None
    return forms


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams: every match holds all trigrams of at least one set.

    Empty when some match needs no trigram, so that the rule must search all texts.
    """
    forms = _forms(_syntax.parse(pattern)) or [[""]]
    sets = {frozenset(run[i : i + 3].lower() for run in form for i in range(len(run) - 2)) for form in forms}
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def postings(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index: one row per trigram and document that holds it, letters in either case."""
    text = F.lower(text_col)
    held = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.filter(F.col(text_col).isNotNull()).select(F.col(id_col), F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents whose postings satisfy an indexed rule's query, with those rules' kinds."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    needed = sorted({t for sets in queries.values() for s in sets for t in s})
    found = postings(docs, needed, id_col, text_col).groupBy(id_col).agg(F.collect_set("trigram").alias("held"))

    def holds(sets: list[frozenset[str]]) -> Column:
        anyone = F.lit(False)
        for s in sets:
            anyone |= F.size(F.array_except(F.array(*[F.lit(t) for t in sorted(s)]), "held")) == 0
        return anyone

    kinds = F.array_compact(F.array(*[F.when(holds(sets), F.lit(kind)) for kind, sets in queries.items() if sets]))
    return found.select(id_col, kinds.alias("kinds")).filter(F.size("kinds") > 0)


def spans(text: Column, rule: Rule) -> Column:
    """Leftmost non-overlapping matches as ``(start, end)`` in characters, short ones dropped."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    kept = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("hit"), kept.alias("kept"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["hit"]), F.lit(0))
        long = F.coalesce(F.length(part["kept"]), F.lit(0)) >= rule.least
        return F.struct(end.alias("at"), F.when(long, F.concat(done["found"], F.array(F.struct(begin.alias("start"), end.alias("end"))))).otherwise(done["found"]).alias("found"))

    return F.aggregate(parts, start, step, lambda done: done["found"])


def _numbered(found: Column, number: int) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind_no"), s["end"].alias("end")))


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``found``, an array of ``(start, kind_no, end)`` in text order.

    ``kind_no`` is the rule's place in ``rules``.  Null and empty texts have
    none.  Rows that repeat an id share its postings and are searched one by
    one; rows without an id are searched with every rule.
    """
    indexed = {r.kind for r in rules if trigram_query(r.pattern)}
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text")).join(candidates(docs, rules, id_col, text_col), id_col, "left")
    none = F.array().cast("array<struct<start:int,kind_no:int,end:int>>")
    lists = []
    for number, rule in enumerate(rules):
        due = (F.array_contains("kinds", rule.kind) | F.col(id_col).isNull()) if rule.kind in indexed else F.col("text").rlike(rule.pattern)
        lists.append(F.coalesce(F.when(due, _numbered(spans(F.col("text"), rule), number)), none))
    return rows.select(id_col, F.array_sort(F.concat(*lists)).alias("found"))
