"""DuckDB statements that state what a job returns, for checking the Spark plans.

Each ``<job>.sql`` file beside this module is a query over tables registered as
views under their own names.  Files may embed the shared decoded-topic or
content-term subqueries through the placeholders ``{enriched_messages}`` and
``{content_terms}``, and start with the shared ingestion WITH clause through
``{ingest}``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent

_SUBQUERIES = ("content_terms", "enriched_messages")
_PREFIXES = {"ingest": "ingested_feeds"}


def _raw(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _strip_order(sql: str) -> str:
    head, sep, _tail = sql.rpartition("\nORDER BY")
    return head if sep else sql


def load_sql(name: str, enriched: str | None = None) -> str:
    """The statement for job ``name`` with its subqueries expanded.

    ``enriched`` replaces the decoded-topic relation with another query of
    the same columns, to state the same job over other enriched records.
    """
    sql = _raw(name)
    for sub in _SUBQUERIES:
        token = "{" + sub + "}"
        if token in sql:
            body = enriched if sub == "enriched_messages" and enriched else load_sql(sub, enriched)
            sql = sql.replace(token, _strip_order(body))
    for token, name in _PREFIXES.items():
        sql = sql.replace("{" + token + "}", _raw(name))
    return sql
