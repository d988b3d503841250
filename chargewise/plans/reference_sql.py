"""Reference SQL (DuckDB dialect) stating what the batch queries return.

Each ``sql/<query>.sql`` holds the body of one query; ``reference_sql``
prefixes the shared definitions in ``sql/_prelude.sql`` (classified records,
accepted orders and the province dictionary). The SQL reads the landed
tables as views under their own names and parses JSON with DuckDB's parser,
so it shares no code with the Spark plans it checks.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "chargewise.plans.sql"


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Queries that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(_PACKAGE).iterdir()
             if p.name.endswith(".sql") and not p.name.startswith("_")]
    return sorted(names)


def _definitions(name: str) -> str:
    return "\n".join(line for line in _read(name).splitlines() if not line.startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for a query.

    A body whose first line is ``-- over: resumed_messages`` classifies only
    the records after the consumer group's saved positions.
    """
    raw = _read(name).strip().rstrip(";")
    prelude = _definitions("_prelude")
    if raw.startswith("-- over: resumed_messages"):
        prelude = _definitions("_resumed_messages") + ",\n" + prelude.replace(
            "FROM charge_messages", "FROM resumed_messages")
    body = "\n".join(line for line in raw.splitlines() if not line.startswith("-- over:")).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {prelude},\n{body[5:]}"
    return f"WITH {prelude}\n{body}"
