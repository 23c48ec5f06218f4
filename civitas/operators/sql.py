"""Reference SQL (DuckDB dialect) stating what each report returns, for tests.

Each ``<query>.sql`` file beside this module computes one query's result from views named
after the tables (``municipalities``, ``persons``, ``payments``, ``payment_rows``,
``code_changes``). ``{city}``, ``{state}``, ``{code}`` and ``{person}`` stand for the
query's parameters; ``{good_rows}`` for the raw rows that break no rule. Rounded
percentages use exact integer arithmetic, as the jobs do.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text(encoding="utf-8")


def query_names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "good_payment_rows")


def reference_sql(city: str, state: str, code: int, person: int) -> dict[str, str]:
    """Every reference query with its parameters filled in."""
    good = _text("good_payment_rows").strip()
    out = {}
    for name in query_names():
        text = _text(name)
        text = text.replace("{good_rows}", good)
        text = text.replace("{city}", city.replace("'", "''")).replace("{state}", state.replace("'", "''"))
        text = text.replace("{code}", str(int(code))).replace("{person}", str(int(person)))
        out[name] = text.strip()
    return out
