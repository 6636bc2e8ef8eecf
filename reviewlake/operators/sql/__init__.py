"""Expected-result SQL (DuckDB dialect) stating independently what the review
queries return.

``statement(name)`` gives a standalone statement over the tables registered
as views under their names: bodies that read silver (or its validation
steps) are prefixed with the silver common table expressions.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent
SILVER_PREFIX = "silver_reviews_cte"
SILVER_STEPS = ("silver_reviews", "tagged", "ranked")


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != SILVER_PREFIX)


def _read(name: str) -> str:
    return (HERE / f"{name}.sql").read_text().strip().rstrip(";")


def _after_prefix(prefix: str, body: str) -> str:
    if body.lstrip().upper().startswith("WITH "):
        return prefix + ",\n" + body.lstrip()[5:]
    return prefix + "\n" + body


def statement(name: str) -> str:
    body = _read(name)
    if name == "max_drift":
        prefix = _read(SILVER_PREFIX) + ",\ndistribution_drift AS (\n" + _read("distribution_drift") + "\n)"
        return _after_prefix(prefix, body)
    if any(step in body for step in SILVER_STEPS):
        return _after_prefix(_read(SILVER_PREFIX), body)
    return body
