"""Reference SQL (DuckDB dialect) stating what several jobs return, used as tests.

Each ``sql/<name>.sql`` file holds one query over the raw tables or over the named
intermediate results below; :func:`statement` inlines the intermediates it needs as
common table expressions so that every statement stands alone.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")

# Intermediate results, in dependency order.
_INTERMEDIATE = (
    "parsed_bookings",
    "clean_appointments",
    "parsed_doctors",
    "first_doctors",
    "clean_doctors",
    "missing_keys",
    "confirmed_by_doctor",
    "sort_by_measure",
)
_HELPERS = ("parsed_bookings", "parsed_doctors", "first_doctors")


def _text(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem not in _HELPERS)


def statement(name: str) -> str:
    """A self-contained statement for ``name``."""
    needed = [n for n in _INTERMEDIATE if n != name and _INTERMEDIATE.index(n) < _INTERMEDIATE.index(name)] if name in _INTERMEDIATE else list(_INTERMEDIATE)
    ctes = ",\n".join(f"{n} AS (\n{_text(n)})" for n in needed)
    return f"WITH {ctes}\n{_text(name)}" if ctes else _text(name)
