"""Header clean-up for raw files. Works on column names (metadata), never on rows."""

from __future__ import annotations


class ColumnNameCollision(ValueError):
    """Two source columns of one table normalize to the same name."""


def normalize_name(name: str) -> str:
    """Strip, lower-case, turn spaces and hyphens into ``_`` and drop parentheses.

    Runs of ``_`` are kept and accents are untouched, so the step is idempotent.
    """
    out = name.strip().lower().replace(" ", "_").replace("-", "_")
    return out.replace("(", "").replace(")", "")


def normalize_names(names: list[str], table: str = "") -> list[str]:
    """Normalize every name of one table; raise when two collide."""
    out = [normalize_name(n) for n in names]
    seen: dict[str, str] = {}
    for src, dst in zip(names, out):
        if dst in seen:
            raise ColumnNameCollision(
                f"columns {seen[dst]!r} and {src!r} of table {table!r} both normalize to {dst!r}"
            )
        seen[dst] = src
    return out
