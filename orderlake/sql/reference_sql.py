"""Reference SQL (DuckDB dialect) for the reports whose result SQL can state.

Each ``.sql`` file in this folder computes one report from the raw tables,
registered as views under their table names.  Tests run them in DuckDB and
compare with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[:-4]] = _expand(entry.read_text(encoding="utf-8"))
    return out


def _expand(sql: str) -> str:
    """Inlines ``-- include: <name>`` lines with the shared fragment of that name."""
    lines = []
    for line in sql.splitlines():
        if line.startswith("-- include: "):
            lines.append(load(line.split(": ", 1)[1].strip()))
        else:
            lines.append(line)
    return "\n".join(lines)
