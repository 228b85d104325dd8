"""Reference SQL (DuckDB) of the plans, one file per computation.

Each file states what a plan computes, over the input tables registered as
views under their names, and is used to test the Spark plans.  A file that
starts with ``-- include: <name>`` is prefixed with ``WITH`` and the common
table expressions of ``<name>.sql``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    first, _, rest = text.partition("\n")
    if first.startswith("-- include:"):
        ctes = reference_sql(first.split(":", 1)[1].strip())
        body = "\n".join(l for l in ctes.splitlines() if not l.startswith("--"))
        return "WITH " + body + "\n" + rest
    return text
