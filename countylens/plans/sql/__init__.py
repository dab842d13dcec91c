"""Reference SQL (DuckDB dialect) stating exactly what some jobs return.

Each ``<name>.sql`` file beside this module computes the result of the job
of the same name over the input tables registered as views under their
table names.  A first line ``-- uses: a, b`` names shared common table
expressions from ``fragments/`` (the current case table, cleaned counties,
the change table, ...) that are placed in front of the file's own text.
Tests run the SQL with DuckDB and compare it with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _fragments() -> dict[str, str]:
    folder = resources.files(__name__).joinpath("fragments")
    return {e.name[: -len(".sql")]: e.read_text().strip() for e in folder.iterdir() if e.name.endswith(".sql")}


def compose(text: str, fragments: dict[str, str]) -> str:
    """Expand the ``-- uses:`` header of one SQL file into a WITH clause."""
    lines = text.strip().splitlines()
    uses: list[str] = []
    if lines and lines[0].startswith("-- uses:"):
        uses = [u.strip() for u in lines[0][len("-- uses:"):].split(",") if u.strip()]
        lines = lines[1:]
    body = "\n".join(lines).strip()
    ctes = [fragments[u] for u in uses]
    if body.upper().startswith("SELECT"):
        return f"WITH {',\n'.join(ctes)}\n{body}" if ctes else body
    return "WITH " + ",\n".join([*ctes, body])


def reference_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every SQL file in this folder."""
    fragments = _fragments()
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: compose(entry.read_text(), fragments)
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
