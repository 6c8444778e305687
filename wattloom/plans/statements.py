"""Reference queries in DuckDB SQL, used to cross-check job results against a second engine.

``sql/<job>.sql`` references tables by name and assumes a UTC session time zone. A first-line directive
``-- uses: a, b`` includes the common table expressions (CTEs) in ``sql/common/a.sql`` and ``b.sql``.
``sql/partial/`` covers a subset of columns for results that cannot be fully expressed in SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_USES_DIRECTIVE = "-- uses:"


def load_statements(sql_dir: Path = SQL_DIR) -> dict[str, str]:
    """Load each ``.sql`` file in ``sql_dir`` with its shared CTEs prepended, keyed by file stem."""
    return {
        path.stem: _prepend_ctes(path.read_text())
        for path in sorted(sql_dir.glob("*.sql"))
    }


def _prepend_ctes(statement: str) -> str:
    ctes = _resolve_ctes(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement}\n)"


def _resolve_ctes(sql: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that ``sql`` uses, in dependency order."""
    first_line, ctes = sql.partition("\n")[0], {}
    if first_line.startswith(_USES_DIRECTIVE):
        for name in first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
            cte_sql = (SQL_DIR / "common" / f"{name}.sql").read_text()
            ctes |= {**_resolve_ctes(cte_sql), name: cte_sql.rstrip()}
    return ctes
