"""Expected-result SQL (DuckDB dialect) stating what some jobs return, for tests.

Each statement lives in a ``.sql`` file beside the job's code and reads the
tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIRS = [Path(__file__).parent / "operators" / "sql"]


def _load() -> dict[str, str]:
    out = {}
    for d in _SQL_DIRS:
        if d.is_dir():
            for f in sorted(d.glob("*.sql")):
                out[f.stem] = f.read_text(encoding="utf-8")
    return out


ORACLE_SQL = _load()
