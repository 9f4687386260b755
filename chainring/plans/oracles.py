"""DuckDB SQL stating what some queries return, used to test them.

Each `.sql` file in `plans/sql/` is named for the query whose rows it computes,
over the source tables registered as views under their own names.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def load_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out


ORACLE_SQL = load_sql()
