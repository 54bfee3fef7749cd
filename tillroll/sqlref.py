"""Reference SQL (DuckDB dialect) stating what some queries return.

Each `<name>.sql` file beside the operator modules is a query over the
tables `invoice_lines`, `invoice_csv` and `label_reviews`; tests run it in
DuckDB and compare with the Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """Text of `<name>.sql` from the operators package, or None when there is none."""
    path = resources.files("tillroll.operators").joinpath(f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None
