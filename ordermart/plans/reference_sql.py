"""DuckDB SQL that states what queries return, for comparison with the jobs.

``sql/shared/warehouse.sql`` cleans the feeds and models the warehouse; the file of
each query continues from there.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).parent / "sql"
# Their surrogate keys may have any values, so SQL states the other columns only.
WITHOUT_KEYS = ["dim_geolocation", "dim_customer", "dim_seller", "dim_product", "dim_payment_summary", "dim_review",
                "fact_order_items"]


def names() -> list[str]:
    """Queries whose whole output is stated."""
    return sorted({f.stem for f in FOLDER.glob("*.sql")}.difference(WITHOUT_KEYS))


def reference_sql(name: str) -> str:
    """The query's SQL over views named like the feeds."""
    return (FOLDER / "shared" / "warehouse.sql").read_text() + (FOLDER / f"{name}.sql").read_text()
