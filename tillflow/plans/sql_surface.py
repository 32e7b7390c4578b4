"""SQL access: the coercions as session functions and the reports as views.

``register_functions`` defines SQL-bodied temporary functions, which the
analyzer inlines into plain expressions (no Python runs per row), so SQL
users get the same guarded casts as the DataFrame operators.
``register_views`` names the warehouse's current tables and reports as
temporary views for ad-hoc queries.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillflow.functions.coerce import DEC_RE, INT_RE, TS_RE
from tillflow.operators import reports
from tillflow.plans.warehouse import Warehouse


def _sql_string(pattern: str) -> str:
    """A Spark SQL string literal holding ``pattern`` exactly (raw string)."""
    return "r'" + pattern + "'"


def register_functions(spark: SparkSession) -> list[str]:
    """Define ``try_sale_int``, ``try_sale_decimal`` and ``try_sale_timestamp``."""
    defs = {
        "try_sale_int": (
            "INT",
            f"CASE WHEN trim(t) RLIKE {_sql_string(INT_RE)} THEN try_cast(trim(t) AS INT) END",
        ),
        "try_sale_decimal": (
            "DECIMAL(10,2)",
            f"CASE WHEN trim(t) RLIKE {_sql_string(DEC_RE)} THEN try_cast(trim(t) AS DECIMAL(10,2)) END",
        ),
        "try_sale_timestamp": (
            "TIMESTAMP",
            f"CASE WHEN trim(t) RLIKE {_sql_string(TS_RE)} THEN try_cast(trim(t) AS TIMESTAMP) END",
        ),
    }
    for name, (rtype, body) in defs.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(t STRING) RETURNS {rtype} RETURN {body}"
        )
    return list(defs)


def register_views(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Name the current tables and reports of ``wh`` as temporary views."""
    views = {
        "sales_fact": wh.fact(),
        "quarantine_log": wh.quarantine(),
        "run_counts": wh.run_counts(),
        "file_ledger": wh.ledger(),
        "store_daily_summary": reports.store_daily_summary(wh.fact()),
        "daily_revenue_totals": reports.daily_revenue_totals(wh.fact()),
        "reconciliation": reports.reconciliation_totals(wh.run_counts(), wh.fact()),
        "file_reconciliation": reports.file_reconciliation(wh.run_counts()),
        "errors_by_reason": reports.errors_by_reason(wh.quarantine()),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
