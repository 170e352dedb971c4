"""Bulk constraint checks of the stored tables.

The store declares NOT NULL, unique and foreign-key constraints. Loading files into
a lake checks none of them, so this operator reports every violating row -- tagging,
never dropping -- as ``(table_name, column_name, rule, row_key)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The key column of each table, used to name a violating row.
ROW_KEYS = {
    "telemetry": "id",
    "sites": "site_id",
    "devices": "device_id",
    "device_battery_config": "device_id",
    "commands": "id",
    "device_errors": "id",
    "device_alerts": "id",
}

# Declared constraints: (table, column) pairs per rule; foreign keys name their parent.
NOT_NULL = [("telemetry", "device_id"), ("sites", "site_id"), ("sites", "site_name"), ("sites", "oem"),
            ("devices", "oem"), ("commands", "device_id"), ("commands", "command"),
            ("device_errors", "device_id"), ("device_alerts", "alert_type")]
UNIQUE = [("telemetry", "id"), ("sites", "site_id"), ("devices", "device_id"),
          ("device_battery_config", "device_id"), ("commands", "id"), ("device_errors", "id"),
          ("device_alerts", "id")]
FOREIGN_KEYS = [("devices", "site_id", "sites", "site_id"), ("device_alerts", "site_id", "sites", "site_id"),
                ("device_battery_config", "device_id", "devices", "device_id"),
                ("device_alerts", "device_id", "devices", "device_id")]

VIOLATION_COLUMNS = ["table_name", "column_name", "rule", "row_key"]


def _tag(df: DataFrame, table: str, column: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     F.lit(rule).alias("rule"), F.col(ROW_KEYS[table]).cast("string").alias("row_key"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violating row and rule over the given tables.

    Unique: every row sharing a repeated non-NULL value violates (repeated values are
    found with a partial aggregate, then the rows holding them with a semi join).
    Foreign key: a non-NULL value absent from the parent's column, compared exactly.
    Rules of tables that are not given are skipped.
    """
    parts: list[DataFrame] = []
    for table, column in NOT_NULL:
        if table in tables:
            parts.append(_tag(tables[table].filter(F.col(column).isNull()), table, column, "not_null"))
    for table, column in UNIQUE:
        if table in tables:
            df = tables[table]
            repeated = (df.filter(F.col(column).isNotNull()).groupBy(column).count()
                        .filter(F.col("count") > 1).select(column))
            parts.append(_tag(df.join(repeated, column, "left_semi"), table, column, "unique"))
    for table, column, parent, parent_column in FOREIGN_KEYS:
        if table in tables and parent in tables:
            keys = tables[parent].select(F.col(parent_column).alias("_parent_key")).filter(
                F.col("_parent_key").isNotNull()).distinct()
            child = tables[table].filter(F.col(column).isNotNull())
            orphans = child.join(keys, child[column] == keys["_parent_key"], "left_anti")
            parts.append(_tag(orphans, table, column, "foreign_key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
