"""DuckDB SQL stating the results of the queries that SQL can state.

The SQL lies in files ``sql/<query>.sql`` beside this module, written
independently of the Spark code, over the stored tables registered as views under
their names. The tests compare each query with its SQL.
"""

from __future__ import annotations

from importlib import resources

# Jobs that return the same rows as another query share its SQL.
SHARED = {
    "access_audit_job": "attribute_requests",
    "message_ingest_job": "ingest_telemetry",
    "offline_sweep_job": "site_offline_alerts",
    "stream_ingest": "ingest_telemetry",
    "telemetry_retention_job": "archive_telemetry",
}


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL for every query with an SQL statement."""
    folder = resources.files("solarfleet.plans") / "sql"
    if not folder.is_dir():
        return {}
    own = {f.name[:-4]: f.read_text() for f in sorted(folder.iterdir(), key=lambda p: p.name)
           if f.name.endswith(".sql")}
    return own | {name: own[other] for name, other in SHARED.items()}
