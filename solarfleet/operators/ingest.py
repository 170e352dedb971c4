"""From decoded messages to stored rows, and stored readings out again: readings,
dead letters, retention archive and keyed export records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.functions.common import iso_millis, ts_lit
from solarfleet.operators.telemetry import MEASURES, READING_COLUMNS


def ingest_telemetry(decoded: DataFrame) -> DataFrame:
    """One reading per valid telemetry message: id = seq, the payload's own device id,
    the decoded measures (NULL when missing) and ts = arrival time."""
    return (decoded.filter((F.col("kind") == "telemetry") & F.col("error_code").isNull())
            .select(F.col("seq").alias("id"), F.col("payload_device_id").alias("device_id"), *MEASURES,
                    F.col("received_at").alias("ts")))


def dead_letters(decoded: DataFrame) -> DataFrame:
    """One ``device_errors`` row per undecodable message, under the topic's device."""
    return (decoded.filter(F.col("error_code").isNotNull())
            .select(F.col("seq").alias("id"), "device_id", F.lit("message_processing").alias("error_type"),
                    F.col("error_code").alias("error_message"), F.col("received_at").alias("ts")))


def with_date(readings: DataFrame) -> DataFrame:
    """Readings with their UTC ``date`` partition column."""
    return readings.withColumn("date", F.to_date("ts"))


def archive_split(telemetry: DataFrame, cutoff) -> DataFrame:
    """Every reading with ``archived`` (ts strictly before the cutoff; NULL ts is live)
    and its archive ``month`` ('YYYY-MM', NULL when live)."""
    archived = F.coalesce(F.col("ts") < ts_lit(cutoff), F.lit(False))
    return telemetry.withColumn("archived", archived).withColumn(
        "month", F.when(archived, F.date_format("ts", "yyyy-MM")))


def export_telemetry(telemetry: DataFrame) -> DataFrame:
    """Keyed records for a message bus: key = device id, value = the reading as JSON
    (NULL measures left out, ts as ISO text with milliseconds)."""
    value = F.to_json(F.struct(F.col("id"), F.col("device_id"), *[F.col(m) for m in MEASURES],
                               iso_millis(F.col("ts")).alias("ts")))
    return telemetry.select(*READING_COLUMNS).select("id", F.col("device_id").alias("key"), value.alias("value"))
