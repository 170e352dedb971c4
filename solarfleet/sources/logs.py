"""Service log lines: JSON objects, one per line, routed to daily buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarfleet.functions.common import ISO_MILLIS
from solarfleet.functions.json import parse_object

LOG_LINE_SCHEMA = "request_id bigint, time bigint, method string, path string, status int"


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Log files as text, one row per line (column ``value``)."""
    return spark.read.text(path)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON log lines (column ``value``), stamp each with its time as millisecond
    ISO text and route it to its UTC ``yyyy.MM.dd`` bucket. Lines that are not JSON
    objects are dropped."""
    parsed = lines.select(F.from_json("value", LOG_LINE_SCHEMA, {"mode": "PERMISSIVE"}).alias("j"),
                          F.col("value")).filter(parse_object(F.col("value")).isNotNull())
    at = F.timestamp_millis(F.col("j.time"))
    return parsed.select(F.col("j.request_id").alias("request_id"),
                         F.date_format(at, ISO_MILLIS).alias("timestamp_text"),
                         F.date_format(at, "yyyy.MM.dd").alias("bucket"),
                         F.col("j.method").alias("method"), F.col("j.path").alias("path"),
                         F.col("j.status").alias("status"))


def write_log_buckets(parsed: DataFrame, path: str) -> None:
    """Write parsed lines into one folder per daily bucket."""
    parsed.write.mode("errorifexists").partitionBy("bucket").json(path)
