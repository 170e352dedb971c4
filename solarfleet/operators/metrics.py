"""Alert rules over scraped metric samples: sustained gauge thresholds and counter
rates that allow for counter resets.

A rule is a row ``(rule_name, metric, op, threshold, hold, severity)``; the stock
rules are below. Rules are a short list, broadcast to the samples after a size check. Windows are
partitioned by series -- a series is one metric of one labelled source over a few
hours -- never by metric alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarfleet.functions.common import interval_micros

# Stock gauge rules: name, metric, comparison, threshold, hold time, severity.
GAUGE_RULES = [
    ("DeviceHighTemperature", "device_temperature", ">", 50.0, "5 minutes", "warning"),
    ("DeviceLowBatteryVoltage", "battery_voltage", "<", 18.0, "5 minutes", "critical"),
    ("DatabaseConnectionPoolExhausted", "pg_stat_activity_count", ">", 25.0, "2 minutes", "warning"),
    ("TelemetryQueueBacklog", "mqtt_queue_length", ">", 10000.0, "5 minutes", "warning"),
]

# Stock counter rules: name, counter metric, measured quantity over a window, status-label
# pattern (or None), comparison, threshold, hold time, severity.
COUNTER_RULES = [
    ("APIHighErrorRate", "http_requests_total", "rate", "5 minutes", r"^5[0-9]{2}$", ">", 0.05,
     "2 minutes", "critical"),
    ("DeviceOffline", "device_offline_duration_seconds", "increase", "10 minutes", None, ">", 600.0,
     "10 minutes", "warning"),
]

EPISODE_COLUMNS = ["rule_name", "series", "start", "fired_at", "end", "severity"]


def gauge_rules_frame(spark: SparkSession, rules=GAUGE_RULES) -> DataFrame:
    rows = [(n, m, op, float(t), interval_micros(h), s) for n, m, op, t, h, s in rules]
    return spark.createDataFrame(
        rows, "rule_name string, metric string, op string, threshold double, hold_us long, severity string")


def _compare(value: Column, op: Column, threshold: Column) -> Column:
    return (F.when(op == ">", value > threshold).when(op == "<", value < threshold)
            .when(op == ">=", value >= threshold).when(op == "<=", value <= threshold)
            .otherwise(F.lit(False)))


def breach_episodes(samples: DataFrame, max_gap="5 minutes") -> DataFrame:
    """Firing episodes from evaluated samples.

    Input columns: rule_name, series, ts, breach (boolean, NULL = not breaching),
    hold_us, severity. Per (rule, series) in ts order, a run is a maximal sequence of
    consecutive breaching samples with no gap over ``max_gap`` between neighbours. A run
    fires if it lasts at least the hold time; ``fired_at`` is its first sample at least
    the hold time after its start.
    """
    gap_us = interval_micros(max_gap)
    order = Window.partitionBy("rule_name", "series").orderBy("ts")
    s = samples.withColumn("_us", F.unix_micros("ts")).withColumn("_b", F.coalesce("breach", F.lit(False)))
    prev_b = F.lag("_b").over(order)
    prev_us = F.lag("_us").over(order)
    starts = s.withColumn("_start", F.when(F.col("_b") & (
        prev_b.isNull() | ~prev_b | (F.col("_us") - prev_us > gap_us)), 1).otherwise(0))
    runs = (starts.withColumn("_run", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .filter(F.col("_b")))
    run_start = F.min("_us").over(Window.partitionBy("rule_name", "series", "_run"))
    marked = runs.withColumn("_first", run_start)
    episodes = marked.groupBy("rule_name", "series", "_run").agg(
        F.min("_us").alias("_s"), F.max("_us").alias("_e"),
        F.min(F.when(F.col("_us") - F.col("_first") >= F.col("hold_us"), F.col("_us"))).alias("_f"),
        F.first("severity").alias("severity"), F.first("hold_us").alias("hold_us"))
    return (episodes.filter(F.col("_e") - F.col("_s") >= F.col("hold_us"))
            .select("rule_name", "series", F.timestamp_micros("_s").alias("start"),
                    F.timestamp_micros("_f").alias("fired_at"), F.timestamp_micros("_e").alias("end"),
                    "severity"))


def sustained_threshold(metrics: DataFrame, rules: DataFrame, max_gap="5 minutes") -> DataFrame:
    """Episodes where a gauge series breaches a rule without a break for its hold time."""
    evaluated = metrics.select("metric", "series", "ts", "value").join(rules, "metric")
    evaluated = evaluated.withColumn("breach", _compare(F.col("value"), F.col("op"), F.col("threshold")))
    return breach_episodes(evaluated.select("rule_name", "series", "ts", "breach", "hold_us", "severity"),
                           max_gap)


def counter_rate(metrics: DataFrame, window="5 minutes", metric_names=None,
                 label_filter: tuple[str, str] | None = None) -> DataFrame:
    """Trailing increase and per-second rate of counter series, allowing for resets.

    Per series in ts order each sample after the first ends a step: the difference
    from the previous sample, or the sample itself after a drop (a reset). ``increase``
    at t sums the steps ending in ``(t - window, t]``; ``rate`` is increase per second of
    the window. No extrapolation. ``label_filter`` = (label, regex) keeps series whose
    label matches.
    """
    w_us = interval_micros(window)
    df = metrics.filter(F.col("value").isNotNull())
    if metric_names is not None:
        df = df.filter(F.col("metric").isin(list(metric_names)))
    if label_filter is not None:
        label, pattern = label_filter
        df = df.filter(F.coalesce(F.col("labels")[label].rlike(pattern), F.lit(False)))
    df = df.select("series", "ts", "value", F.unix_micros("ts").alias("_us"))
    order = Window.partitionBy("series").orderBy("_us")
    prev = F.lag("value").over(order)
    stepped = df.withColumn("_step", F.when(prev.isNull(), F.lit(0.0))
                            .when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value")))
    trailing = Window.partitionBy("series").orderBy("_us").rangeBetween(-(w_us - 1), 0)
    return stepped.select("series", "ts", F.sum("_step").over(trailing).alias("increase")).withColumn(
        "rate", F.col("increase") / F.lit(w_us / 1e6))


COUNTER_METRICS = ("http_requests_total", "device_offline_duration_seconds")


def counter_rule_episodes(metrics: DataFrame, rules=COUNTER_RULES, max_gap="5 minutes") -> DataFrame:
    """Episodes of counter rules: a rate or increase over a window compared with a
    threshold, with the same run and hold rules as gauges."""
    out = None
    for name, metric, quantity, window, status_re, op, threshold, hold, severity in rules:
        label = ("status", status_re) if status_re else None
        rated = counter_rate(metrics, window, [metric], label)
        value = F.col(quantity)
        evaluated = rated.select(
            F.lit(name).alias("rule_name"), "series", "ts",
            _compare(value, F.lit(op), F.lit(float(threshold))).alias("breach"),
            F.lit(interval_micros(hold)).alias("hold_us"), F.lit(severity).alias("severity"))
        ep = breach_episodes(evaluated, max_gap)
        out = ep if out is None else out.unionByName(ep)
    return out


def metric_alerts(metrics: DataFrame, gauge_rules: DataFrame, max_gap="5 minutes") -> DataFrame:
    """All firing episodes of the stock gauge and counter rules."""
    return sustained_threshold(metrics, gauge_rules, max_gap).unionByName(
        counter_rule_episodes(metrics, max_gap=max_gap))
