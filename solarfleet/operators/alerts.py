"""Alerting: battery-critical candidates, cooldown de-duplication, the site-offline
sweep, alert resolution, recipient fan-out and notification rendering.

The two replays (battery cooldown and offline sweep) are recurrences over time. They
are computed for the whole fleet in one plan, without stepping a clock:

* battery cooldown -- a candidate fires if it is the device's first or at least one
  cooldown after the last *fired* alert. A gap of a full cooldown between candidates
  always fires, so candidates are cut into bursts at such gaps and each burst is
  folded over its time-sorted candidates;
* offline sweep -- sightings are reduced to outages (gaps between consecutive
  sightings) and each outage yields its alert ticks arithmetically.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarfleet.functions import battery as B
from solarfleet.functions.common import interval_micros, js_number_text, round_half_up, to_datetime
from solarfleet.functions.neighbours import fill_forward, with_neighbour_times
from solarfleet.session import shared_dir
from solarfleet.operators.battery import with_limits
from solarfleet.operators.liveness import offline_sites

BATTERY_CRITICAL = "battery_critical"
SITE_OFFLINE = "site_offline"
ALERT_COLUMNS = ["device_id", "site_id", "alert_type", "severity", "message", "detected_at"]
CANDIDATE_COLUMNS = ["reading_id", "device_id", "site_id", "site_name", "oem", "alert_type",
                     "severity", "message", "detected_at"]
FIRED_COLUMNS = ["reading_id", "device_id", "site_id", "alert_type", "severity", "message",
                 "detected_at"]


# ---------------------------------------------------------------- battery candidates

def battery_alert_candidates(telemetry: DataFrame, devices: DataFrame, sites: DataFrame,
                             configs: DataFrame) -> DataFrame:
    """Critical readings of devices assigned to a site, worded as battery-critical alerts.

    The message percentage is unclamped and rounded half up (17 V reads -9%); it is 0
    when the device's limits are equal. The voltage is printed as the shortest decimal.
    """
    assigned = devices.filter(F.col("site_id").isNotNull()).select("device_id", "site_id", "oem")
    readings = (telemetry.select(F.col("id").alias("reading_id"), "device_id", "battery_voltage", "ts")
                .filter(F.col("battery_voltage").isNotNull() & (F.col("battery_voltage") != 0))
                .join(assigned, "device_id"))
    limited = with_limits(readings, configs)
    v, lo, hi = F.col("battery_voltage"), F.col("min_voltage"), F.col("max_voltage")
    pct = B.battery_percentage(v, lo, hi)
    critical = limited.filter(B.battery_status(pct, F.col("critical_percentage"),
                                               F.col("warning_percentage")) == "critical")
    shown = F.when(hi == lo, F.lit(0)).otherwise(round_half_up(B.raw_percentage(v, lo, hi))).cast("bigint")
    message = F.concat(F.lit("Battery critical: "), shown.cast("string"), F.lit("% ("),
                       js_number_text(v), F.lit("V)"))
    names = sites.select("site_id", "site_name").dropDuplicates(["site_id"])
    return (critical.join(names, "site_id", "left")
            .select("reading_id", "device_id", "site_id", "site_name", "oem",
                    F.lit(BATTERY_CRITICAL).alias("alert_type"), F.lit("critical").alias("severity"),
                    message.alias("message"), F.col("ts").alias("detected_at")))


# ---------------------------------------------------------------- cooldown replay

def _fold_burst(items: Column) -> Column:
    """Fold a burst's sorted (time, free-again time) pairs into the times that fire.

    State is (time the device is free again, fired list). The first candidate of a
    burst always fires because it follows a gap of at least one cooldown.
    """
    init = F.struct(F.lit(None).cast("long").alias("free"), F.array().cast("array<long>").alias("fired"))

    def step(acc, x):
        fires = acc["free"].isNull() | (x["_t"] >= acc["free"])
        return F.struct(F.when(fires, x["_free"]).otherwise(acc["free"]).alias("free"),
                        F.when(fires, F.array_append(acc["fired"], x["_t"])).otherwise(acc["fired"]).alias("fired"))

    return F.aggregate(items, init, step, lambda acc: acc["fired"])


MAX_FOLD = 4096


def battery_alerts(candidates: DataFrame, cooldown="30 minutes",
                   resolutions: DataFrame | None = None, last_fired: DataFrame | None = None,
                   max_fold: int = MAX_FOLD) -> DataFrame:
    """Replay battery candidates through the per-device cooldown; return those that fire.

    Candidates are taken per device in (detected_at, reading_id) order. A candidate
    fires if it is the device's first or at least ``cooldown`` after the device's last
    fired alert -- not its last candidate: with 30 minutes, candidates at minutes 0,
    20, 30, 50 and 61 fire at 0, 30 and 61.

    A gap of a full cooldown always fires, so candidates are cut into bursts there.
    A burst of at most ``max_fold`` candidates is folded in one array expression; a
    longer one (a device critical for a long time) follows next-firing pointers by
    pointer doubling, in log-depth rounds of joins, so no burst is ever held by one
    task whole.

    ``resolutions`` (``alert_reading_id``, ``resolved_at``) optionally resolve fired
    alerts; a candidate after the resolution of the last fired alert fires at once.
    ``last_fired`` (``device_id``, ``detected_at``) continues a replay: each device's
    last alert fired earlier, older than all of ``candidates``.
    """
    cd = interval_micros(cooldown)
    c = candidates.select(*FIRED_COLUMNS).withColumn("_t", F.unix_micros("detected_at"))
    if last_fired is not None:
        # The earlier alert takes part as a device's first candidate (which fires) and
        # is dropped from the result.
        seeds = last_fired.select(
            F.lit(None).cast("long").alias("reading_id"), "device_id",
            *[F.lit(None).cast(candidates.schema[n].dataType).alias(n)
              for n in ("site_id", "alert_type", "severity", "message")],
            "detected_at").withColumn("_t", F.unix_micros("detected_at"))
        c = c.unionByName(seeds)
    # Equal times: only the first candidate of a time can fire (the next one is 0 later).
    first_of_time = Window.partitionBy("device_id", "_t").orderBy("reading_id")
    c = c.withColumn("_k", F.row_number().over(first_of_time)).filter(F.col("_k") == 1).drop("_k")
    # A fired alert frees its device again at the earlier of one cooldown later and its
    # resolution; a later candidate fires once that time has come.
    if resolutions is not None:
        res = resolutions.groupBy(F.col("alert_reading_id").alias("reading_id")).agg(
            F.min(F.unix_micros("resolved_at")).alias("_r"))
        c = c.join(res, "reading_id", "left")
    else:
        c = c.withColumn("_r", F.lit(None).cast("long"))
    c = c.withColumn("_free", F.greatest(F.least(F.col("_t") + F.lit(cd), F.coalesce("_r", F.col("_t") + F.lit(cd))),
                                         F.col("_t") + F.lit(1)))
    bucket = max(cd, 24 * 3600 * 1_000_000)
    timed = with_neighbour_times(c, ["device_id"], "detected_at", "reading_id", bucket, prev="_prev", nxt=None)
    starts = timed.withColumn("_start", F.when(F.col("_prev").isNull() | (F.col("_us") - F.col("_prev") >= cd),
                                                F.col("_us")))
    marked = fill_forward(starts, ["device_id"], "detected_at", "reading_id", "_start", bucket, "_burst")
    # Materialised once in the shared checkpoint folder: four branches read it.
    shared_dir(c.sparkSession)
    marked = marked.drop("_prev", "_start", "_us").checkpoint()
    sizes = marked.groupBy("device_id", "_burst").agg(F.count(F.lit(1)).alias("_n"))
    small = sizes.filter(F.col("_n") <= max_fold).select("device_id", "_burst")
    folded = (marked.join(small, ["device_id", "_burst"], "left_semi")
              .groupBy("device_id", "_burst")
              .agg(F.array_sort(F.collect_list(F.struct("_t", "_free"))).alias("_times"))
              .select("device_id", "_burst", F.explode(_fold_burst(F.col("_times"))).alias("_t")))
    fired_small = marked.join(folded, ["device_id", "_burst", "_t"], "left_semi")
    large = marked.join(sizes.filter(F.col("_n") > max_fold).select("device_id", "_burst"),
                        ["device_id", "_burst"], "left_semi")
    fired_large = _chain_fires(large, cd)
    fired = fired_small.select(*FIRED_COLUMNS).unionByName(fired_large.select(*FIRED_COLUMNS))
    return fired.filter(F.col("reading_id").isNotNull()).select(*FIRED_COLUMNS)


def next_resolutions(candidates: DataFrame, alerts: DataFrame, cooldown) -> DataFrame:
    """For each candidate, when its device's next battery alert is resolved after it.

    ``(alert_reading_id, resolved_at)``, as :func:`battery_alerts` takes it. Resolutions a
    cooldown later or more make no difference and may be missing. Rows are compared within
    spans of one cooldown per device, never over a whole device.
    """
    span = interval_micros(cooldown)
    at = F.unix_micros("resolved_at")
    resolved = (alerts.filter((F.col("alert_type") == BATTERY_CRITICAL) & F.col("is_resolved") & at.isNotNull())
                .select(F.lit(None).cast("long").alias("reading_id"), "device_id", at.alias("_t"), at.alias("_r"))
                .distinct().withColumn("_span", F.floor(F.col("_t") / span)))
    rows = candidates.select("reading_id", "device_id", F.unix_micros("detected_at").alias("_t"),
                             F.lit(None).cast("long").alias("_r")).withColumn("_span", F.floor(F.col("_t") / span))
    later = Window.partitionBy("device_id", "_span").orderBy("_t").rangeBetween(1, Window.unboundedFollowing)
    own = rows.unionByName(resolved).withColumn("_own", F.min("_r").over(later)).filter("reading_id is not null")
    following = resolved.groupBy("device_id", (F.col("_span") - 1).alias("_span")).agg(F.min("_r").alias("_following"))
    return (own.join(following, ["device_id", "_span"], "left")
            .select(F.col("reading_id").alias("alert_reading_id"),
                    F.timestamp_micros(F.coalesce("_own", "_following")).alias("resolved_at"))
            .filter("resolved_at is not null"))


def _chain_fires(c: DataFrame, cd: int) -> DataFrame:
    """Fired candidates of long bursts by pointer doubling.

    Each candidate points to the one that fires next if it fires: the first candidate
    of its burst at least one cooldown later. With buckets one cooldown wide, that
    candidate lies in the next bucket (found by a window over that bucket alone) or is
    the first candidate of a later non-empty bucket (from a per-bucket summary). The
    fired set is the chain from each burst's first candidate: after round k it holds
    the first 2^k links, and the jump table squares itself each round.
    """
    if not c.take(1):
        return c.drop("_burst")
    shared_dir(c.sparkSession)  # checkpoints go to the shared folder
    node = F.struct(F.col("_t").alias("t"), F.col("reading_id").alias("i"))
    nodes = c.select("device_id", "_burst", "_t", "_free", "reading_id", node.alias("_node"),
                     F.floor(F.col("_t") / F.lit(cd)).alias("_b"))
    # Probes: candidate c asks for the first candidate at or after the time its device
    # is free again (after c, at most one cooldown later): in c's bucket or the next.
    probes = nodes.select("device_id", "_burst", F.floor(F.col("_free") / F.lit(cd)).alias("_b"),
                          F.col("_free").alias("_at"), F.lit(0).alias("_kind"),
                          F.col("_node").alias("_from"), F.lit(None).alias("_cand"))
    cands = nodes.select("device_id", "_burst", "_b", F.col("_t").alias("_at"), F.lit(1).alias("_kind"),
                         F.lit(None).cast(probes.schema["_from"].dataType).alias("_from"),
                         F.col("_node").alias("_cand"))
    desc = (Window.partitionBy("device_id", "_burst", "_b")
            .orderBy(F.col("_at").desc(), F.col("_kind").desc(), F.col("_cand.i").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (probes.unionByName(cands)
              .withColumn("_hit", F.last("_cand", ignorenulls=True).over(desc))
              .filter(F.col("_kind") == 0)
              .select("device_id", "_burst", F.col("_b").alias("_target"), "_from", "_hit"))
    firsts = nodes.groupBy("device_id", "_burst", "_b").agg(F.min("_node").alias("_first"))
    later = Window.partitionBy("device_id", "_burst").orderBy("_b")
    firsts = firsts.select("device_id", "_burst", "_b", F.lead("_first").over(later).alias("_next_first"))
    # No hit in the target bucket: the first candidate of the next non-empty bucket
    # after the target (or after the probe's own bucket when the target is empty).
    after_target = firsts.select("device_id", "_burst", F.col("_b").alias("_target"),
                                 F.col("_next_first").alias("_after_target"), F.lit(True).alias("_target_seen"))
    # An empty target bucket can only be the one after the probe's own (non-empty) one.
    after_own = firsts.select("device_id", "_burst", (F.col("_b") + 1).alias("_target"),
                              F.col("_next_first").alias("_after_own"))
    jumps = (within.join(after_target, ["device_id", "_burst", "_target"], "left")
             .join(after_own, ["device_id", "_burst", "_target"], "left")
             .select("device_id", F.col("_from.t").alias("_id"),
                     F.coalesce("_hit", F.when(F.col("_target_seen"), F.col("_after_target"))
                                .otherwise(F.col("_after_own")))["t"].alias("_to")))
    # A node is (device_id, time): after removing equal-time repeats it is unique.
    jumps = jumps.checkpoint()
    reached = c.groupBy("device_id", "_burst").agg(F.min("_t").alias("_id")).select("device_id", "_id").checkpoint()
    while True:
        # reached holds the first 2^k links of every chain; one jump of 2^k adds the next 2^k.
        step = (reached.join(jumps, ["device_id", "_id"]).filter(F.col("_to").isNotNull())
                .select("device_id", F.col("_to").alias("_id")).checkpoint())
        if not step.take(1):
            break
        reached = reached.unionByName(step).checkpoint()
        jumps = (jumps.alias("a").join(jumps.alias("b"), (F.col("a.device_id") == F.col("b.device_id"))
                                       & (F.col("a._to") == F.col("b._id")), "left")
                 .select(F.col("a.device_id").alias("device_id"), F.col("a._id").alias("_id"),
                         F.col("b._to").alias("_to")).checkpoint())
    return c.join(reached.withColumnRenamed("_id", "_t"), ["device_id", "_t"], "left_semi").drop("_burst")


# ---------------------------------------------------------------- offline sweep

def site_sightings(telemetry: DataFrame, devices: DataFrame) -> DataFrame:
    """(site_id, ts) of readings of registered devices that belong to a site."""
    assigned = devices.filter(F.col("site_id").isNotNull()).select("device_id", "site_id")
    return telemetry.select("device_id", "ts").filter(F.col("ts").isNotNull()).join(
        assigned, "device_id").select("site_id", "ts")


def site_offline_alerts(sites: DataFrame, sightings: DataFrame, start, end, minutes: float = 60,
                        tick="1 minute", cooldown="1 hour") -> DataFrame:
    """Replay the periodic offline sweep over ``[start, end]`` and list its alerts.

    At each tick ``t = start + k * tick`` a site qualifies when its latest sighting at
    or before ``t`` is missing or older than ``t - minutes``; it fires when it
    qualifies and has not fired, or fired at least ``cooldown`` ago.

    Sightings are first reduced per site and ``minutes``-wide bucket to the earliest
    and latest time (no outage fits inside a bucket), a partial aggregate that a busy
    site cannot skew. Consecutive buckets then give the outages, each outage gives a
    range of qualifying ticks, and a fold over a site's outages (at most one per
    bucket) carries the cooldown from one outage to the next.
    """
    t0 = to_datetime(start)
    t1 = to_datetime(end)
    s_us = int((t0 - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    tick_us = interval_micros(tick)
    span_ticks = int((t1 - t0) / dt.timedelta(microseconds=1)) // tick_us
    m_us = interval_micros(dt.timedelta(minutes=minutes))
    cd_us = interval_micros(cooldown)
    step_ticks = -(-cd_us // tick_us)

    seen = (sightings.filter(F.col("ts") <= F.lit(t1))
            .withColumn("_us", F.unix_micros("ts"))
            .groupBy("site_id", F.floor(F.col("_us") / F.lit(m_us)).alias("_b"))
            .agg(F.min("_us").alias("_first"), F.max("_us").alias("_last")))
    order = Window.partitionBy("site_id").orderBy("_b")
    gaps = seen.select("site_id", F.lag("_last").over(order).alias("_s"), F.col("_first").alias("_e"))
    tails = seen.groupBy("site_id").agg(F.max("_last").alias("_s")).withColumn(
        "_e", F.lit(None).cast("long"))
    outages = gaps.unionByName(tails)
    never = sites.select("site_id").join(seen.select("site_id").distinct(), "site_id", "left_anti")
    outages = outages.unionByName(never.select("site_id", F.lit(None).cast("long").alias("_s"),
                                               F.lit(None).cast("long").alias("_e")))
    # Qualifying ticks of an outage (s, e): s + minutes < t < e, clipped to [0, span].
    k_lo = F.when(F.col("_s").isNull(), F.lit(0)).otherwise(
        F.greatest(F.lit(0), F.floor((F.col("_s") + m_us - s_us) / F.lit(tick_us)) + 1))
    k_hi = F.when(F.col("_e").isNull(), F.lit(span_ticks)).otherwise(
        F.least(F.lit(span_ticks), F.ceil((F.col("_e") - s_us) / F.lit(tick_us)) - 1))
    ranges = (outages.select("site_id", "_s", k_lo.cast("long").alias("_lo"), k_hi.cast("long").alias("_hi"))
              .filter(F.col("_lo") <= F.col("_hi")))
    per_site = ranges.groupBy("site_id").agg(
        F.array_sort(F.collect_list(F.struct("_lo", "_hi", "_s"))).alias("_o"))

    init = F.struct(F.lit(None).cast("long").alias("last"),
                    F.array().cast("array<struct<a:long,b:long,s:long>>").alias("runs"))

    def step(acc, o):
        # First firing tick of this outage given the previous firing.
        due = F.when(acc["last"].isNull(), o["_lo"]).otherwise(
            F.greatest(o["_lo"], acc["last"] + F.lit(step_ticks)))
        fires = due <= o["_hi"]
        last_fire = due + F.floor((o["_hi"] - due) / F.lit(step_ticks)).cast("long") * step_ticks
        return F.struct(
            F.when(fires, last_fire).otherwise(acc["last"]).alias("last"),
            F.when(fires, F.array_append(acc["runs"], F.struct(due.alias("a"), o["_hi"].alias("b"),
                                                                o["_s"].alias("s"))))
            .otherwise(acc["runs"]).alias("runs"))

    runs = per_site.select("site_id", F.explode(F.aggregate("_o", init, step, lambda a: a["runs"])).alias("r"))
    fires = runs.select("site_id", F.col("r.s").alias("_s"),
                        F.explode(F.sequence(F.col("r.a"), F.col("r.b"), F.lit(step_ticks).cast("long"))).alias("_k"))
    return fires.select(
        "site_id",
        F.timestamp_micros(F.lit(s_us) + F.col("_k") * tick_us).alias("fired_at"),
        F.timestamp_micros("_s").alias("last_seen"))


# ---------------------------------------------------------------- one alerting step

def raise_alerts(battery_candidates: DataFrame, sites: DataFrame, devices: DataFrame,
                 alerts: DataFrame, as_of, battery_window="1 hour", battery_cooldown="30 minutes",
                 offline_minutes: float = 60, offline_cooldown="1 hour") -> DataFrame:
    """One alerting step at ``as_of``: new battery and offline alerts not suppressed by a
    recent open alert of the same type and key.

    Battery: each device's newest candidate of the last ``battery_window``, dropped if
    an open battery alert of the device is younger than the cooldown at its time.
    Offline: every site offline at ``as_of``, dropped if an open offline alert of the
    site is younger than the cooldown. NULL ``is_resolved`` never suppresses.
    """
    now = to_datetime(as_of)
    win_lo = now - dt.timedelta(microseconds=interval_micros(battery_window))
    recent = battery_candidates.filter((F.col("detected_at") > F.lit(win_lo)) &
                                       (F.col("detected_at") <= F.lit(now)))
    newest = Window.partitionBy("device_id").orderBy(F.col("detected_at").desc(), F.col("reading_id").desc())
    battery = (recent.withColumn("_r", F.row_number().over(newest)).filter("_r = 1")
               .select(*ALERT_COLUMNS))
    open_alerts = alerts.filter(F.col("is_resolved") == F.lit(False))
    open_battery = open_alerts.filter(F.col("alert_type") == BATTERY_CRITICAL).select(
        F.col("device_id").alias("_dev"), F.col("detected_at").alias("_at"))
    b_us = interval_micros(battery_cooldown)
    battery = battery.join(
        open_battery,
        (battery["device_id"] == open_battery["_dev"]) &
        (F.unix_micros(open_battery["_at"]) > F.unix_micros(battery["detected_at"]) - F.lit(b_us)),
        "left_anti")
    text = f"Site offline - no data received for over {_minutes_text(offline_minutes)} minutes"
    offline = offline_sites(sites, devices, now, offline_minutes).select(
        F.lit(None).cast("string").alias("device_id"), "site_id", F.lit(SITE_OFFLINE).alias("alert_type"),
        F.lit("critical").alias("severity"), F.lit(text).alias("message"), F.lit(now).alias("detected_at"))
    open_offline = open_alerts.filter(
        (F.col("alert_type") == SITE_OFFLINE) &
        (F.col("detected_at") > F.lit(now - dt.timedelta(microseconds=interval_micros(offline_cooldown))))
    ).select(F.col("site_id").alias("_site"))
    offline = offline.join(open_offline, offline["site_id"] == open_offline["_site"], "left_anti")
    return battery.unionByName(offline)


def _minutes_text(minutes: float) -> str:
    return str(int(minutes)) if float(minutes).is_integer() else str(minutes)


# ---------------------------------------------------------------- resolution

RESOLVE_PATH = r"^/api/alerts/([0-9]+)/resolve$"


def resolve_requests(requests: DataFrame) -> DataFrame:
    """(alert_id, resolved_at) of successful resolve requests in an API request log."""
    return (requests.filter((F.col("method") == "POST") & (F.col("status_code") == 200) &
                            F.col("path").rlike(RESOLVE_PATH))
            .select(F.regexp_extract("path", RESOLVE_PATH, 1).try_cast("bigint").alias("alert_id"),
                    F.col("ts").alias("resolved_at"), "request_id")
            .filter(F.col("alert_id").isNotNull()))


def resolve_alerts(alerts: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Alerts with ``is_resolved`` true and ``resolved_at`` the latest resolution time for
    every alert that has one; other alerts and unknown ids change nothing."""
    latest = resolutions.groupBy("alert_id").agg(F.max("resolved_at").alias("_res"))
    joined = alerts.join(latest, alerts["id"] == latest["alert_id"], "left")
    hit = F.col("alert_id").isNotNull()
    return joined.select(
        "id", "device_id", "site_id", "alert_type", "severity", "message",
        F.when(hit, F.lit(True)).otherwise(F.col("is_resolved")).alias("is_resolved"),
        "detected_at",
        F.when(hit, F.col("_res")).otherwise(F.col("resolved_at")).alias("resolved_at"))


# ---------------------------------------------------------------- recipients

_BLANKS = r"(?U)^[\s\x{FEFF}]+|[\s\x{FEFF}]+$"


def subscriptions(subscribers: DataFrame) -> DataFrame:
    """Distinct (alert_type, trimmed email) of active subscriptions; blanks dropped."""
    email = F.regexp_replace(F.col("email"), _BLANKS, "")
    return (subscribers.filter(F.col("is_active") == F.lit(True))
            .select("alert_type", email.alias("email"))
            .filter(F.col("email") != "").dropDuplicates())


def active_subscribers(subscribers: DataFrame, alert_type: str | None = None) -> DataFrame:
    """Active subscription rows (``is_active`` true; NULL is inactive), verbatim.

    Given an ``alert_type``, only rows of that type or of 'all' (exact text), as the
    recipients of such an alert; repeated (type, address) rows are kept.
    """
    rows = subscribers.filter(F.col("is_active") == F.lit(True))
    if alert_type is not None:
        rows = rows.filter(F.col("alert_type").isin(alert_type, "all"))
    return rows.select("id", "alert_type", "email")


def alert_recipients(alerts: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Distinct recipients of every alert: active subscribers of its type or of 'all'.

    Each alert looks up the subscriptions under its own type and under 'all'.
    """
    subs = subscriptions(subscribers).withColumnRenamed("alert_type", "_key")
    keyed = alerts.select(F.col("id").alias("alert_id"),
                          F.explode(F.array(F.col("alert_type"), F.lit("all"))).alias("_key"))
    return keyed.join(subs, "_key").select("alert_id", "email").dropDuplicates()


# ---------------------------------------------------------------- notifications

def _html_escape(col: Column) -> Column:
    out = col
    for ch, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def _html_line(label: str, col: Column) -> Column:
    """An e-mail body line, or nothing when the value is NULL."""
    return F.when(col.isNotNull(), F.concat(F.lit(f"<p><b>{label}:</b> "), _html_escape(col),
                                            F.lit("</p>"))).otherwise(F.lit(""))


def notification_outbox(alerts: DataFrame, recipients: DataFrame, sites: DataFrame,
                        devices: DataFrame) -> DataFrame:
    """Render alerts into outbox rows: one 'log' row per alert, and one 'email' and one
    'webhook' row per alert and recipient.

    Log text: ``[TYPE] SEVERITY: message``. E-mail: a subject with severity, title and
    site name, and an HTML body (values escaped) with optional device and vendor lines.
    Webhook: a JSON document of type, severity, timestamp, site, message, device and
    vendor (NULL fields left out). ``timestamp`` is the alert's detection time.
    """
    names = sites.select("site_id", "site_name").dropDuplicates(["site_id"])
    vendors = devices.select("device_id", F.col("oem").alias("_device_oem")).dropDuplicates(["device_id"])
    a = (alerts.join(names, "site_id", "left").join(vendors, "device_id", "left")
         .select(F.col("id").alias("alert_id"), "alert_type", "severity", "message", "site_id",
                 "site_name", "device_id", F.col("_device_oem").alias("oem"), "detected_at"))
    sev = F.upper(F.coalesce(F.col("severity"), F.lit("warning")))
    title = F.initcap(F.replace("alert_type", F.lit("_"), F.lit(" ")))
    log_text = F.format_string("[%s] %s: %s", F.upper("alert_type"), sev, F.coalesce("message", F.lit("")))
    log_rows = a.select("alert_id", F.lit("log").alias("channel"), F.lit(None).cast("string").alias("recipient"),
                        F.lit(None).cast("string").alias("subject"), log_text.alias("body"))
    subject = F.format_string("[%s] %s - %s", sev, title, F.coalesce("site_name", F.lit("")))
    html = F.concat(
        F.lit("<html><body><h2>"), title, F.lit(" Alert</h2>"),
        F.lit("<p><b>Severity:</b> "), sev, F.lit("</p>"),
        _html_line("Site", F.col("site_name")), _html_line("Device", F.col("device_id")),
        _html_line("OEM", F.col("oem")), _html_line("Message", F.col("message")),
        F.lit("<p><b>Time:</b> "), F.date_format("detected_at", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"), F.lit("</p>"),
        F.lit("</body></html>"))
    webhook = F.to_json(F.struct(
        F.col("alert_type").alias("type"), F.col("severity").alias("severity"),
        F.date_format("detected_at", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("timestamp"),
        F.col("site_id").alias("siteId"), F.col("site_name").alias("siteName"),
        F.col("message").alias("message"), F.col("device_id").alias("deviceId"), F.col("oem").alias("oem")))
    fan = a.join(recipients.withColumnRenamed("email", "recipient"), "alert_id")
    email_rows = fan.select("alert_id", F.lit("email").alias("channel"), "recipient",
                            subject.alias("subject"), html.alias("body"))
    hook_rows = fan.select("alert_id", F.lit("webhook").alias("channel"), "recipient",
                           F.lit(None).cast("string").alias("subject"), webhook.alias("body"))
    return log_rows.unionByName(email_rows).unionByName(hook_rows)
