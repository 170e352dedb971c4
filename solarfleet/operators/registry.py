"""Registry merges: a snapshot plus change rows gives the next snapshot.

Each merge equals applying the changes one at a time in time order, but it runs as
a set operation: the changes are reduced per key and per column -- "the latest
change that writes this column". Messages are first reduced to the first and last order
code of each distinct set of texts, of which a device has few; Spark does that in a hash
table, without sorting the log, and inside every task before the shuffle, so a device
that sends a large share of all messages is no burden. Only these few rows are compared
with their texts. The reduced changes then meet the snapshot in one full outer join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarfleet.functions.json import nonempty_text, number_field, parse_object, text_field
from solarfleet.functions.ordering import code_number, code_time, order_code

SITE_COLUMNS = ["id", "site_id", "site_name", "oem", "location", "capacity_kw", "status", "last_seen",
                "created_at", "updated_at"]
DEVICE_COLUMNS = ["device_id", "site_id", "device_type", "oem", "model", "status", "last_seen",
                  "created_at"]
CONFIG_COLUMNS = ["device_id", "battery_type", "battery_capacity_kwh", "min_voltage", "max_voltage",
                  "critical_percentage", "warning_percentage", "created_at", "updated_at"]
CONFIG_SETTINGS = ["battery_type", "battery_capacity_kwh", "min_voltage", "max_voltage",
                   "critical_percentage", "warning_percentage"]

ACCEPTED = (200, 201)
SITE_EDIT_PATHS = ("/api/sites", "/api/clients")
BATTERY_PATH = r"^/api/devices/([^/]+)/battery-config$"
SUBSCRIBERS_PATH = "/api/alerts/subscribers"


def natural_id(*cols: Column) -> Column:
    """A stable positive 60-bit id from a natural key (first 15 hex digits of its md5)."""
    return F.conv(F.substring(F.md5(F.concat_ws("\u0001", *cols)), 1, 15), 16, 10).cast("long")


def _accepted(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("status_code").isin(*ACCEPTED))


# ---------------------------------------------------------------- sites

def site_edits(requests: DataFrame) -> DataFrame:
    """Site upsert requests with their parsed body.

    ``valid`` is false when the body is not a JSON object or lacks a non-empty text
    site_id, site_name or oem. capacity_kw must be a JSON number, location a string.
    """
    edits = _accepted(requests).filter((F.col("method") == "POST") & F.col("path").isin(*SITE_EDIT_PATHS))
    v = parse_object(F.col("body"))
    parsed = edits.select("request_id", "ts", v.alias("_v"))
    v = F.col("_v")
    sid, name, oem = nonempty_text(v, "site_id"), nonempty_text(v, "site_name"), nonempty_text(v, "oem")
    return parsed.select(
        "request_id", "ts",
        text_field(v, "site_id").alias("site_id"), name.alias("site_name"), oem.alias("oem"),
        text_field(v, "location").alias("location"), number_field(v, "capacity_kw").alias("capacity_kw"),
        (sid.isNotNull() & name.isNotNull() & oem.isNotNull()).alias("valid"))


def _change_order(t: Column, src: int, i: Column) -> Column:
    """Ordering struct of a change: time, source (requests before messages), then id."""
    return F.struct(t.alias("t"), F.lit(src).alias("src"), i.alias("i"))


def site_changes(edits: DataFrame, decoded: DataFrame) -> DataFrame:
    """Site changes reduced per site_id, in a form that combines across batches.

    Columns hold ``max`` / ``min`` of structs that start with the change order
    (time, source, id): ``_names`` (last name and vendor), ``_edit`` (last edit's
    location, capacity and time), ``_created`` (first change) and ``_seen`` (last valid
    telemetry naming the site).
    """
    edit_order = _change_order(F.col("ts"), 0, F.col("request_id"))
    ok_edits = edits.filter("valid").select(
        "site_id", edit_order.alias("_first"), edit_order.alias("_last"),
        F.col("site_name"), F.col("oem"), F.col("location"), F.col("capacity_kw"),
        F.lit(True).alias("_edit"), F.lit(True).alias("_change"), F.lit(False).alias("_sighting"))
    telemetry = decoded.filter((F.col("kind") == "telemetry") & F.col("error_code").isNull()
                               & (F.col("site_id") != ""))
    full = F.coalesce((F.col("site_name") != "") & (F.col("oem") != ""), F.lit(False))
    tel = _first_and_last(telemetry.select(
        "site_id", F.when(full, F.col("site_name")).alias("site_name"), F.when(full, F.col("oem")).alias("oem"),
        order_code(F.col("received_at"), F.col("seq")).alias("_code")))
    tel = tel.select(
        "site_id", *[_change_order(code_time(F.col(c)), 1, code_number(F.col(c))).alias(c) for c in ("_first", "_last")],
        "site_name", "oem", F.lit(None).cast("string").alias("location"),
        F.lit(None).cast("double").alias("capacity_kw"),
        F.lit(False).alias("_edit"), F.col("site_name").isNotNull().alias("_change"), F.lit(True).alias("_sighting"))
    rows = ok_edits.unionByName(tel)
    last = F.col("_last").alias("_o")
    return rows.groupBy("site_id").agg(
        F.max(F.when(F.col("_change"), F.struct(last, "site_name", "oem"))).alias("_names"),
        F.max(F.when(F.col("_edit"), F.struct(last, "location", "capacity_kw"))).alias("_edit"),
        F.min(F.when(F.col("_change"), F.col("_first"))).alias("_created"),
        F.max(F.when(F.col("_sighting"), F.col("_last"))).alias("_seen"))


def _first_and_last(coded: DataFrame) -> DataFrame:
    """The smallest and largest ``_code`` of each distinct set of the other columns."""
    texts = [c for c in coded.columns if c != "_code"]
    return coded.groupBy(*texts).agg(F.min("_code").alias("_first"), F.max("_code").alias("_last"))


def combine_site_changes(changes: DataFrame) -> DataFrame:
    """Reduced site changes of several batches as one (the order fields decide). A batch that
    is in ``changes`` twice counts once."""
    return changes.groupBy("site_id").agg(
        F.max("_names").alias("_names"), F.max("_edit").alias("_edit"),
        F.min("_created").alias("_created"), F.max("_seen").alias("_seen"))


def apply_site_changes(sites: DataFrame, changes: DataFrame) -> DataFrame:
    """The site snapshot after reduced changes.

    A site created by a change counts as sighted only by telemetry at or after its
    creation (a reading earlier in time order met no site to update).
    """
    known = sites.select(*SITE_COLUMNS).withColumn("_stored", F.lit(True))
    merged = known.join(changes, "site_id", "full_outer")
    stored = F.col("_stored").isNotNull()
    created = F.col("_created").isNotNull()
    alive = F.col("_seen").isNotNull() & (stored | (created & (F.col("_seen") >= F.col("_created"))))
    has_edit = F.col("_edit").isNotNull()
    out = merged.filter(stored | created).select(
        F.when(stored, F.col("id")).otherwise(natural_id(F.lit("site"), F.col("site_id"))).alias("id"),
        "site_id",
        F.coalesce(F.col("_names.site_name"), F.col("site_name")).alias("site_name"),
        F.coalesce(F.col("_names.oem"), F.col("oem")).alias("oem"),
        F.when(has_edit, F.col("_edit.location")).otherwise(F.col("location")).alias("location"),
        F.when(has_edit, F.col("_edit.capacity_kw")).otherwise(F.col("capacity_kw")).alias("capacity_kw"),
        F.when(alive, F.lit("ok")).when(stored, F.col("status")).otherwise(F.lit("offline")).alias("status"),
        F.when(alive, F.col("_seen.t")).otherwise(F.col("last_seen")).alias("last_seen"),
        F.when(stored, F.col("created_at")).otherwise(F.col("_created.t")).alias("created_at"),
        F.when(has_edit, F.col("_edit._o.t")).otherwise(F.col("updated_at")).alias("updated_at"))
    return out


def merge_sites(sites: DataFrame, edits: DataFrame, decoded: DataFrame) -> DataFrame:
    """The site registry after operator edits and telemetry site identity.

    Changes run in time order (request ``ts`` or message ``received_at``; ties: requests
    by request_id, then messages by seq). An edit sets name, vendor, location, capacity
    and updated_at; telemetry carrying site_id, name and vendor sets name and vendor.
    An unknown site is created 'offline' at its first change. Then valid telemetry naming
    a site that exists at that moment marks it 'ok' and sets last_seen.
    """
    return apply_site_changes(sites, site_changes(edits, decoded))


# ---------------------------------------------------------------- devices

def device_changes(decoded: DataFrame) -> DataFrame:
    """Valid telemetry and status messages reduced per (topic) device, in a form that
    combines across batches: ``_status`` (last message's status), ``_first`` (first
    message's vendor or 'unknown') and ``_site`` (last full-identity telemetry)."""
    msgs = decoded.filter(F.col("kind").isin("telemetry", "status") & F.col("error_code").isNull())
    full = ((F.col("kind") == "telemetry") & (F.col("site_id") != "") & (F.col("site_name") != "")
            & (F.col("oem") != ""))
    reduced = _first_and_last(msgs.select(
        "device_id", F.when(F.col("kind") == "telemetry", F.lit("online")).otherwise(F.col("status")).alias("status"),
        F.when(F.coalesce(F.col("oem"), F.lit("")) != "", F.col("oem")).otherwise(F.lit("unknown")).alias("oem"),
        F.when(full, F.col("site_id")).alias("site_id"),
        order_code(F.col("received_at"), F.col("seq")).alias("_code")))
    first, last = (F.struct(code_time(F.col(c)).alias("t"), code_number(F.col(c)).alias("i")).alias("o")
                   for c in ("_first", "_last"))
    return reduced.groupBy("device_id").agg(
        F.max(F.struct(last, F.col("status").alias("v"))).alias("_status"),
        F.min(F.struct(first, F.col("oem").alias("v"))).alias("_first"),
        F.max(F.when(F.col("site_id").isNotNull(),
                     F.struct(last, F.col("site_id").alias("s"), F.col("oem").alias("v")))).alias("_site"))


def combine_device_changes(changes: DataFrame) -> DataFrame:
    """Reduced device changes of several batches as one; one that is there twice counts once."""
    return changes.groupBy("device_id").agg(
        F.max("_status").alias("_status"), F.min("_first").alias("_first"), F.max("_site").alias("_site"))


def apply_device_changes(devices: DataFrame, changes: DataFrame) -> DataFrame:
    """The device snapshot after reduced changes."""
    known = devices.select(*DEVICE_COLUMNS).withColumn("_stored", F.lit(True))
    merged = known.join(changes, "device_id", "full_outer")
    stored = F.col("_stored").isNotNull()
    touched = F.col("_status").isNotNull()
    return merged.select(
        "device_id",
        F.coalesce(F.col("_site.s"), F.col("site_id")).alias("site_id"),
        F.when(stored, F.col("device_type")).otherwise(F.lit("inverter")).alias("device_type"),
        F.coalesce(F.col("_site.v"), F.when(stored, F.col("oem")).otherwise(F.col("_first.v"))).alias("oem"),
        F.when(stored, F.col("model")).alias("model"),
        F.when(touched, F.col("_status.v")).otherwise(F.col("status")).alias("status"),
        F.when(touched, F.col("_status.o.t")).otherwise(F.col("last_seen")).alias("last_seen"),
        F.when(stored, F.col("created_at")).otherwise(F.col("_first.o.t")).alias("created_at"))


def merge_devices(devices: DataFrame, decoded: DataFrame) -> DataFrame:
    """The device registry after valid telemetry and status messages (topic device).

    Telemetry sets 'online'; a status message sets its status; both set last_seen.
    Telemetry with full site identity sets site_id and vendor. A new device is an
    'inverter' created at its first message with that message's vendor (or 'unknown');
    an existing vendor is only replaced by full telemetry.
    """
    return apply_device_changes(devices, device_changes(decoded))


# ---------------------------------------------------------------- battery settings

def battery_config_changes(requests: DataFrame) -> DataFrame:
    """Battery settings requests: device id from the path, the six settings from the body
    (an omitted or null setting is NULL), ``valid`` when the body is a JSON object."""
    reqs = _accepted(requests).filter((F.col("method") == "POST") & F.col("path").rlike(BATTERY_PATH))
    parsed = reqs.select("request_id", "ts", F.regexp_extract("path", BATTERY_PATH, 1).alias("device_id"),
                         parse_object(F.col("body")).alias("_v"))
    v = F.col("_v")
    return parsed.select(
        "request_id", "ts", "device_id",
        text_field(v, "battery_type").alias("battery_type"),
        *[number_field(v, c).alias(c) for c in CONFIG_SETTINGS[1:]],
        v.isNotNull().alias("valid"))


def merge_battery_config(configs: DataFrame, changes: DataFrame, devices: DataFrame) -> DataFrame:
    """Battery settings after changes of registered devices; the last change (by ts,
    request_id) replaces all six settings, omitted ones becoming NULL. A device without
    stored settings gets its row at its first change (``created_at``)."""
    registered = devices.select("device_id").dropDuplicates(["device_id"])
    ok = changes.filter("valid").join(registered, "device_id", "left_semi")
    o = F.struct(F.col("ts").alias("t"), F.col("request_id").alias("i"))
    last = ok.groupBy("device_id").agg(
        F.max_by(F.struct(*CONFIG_SETTINGS, F.col("ts").alias("_ts")), o).alias("_c"),
        F.min("ts").alias("_first_ts"))
    merged = configs.select(*CONFIG_COLUMNS).withColumn("_stored", F.lit(True)).join(last, "device_id", "full_outer")
    changed = F.col("_c").isNotNull()
    return merged.select(
        "device_id",
        *[F.when(changed, F.col(f"_c.{c}")).otherwise(F.col(c)).alias(c) for c in CONFIG_SETTINGS],
        F.when(F.col("_stored").isNotNull(), F.col("created_at")).otherwise(F.col("_first_ts")).alias("created_at"),
        F.when(changed, F.col("_c._ts")).otherwise(F.col("updated_at")).alias("updated_at"))


# ---------------------------------------------------------------- subscriptions

def subscriber_changes(requests: DataFrame) -> DataFrame:
    """Add (POST) and remove (DELETE) subscription requests with their parsed body."""
    reqs = _accepted(requests).filter((F.col("path") == SUBSCRIBERS_PATH) &
                                      F.col("method").isin("POST", "DELETE"))
    parsed = reqs.select("request_id", "ts", "method", parse_object(F.col("body")).alias("_v"))
    v = F.col("_v")
    t, e = nonempty_text(v, "alert_type"), nonempty_text(v, "email")
    return parsed.select("request_id", "ts", (F.col("method") == "POST").alias("is_add"),
                         t.alias("alert_type"), e.alias("email"),
                         (t.isNotNull() & e.isNotNull()).alias("valid"))


def merge_subscribers(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Subscriptions per (alert_type, email) after add and remove requests.

    The last change decides; a pair without changes is active if any stored row of it
    is; removing a pair that was never stored nor added gives no row.
    """
    o = F.struct(F.col("ts").alias("t"), F.col("request_id").alias("i"))
    last = (changes.filter("valid").groupBy("alert_type", "email")
            .agg(F.max_by("is_add", o).alias("_add"), F.bool_or("is_add").alias("_ever_added")))
    stored = (subscribers.groupBy("alert_type", "email")
              .agg(F.bool_or(F.coalesce(F.col("is_active"), F.lit(False))).alias("_active")))
    merged = stored.withColumn("_stored", F.lit(True)).join(last, ["alert_type", "email"], "full_outer")
    return (merged.filter(F.col("_stored").isNotNull() | F.col("_ever_added"))
            .select("alert_type", "email",
                    F.when(F.col("_add").isNotNull(), F.col("_add")).otherwise(F.col("_active")).alias("is_active")))
