"""Device commands: history and queues, creation from API requests, outbound dispatch,
closing by device responses, and purging.

Commands are pending until a device response names them; dispatch re-sends every
pending command of a registered device (delivery is at least once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.functions.json import nonempty_text, parse_object, raw_json_field
from solarfleet.functions.ordering import number_rows, top_n_per_key
from solarfleet.operators.registry import ACCEPTED, natural_id

COMMAND_COLUMNS = ["id", "device_id", "command", "parameters", "status", "created_at", "executed_at"]
SINGLE_PATH = r"^/api/devices/([^/]+)/commands$"
BULK_PATH = "/api/devices/commands/bulk"


def command_history(commands: DataFrame, n: int | None = 100) -> DataFrame:
    """The newest ``n`` commands of every device in any status (NULL created_at first)."""
    return top_n_per_key(commands.select(*COMMAND_COLUMNS), ["device_id"],
                         [F.col("created_at").desc_nulls_first(), F.col("id").desc()], n, "rank")


def recent_errors(errors: DataFrame, n: int | None = 50) -> DataFrame:
    """The newest ``n`` processing errors of every device (NULL ts first), verbatim."""
    cols = ["id", "device_id", "error_type", "error_message", "ts"]
    return top_n_per_key(errors.select(*cols), ["device_id"],
                         [F.col("ts").desc_nulls_first(), F.col("id").desc()], n, "rank")


def pending_commands(commands: DataFrame) -> DataFrame:
    """Each device's queue of 'pending' commands, position 1 = oldest (NULL time last)."""
    pending = commands.filter(F.col("status") == "pending").select(
        "id", "device_id", "command", "parameters", "created_at")
    return number_rows(pending, [F.col("created_at").asc_nulls_last(), F.col("id").asc()], ["device_id"])


def enqueue_commands(requests: DataFrame) -> DataFrame:
    """Pending commands created by single and bulk command requests.

    Single: POST /api/devices/<id>/commands with a non-empty text command gives one
    command for <id>, parameters as JSON text ('{}' when absent or null). Bulk: POST
    /api/devices/commands/bulk gives one command per non-null entry of a non-empty
    deviceIds list (repeats kept), parameters '{}'. ``position`` is the list index.
    """
    ok = requests.filter(F.col("status_code").isin(*ACCEPTED) & (F.col("method") == "POST"))
    parsed = ok.select("request_id", "ts", "path", parse_object(F.col("body")).alias("_v")).filter(
        F.col("_v").isNotNull())
    v = F.col("_v")
    command = nonempty_text(v, "command")
    single = (parsed.filter(F.col("path").rlike(SINGLE_PATH))
              .select("request_id", F.lit(0).alias("position"),
                      F.regexp_extract("path", SINGLE_PATH, 1).alias("device_id"),
                      command.alias("command"),
                      F.coalesce(raw_json_field(v, "parameters"), F.lit("{}")).alias("parameters"),
                      F.col("ts").alias("created_at"))
              .filter(F.col("command").isNotNull()))
    ids = F.try_variant_get(v, "$.deviceIds", "array<variant>")
    bulk = (parsed.filter(F.col("path") == BULK_PATH)
            .select("request_id", "ts", command.alias("command"), ids.alias("_ids"))
            .filter(F.col("command").isNotNull() & (F.size("_ids") > 0))
            .select("request_id", "ts", "command", F.posexplode("_ids").alias("position", "_d"))
            .select("request_id", "position",
                    F.when(F.schema_of_variant("_d") == "STRING",
                           F.try_variant_get("_d", "$", "string")).alias("device_id"),
                    F.schema_of_variant("_d").alias("_t"), "command",
                    F.lit("{}").alias("parameters"), F.col("ts").alias("created_at"))
            .filter(F.col("_t") != "VOID").drop("_t"))
    return single.unionByName(bulk).select(
        "request_id", "position", "device_id", "command", "parameters",
        F.lit("pending").alias("status"), "created_at")


def commands_from_requests(enqueued: DataFrame) -> DataFrame:
    """Enqueued requests as command rows with ids stable across reruns (from the
    request id and list position), flagged so they stay apart from stored ids."""
    return enqueued.select(
        natural_id(F.lit("command"), F.col("request_id").cast("string"), F.col("position").cast("string"))
        .alias("id"),
        "device_id", "command", "parameters", "status", "created_at",
        F.lit(None).cast("timestamp").alias("executed_at"))


def dispatch_commands(commands: DataFrame, devices: DataFrame) -> DataFrame:
    """Outbound ``(topic, payload)`` for pending commands of registered devices, with the
    position in the device's queue (oldest first, ties by id). Status is unchanged."""
    registered = devices.select("device_id").dropDuplicates(["device_id"])
    pending = commands.filter(F.col("status") == "pending").join(registered, "device_id", "left_semi")
    payload = F.to_json(F.struct(
        F.col("id").alias("command_id"), F.col("command").alias("command"),
        F.try_parse_json(F.col("parameters")).alias("parameters")), {"ignoreNullFields": "false"})
    out = pending.select("id", "device_id", F.concat(F.lit("solar/"), F.col("device_id"), F.lit("/commands"))
                         .alias("topic"), payload.alias("payload"), "created_at")
    return number_rows(out, [F.col("created_at").asc_nulls_last(), F.col("id").asc()], ["device_id"]).select(
        "id", "device_id", "topic", "payload", "position")


def command_responses(decoded: DataFrame) -> DataFrame:
    """Valid response messages that name a command: (command_id, status, received_at, seq)."""
    return (decoded.filter((F.col("kind") == "response") & F.col("error_code").isNull() &
                           F.col("command_id").isNotNull() & (F.col("command_id") != 0))
            .select("command_id", "status", "received_at", "seq"))


def apply_command_responses(commands: DataFrame, responses: DataFrame) -> DataFrame:
    """Commands after device responses: per command id the last response (by
    received_at, seq) sets status and executed_at. Unknown ids do nothing."""
    last = responses.groupBy("command_id").agg(
        F.max_by(F.struct(F.col("status").alias("s"), F.col("received_at").alias("t")),
                 F.struct("received_at", "seq")).alias("_r"))
    joined = commands.join(last, commands["id"] == last["command_id"], "left")
    hit = F.col("_r").isNotNull()
    return joined.select(
        "id", "device_id", "command", "parameters",
        F.when(hit, F.col("_r.s")).otherwise(F.col("status")).alias("status"),
        "created_at",
        F.when(hit, F.col("_r.t")).otherwise(F.col("executed_at")).alias("executed_at"))


def purge_commands(commands: DataFrame, device_ids: DataFrame) -> DataFrame:
    """Commands without any command of the listed devices (column ``device_id``)."""
    return commands.join(device_ids.select("device_id").dropDuplicates(), "device_id", "left_anti").select(
        *COMMAND_COLUMNS)
