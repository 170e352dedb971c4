"""The landed message log: reading inbound device topics and decoding payloads.

Devices publish on ``solar/<device>/<kind>``; the inbound kinds are ``telemetry``,
``status`` and ``response``. Everything else on the bus (outbound ``commands``,
other roots, other depths, other case) is ignored rather than treated as an error.

Payloads are free-form JSON. Decoding keeps the rules of the device protocol:
a payload must be one strict JSON object; telemetry needs a text ``device_id``;
measures may be JSON numbers or numeric text and anything else is an error. A bad
message gets a stable ``error_code`` and no other effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarfleet import schemas
from solarfleet.functions.json import is_number_type, parse_object

INBOUND_TOPIC = r"^solar/[^/]+/(telemetry|status|response)$"
MEASURES = ("pv_voltage", "battery_voltage", "current", "temperature")

# Stable error codes of undecodable messages.
INVALID_JSON = "invalid_json"
MISSING_DEVICE_ID = "missing_device_id"
INVALID_NUMBER = "invalid_number"

_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_DIGITS = r"^[0-9]+$"

DECODED_COLUMNS = ["seq", "device_id", "kind", "payload_device_id", "site_id", "site_name", "oem",
                   *MEASURES, "status", "command_id", "error_code", "received_at"]


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet",
                  streaming: bool = False) -> DataFrame:
    """Load the message log with its fixed schema and keep inbound device topics.

    ``fmt`` is any file format Spark reads (parquet, json, ...). With
    ``streaming=True`` the result is a streaming DataFrame over the same folder.
    """
    reader = spark.readStream if streaming else spark.read
    raw = reader.schema(schemas.MESSAGES).format(fmt).load(path)
    return inbound_messages(raw, streaming=streaming)


def inbound_messages(messages: DataFrame, streaming: bool = False) -> DataFrame:
    """Inbound device topics only, one row per ``seq`` (landed copies are identical)."""
    kept = messages.filter(F.col("topic").rlike(INBOUND_TOPIC)).select(
        "seq", "topic", "payload", "received_at")
    if streaming:
        return kept
    # Copies of a seq are identical rows, so a hash distinct (with map-side
    # pre-aggregation) removes them without sorting the log.
    return kept.distinct()


_FIELDS = ("device_id", "site_id", "site_name", "oem", "status", "command_id", *MEASURES)


def decode_messages(inbound: DataFrame) -> DataFrame:
    """Parse inbound messages into typed fields with defaults and an ``error_code``.

    ``device_id`` and ``kind`` come from the topic; ``payload_device_id`` is the
    payload's own device id (stored readings use it, as devices sometimes spell it
    differently). Checks apply in order: invalid JSON, then (telemetry only) a missing
    device id, then a measure that is not a number.

    The work runs in layers so that nothing is computed twice per message: the payload
    is parsed once, each field is looked up once (its JSON type and its text), and the
    checks then work on those columns.
    """
    parsed = inbound.select(
        "seq", "received_at",
        F.split_part(F.col("topic"), F.lit("/"), F.lit(2)).alias("device_id"),
        F.split_part(F.col("topic"), F.lit("/"), F.lit(3)).alias("kind"),
        parse_object(F.col("payload")).alias("_v"))
    v = F.col("_v")
    # One conversion of the object to a struct of per-field values is much cheaper than
    # a path lookup per field; keys match exactly, JSON null stays a (VOID) value.
    as_struct = "struct<" + ", ".join(f"`{f}`: variant" for f in _FIELDS) + ">"
    split = parsed.select("seq", "received_at", "device_id", "kind", v.isNotNull().alias("_ok"),
                          F.try_variant_get(v, "$", as_struct).alias("_f"))
    fields = split.select(
        "seq", "received_at", "device_id", "kind", "_ok",
        *[c for f in _FIELDS for c in (
            F.schema_of_variant(F.col("_f")[f]).alias(f"_t_{f}"),
            F.try_variant_get(F.col("_f")[f], "$", "string").alias(f"_s_{f}"))])

    def text(f: str) -> Column:
        return F.when(F.col(f"_t_{f}") == "STRING", F.col(f"_s_{f}"))

    def numeric_text(f: str) -> Column:
        return (F.col(f"_t_{f}") == "STRING") & F.coalesce(F.col(f"_s_{f}").rlike(_DECIMAL_TEXT), F.lit(False))

    def measure(f: str) -> Column:
        t = F.col(f"_t_{f}")
        return (F.when(is_number_type(t), F.col(f"_s_{f}").try_cast("double"))
                .when(numeric_text(f), F.trim(F.col(f"_s_{f}")).try_cast("double")))

    def bad_measure(f: str) -> Column:
        t = F.col(f"_t_{f}")
        return t.isNotNull() & (t != "VOID") & ~is_number_type(t) & ~numeric_text(f)

    cid_t, cid_s = F.col("_t_command_id"), F.col("_s_command_id")
    cid_num = cid_s.try_cast("double")
    command_id = (F.when(cid_t.isin("BIGINT", "INT"), cid_s.try_cast("bigint"))
                  .when(is_number_type(cid_t) & (cid_num == F.floor(cid_num)), cid_num.try_cast("bigint"))
                  .when((cid_t == "STRING") & cid_s.rlike(_DIGITS), cid_s.try_cast("bigint")))
    values = fields.select(
        "seq", "received_at", "device_id", "kind", "_ok",
        *[text(f).alias(f"_x_{f}") for f in ("device_id", "site_id", "site_name", "oem", "status")],
        *[measure(m).alias(f"_m_{m}") for m in MEASURES],
        _any([bad_measure(m) for m in MEASURES]).alias("_bad_any"),
        command_id.alias("_cid"))

    k = F.col("kind")
    ok = F.col("_ok")
    telemetry = k == "telemetry"
    payload_device = F.col("_x_device_id")
    oem_text, status_text = F.col("_x_oem"), F.col("_x_status")
    error = (F.when(~ok, F.lit(INVALID_JSON))
             .when(telemetry & F.coalesce(payload_device == "", F.lit(True)), F.lit(MISSING_DEVICE_ID))
             .when(telemetry & F.col("_bad_any"), F.lit(INVALID_NUMBER)))
    decoded = values.select(
        "seq", "device_id", "kind",
        payload_device.alias("payload_device_id"),
        F.when(telemetry, F.col("_x_site_id")).alias("site_id"),
        F.when(telemetry, F.col("_x_site_name")).alias("site_name"),
        F.when(telemetry, oem_text)
         .when((k == "status") & ok,
               F.when(F.coalesce(oem_text, F.lit("")) == "", F.lit("unknown")).otherwise(oem_text))
         .alias("oem"),
        *[F.when(telemetry, F.col(f"_m_{m}")).alias(m) for m in MEASURES],
        F.when((k == "status") & ok,
               F.when(F.coalesce(status_text, F.lit("")) == "", F.lit("online")).otherwise(status_text))
         .when((k == "response") & ok,
               F.when(F.coalesce(status_text, F.lit("")) == "", F.lit("completed")).otherwise(status_text))
         .alias("status"),
        F.when(k == "response", F.col("_cid")).alias("command_id"),
        error.alias("error_code"),
        "received_at")
    # Downstream filters (on error_code or kind) must not be pushed below this point:
    # the optimizer would inline the decoding expressions into the filter and parse
    # every payload many times. Fields leave through a generator, which is a barrier.
    return decoded.select(F.inline(F.array(F.struct(*DECODED_COLUMNS))))


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | F.coalesce(c, F.lit(False))
    return out
