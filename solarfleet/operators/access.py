"""Access auditing over the API request log: which credentials are valid, who made
each request (or which auth failure it met), credential revocations and key usage,
and the audit trail of mutating actions.

Secrets never reach an output: tokens are joined through their SHA-256 digest and
only the digest is ever kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarfleet.functions.common import to_datetime
from solarfleet.functions.json import nonempty_text, parse_object, text_field

MUTATING = ("POST", "PUT", "PATCH", "DELETE")


def digest(col: Column) -> Column:
    """One-way digest of a secret, the only form in which a token is kept."""
    return F.sha2(col, 256)


def _valid(kind: Column, is_active: Column, revoked: Column, expires_at: Column, at: Column) -> Column:
    live = expires_at.isNotNull() & (expires_at > at)
    return live & (F.when(kind == "api_key", F.coalesce(is_active, F.lit(False)))
                   .when(kind.isin("access", "refresh"), F.coalesce(~revoked, F.lit(False)))
                   .when(kind == "device", F.lit(True)).otherwise(F.lit(False)))


def active_credentials(credentials: DataFrame, as_of) -> DataFrame:
    """Credentials valid at ``as_of`` with kind and owner (never the token).

    Valid means ``expires_at > as_of`` (a NULL expiry never is) and: an API key that is
    active; an access or refresh token that is not revoked; any device token.
    """
    at = F.lit(to_datetime(as_of))
    return credentials.filter(_valid(F.col("kind"), F.col("is_active"), F.col("revoked"),
                                     F.col("expires_at"), at)).select("id", "kind", "user_id", "device_id")


def presented_token(requests: DataFrame) -> Column:
    """The header token if non-empty, else the cookie token if non-empty."""
    header, cookie = F.col("header_token"), F.col("cookie_token")
    return F.when(F.coalesce(header, F.lit("")) != "", header).when(
        F.coalesce(cookie, F.lit("")) != "", cookie)


def credential_keys(credentials: DataFrame) -> DataFrame:
    """Credentials keyed by token digest, without the token."""
    return credentials.select(digest(F.col("token")).alias("token_digest"), "id", "kind", "user_id",
                              "device_id", "is_active", "revoked", "expires_at", "last_used")


def attribute_requests(requests: DataFrame, credentials: DataFrame) -> DataFrame:
    """Every request with its user, or the auth failure it met.

    No token: 401. A token that is an active, unexpired API key, or else an unrevoked,
    unexpired access token, at the request time: 200 with that credential's user and
    kind. Any other token: 403. Tokens are unique secrets, so a request meets at most
    one credential and the join keeps one row per request.
    """
    reqs = requests.select("request_id", "ts", digest(presented_token(requests)).alias("token_digest"))
    keys = credential_keys(credentials).filter(F.col("kind").isin("api_key", "access"))
    joined = reqs.join(keys, "token_digest", "left")
    api_ok = (F.col("kind") == "api_key") & F.coalesce(F.col("is_active"), F.lit(False)) & (F.col("expires_at") > F.col("ts"))
    access_ok = (F.col("kind") == "access") & F.coalesce(~F.col("revoked"), F.lit(False)) & (F.col("expires_at") > F.col("ts"))
    ok = F.coalesce(api_ok | access_ok, F.lit(False))
    status = (F.when(F.col("token_digest").isNull(), F.lit(401))
              .when(ok, F.lit(200)).otherwise(F.lit(403)))
    return joined.select("request_id", F.when(ok, F.col("user_id")).alias("user_id"),
                         status.cast("int").alias("auth_status"),
                         F.when(ok, F.col("kind")).alias("credential_kind"),
                         F.when(ok, F.col("id")).alias("credential_id"), "ts")


def merge_credential_events(credentials: DataFrame, requests: DataFrame,
                            attributed: DataFrame | None = None) -> DataFrame:
    """Credentials after logouts, refresh-token rotation and API key use.

    A successful logout revokes the presented access token; a successful refresh
    revokes the refresh token named in its body; an API key's last_used becomes its
    latest authenticated use. Revocation is never undone. No token in the output.
    """
    if attributed is None:
        attributed = attribute_requests(requests, credentials)
    ok = requests.filter(F.col("status_code") == 200)
    logout = (ok.filter((F.col("method") == "POST") & (F.col("path") == "/api/auth/logout"))
              .select(digest(presented_token(requests)).alias("token_digest")))
    body = parse_object(F.col("body"))
    refresh = (ok.filter((F.col("method") == "POST") & (F.col("path") == "/api/auth/refresh"))
               .select(digest(text_field(body, "refreshToken")).alias("token_digest")))
    keys = credential_keys(credentials)
    revoked_access = keys.filter(F.col("kind") == "access").join(logout, "token_digest", "left_semi").select("id")
    revoked_refresh = keys.filter(F.col("kind") == "refresh").join(refresh, "token_digest", "left_semi").select("id")
    revocations = revoked_access.unionByName(revoked_refresh).distinct().withColumn("_revoke", F.lit(True))
    used = (attributed.filter((F.col("auth_status") == 200) & (F.col("credential_kind") == "api_key"))
            .groupBy(F.col("credential_id").alias("id")).agg(F.max("ts").alias("_used")))
    out = keys.join(revocations, "id", "left").join(used, "id", "left")
    return out.select(
        "id", "kind", "is_active",
        F.when(F.col("_revoke"), F.lit(True)).otherwise(F.col("revoked")).alias("revoked"),
        F.when(F.col("kind") == "api_key", F.greatest("last_used", "_used")).otherwise(F.col("last_used"))
        .alias("last_used"),
        "token_digest")


_ROUTES = [
    # (method, path pattern, action, resource from path group 1 or a body field)
    ("POST", r"^/api/auth/logout$", "LOGOUT", None),
    ("POST", r"^/api/alerts/subscribers$", "ADD_ALERT_SUBSCRIBER", "email"),
    ("DELETE", r"^/api/alerts/subscribers$", "REMOVE_ALERT_SUBSCRIBER", "email"),
    ("POST", r"^/api/sites/([^/]+)/reports/weekly/generate$", "GENERATE_WEEKLY_REPORT", 1),
    ("POST", r"^/api/reports/weekly/generate$", "GENERATE_WEEKLY_REPORT", "siteId"),
    ("POST", r"^/api/analytics/aggregate$", "AGGREGATE_TELEMETRY", None),
    ("POST", r"^/api/devices/commands/bulk$", "SEND_BULK_COMMAND", None),
    ("POST", r"^/api/devices/([^/]+)/commands$", "SEND_COMMAND", 1),
    ("DELETE", r"^/api/devices/([^/]+)/commands$", "DELETE_COMMANDS", 1),
    ("POST", r"^/api/devices/([^/]+)/battery-config$", "SET_BATTERY_CONFIG", 1),
    ("POST", r"^/api/alerts/([^/]+)/resolve$", "RESOLVE_ALERT", 1),
    ("POST", r"^/api/(sites|clients)$", "UPSERT_SITE", "site_id"),
    ("POST", r"^/api/auth/keys$", "CREATE_API_KEY", None),
    ("POST", r"^/api/auth/device-tokens$", "CREATE_DEVICE_TOKEN", "deviceId"),
]


# Fields of request bodies that the audit trail keeps; tokens are in none of them.
_DETAILS = ("site_id", "site_name", "oem", "location", "capacity_kw", "battery_type", "battery_capacity_kwh",
            "min_voltage", "max_voltage", "critical_percentage", "warning_percentage", "alert_type", "email",
            "command", "deviceIds", "deviceId", "siteId", "description", "week_start", "weekStart")


def audit_trail(requests: DataFrame, attributed: DataFrame) -> DataFrame:
    """One audit row per successful, authenticated, mutating API request.

    Columns: user_id, action, resource_id, details (JSON of the body's known
    harmless fields, '{}' when it has none),
    created_at and request_id. Unrecognised mutating routes are kept with action
    ``<METHOD> <path>``.
    """
    ok = (requests.filter(F.col("status_code").isin(200, 201) & F.col("method").isin(*MUTATING))
          .join(attributed.filter(F.col("auth_status") == 200).select("request_id", "user_id"), "request_id"))
    body = parse_object(F.col("body"))
    action = F.lit(None).cast("string")
    resource = F.lit(None).cast("string")
    for method, pattern, name, res in reversed(_ROUTES):
        hit = (F.col("method") == method) & F.col("path").rlike(pattern)
        action = F.when(hit, F.lit(name)).otherwise(action)
        if res is None:
            value = F.col("user_id").cast("string")
        elif isinstance(res, int):
            value = F.regexp_extract("path", pattern, res)
        else:
            value = nonempty_text(body, res)
        resource = F.when(hit, value).otherwise(resource)
    return ok.select(
        "user_id",
        F.coalesce(action, F.concat_ws(" ", "method", "path")).alias("action"),
        resource.alias("resource_id"),
        F.to_json(F.struct(*[F.try_variant_get(body, f"$.{f}", "variant").alias(f) for f in _DETAILS])).alias("details"),
        F.col("ts").alias("created_at"), "request_id")
