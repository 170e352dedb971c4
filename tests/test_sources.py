"""Sources: the message log read from other file formats, and log lines."""

from __future__ import annotations

import os
import tempfile

from solarfleet.sources.logs import parse_log_lines
from solarfleet.sources.messages import read_messages
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

SOURCE = data_dir("sf0.001")


def test_message_log_reads_the_same_from_json_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "messages-json")
    # Microseconds kept in the text (the JSON writer's default stops at milliseconds).
    (spark.read.parquet(os.path.join(SOURCE, "messages.parquet")).write
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))
    from_json = read_messages(spark, path, fmt="json")
    from_parquet = read_messages(spark, os.path.join(SOURCE, "messages.parquet"))
    cols, got = rows_of_spark(from_json)
    _, want = rows_of_spark(from_parquet.select(*cols))
    assert_same_rows(got, want, cols)


def test_log_lines_skip_what_is_not_an_object(spark):
    # Made-up log lines for the test, two of them broken.
    lines = spark.createDataFrame([
        ('{"request_id": 1, "time": 1741000000123, "method": "GET", "path": "/api/sites", "status": 200}',),
        ('{"request_id": 2, "time": 1741046400000, "method": "POST", "path": "/api/auth/logout", "status": 401}',),
        ("not json",), ("[1, 2]",)], "value string")
    rows = {r["request_id"]: r for r in parse_log_lines(lines).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["timestamp_text"] == "2025-03-03T11:06:40.123Z" and rows[1]["bucket"] == "2025.03.03"
    assert rows[2]["bucket"] == "2025.03.04" and rows[2]["status"] == 401
