"""Row numbering over tables that outgrow one sample of the range partitioner."""

from pyspark.sql import functions as F

from solarfleet.functions.ordering import code_number, code_time, order_code, top_n_per_key
from solarfleet.operators import fleet
from solarfleet.sources import store


def test_every_device_is_listed_once_in_its_place(spark, tmp_path):
    n = 500_000
    ids = spark.range(0, n, 1, 32)
    devices = ids.select(
        F.format_string("INV-%07d", "id").alias("device_id"), F.format_string("ST-%07d", F.col("id") % 1000).alias("site_id"),
        F.lit("inverter").alias("device_type"), F.lit("acme").alias("oem"), F.repeat(F.lit("m"), 60).alias("model"),
        F.lit("online").alias("status"), F.timestamp_seconds(F.lit(1_740_873_600) + F.xxhash64("id") % 1_000_000).alias("last_seen"),
        F.timestamp_seconds(F.lit(1_740_873_600)).alias("created_at"))
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        store.write_snapshot(fleet.list_devices(devices), str(tmp_path / "listed"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    listed = spark.read.parquet(str(tmp_path / "listed"))
    row = listed.agg(F.count("*"), F.countDistinct("device_id"), F.countDistinct("position"), F.max("position")).head()
    assert tuple(row) == (n, n, n, n)


def test_many_first_rows_of_a_hot_key(spark):
    rows = spark.range(0, 40_000, 1, 8).withColumn("key", F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(100))
    top = top_n_per_key(rows, ["key"], [F.col("id").desc()], 5000)
    found = {r["key"]: (r["n"], r["last"], r["top"]) for r in top.groupBy("key").agg(
        F.count("*").alias("n"), F.max("rank").alias("last"), F.max_by("id", -F.col("rank")).alias("top")).collect()}
    assert found[100] == (5000, 5000, 39_999)
    assert sum(n for n, _, _ in found.values()) == 9000


def test_order_codes_sort_like_pairs_and_can_be_read_back(spark):
    pairs = spark.sql("""select t, i from values (timestamp'0001-01-01 00:00:00'), (timestamp'1969-12-31 23:59:59.999999'),
        (timestamp'2025-03-02 00:00:00.000001'), (timestamp'9999-12-31 23:59:59'), (null) as times(t)
        lateral view explode(array(-9223372036854775807, -1, 0, 7, 9223372036854775807)) as i""")
    coded = pairs.withColumn("code", order_code(F.col("t"), F.col("i")))
    same = code_time(F.col("code")).eqNullSafe(F.col("t")) & (code_number(F.col("code")) == F.col("i"))
    assert coded.filter(~same).isEmpty()
    by_code, by_pair = (df.select(F.unix_micros("t"), "i").collect()
                        for df in (coded.orderBy("code"), pairs.orderBy(F.col("t").asc_nulls_first(), "i")))
    assert by_code == by_pair
