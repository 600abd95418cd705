"""Zone-explicit time text and its strict parsers on made-up instants, including daylight
saving transitions, leap days, impossible dates and sub-millisecond values."""

from __future__ import annotations

import datetime as dt

from tidemark.functions import timefmt as tf

UTC = dt.timezone.utc


def one(spark, expr, value=None, ddl="ts timestamp"):
    df = spark.createDataFrame([(value,)], ddl)
    return df.select(expr.alias("out")).first()["out"]


def test_stored_text_cuts_sub_milliseconds(spark):
    ts = dt.datetime(2024, 5, 31, 23, 59, 59, 999999, tzinfo=UTC)
    assert one(spark, tf.stored_text("ts", "UTC"), ts) == "2024-05-31 23:59:59.999"
    assert one(spark, tf.stored_text("ts", "Asia/Shanghai"), ts) == "2024-06-01 07:59:59.999"
    assert one(spark, tf.stored_text("ts", "UTC"), None) is None


def test_month_key_follows_the_zone(spark):
    ts = dt.datetime(2024, 5, 31, 23, 59, 59, 999000, tzinfo=UTC)
    assert one(spark, tf.month_key("ts", "UTC"), ts) == "202405"
    assert one(spark, tf.month_key("ts", "Asia/Shanghai"), ts) == "202406"


def test_iso_text_prints_the_true_offset(spark):
    ts = dt.datetime(2019, 11, 2, 7, 58, 51, tzinfo=UTC)
    assert one(spark, tf.iso_text("ts", "Asia/Kolkata"), ts) == "2019-11-02T13:28:51.000+0530"
    assert one(spark, tf.iso_text("ts", "UTC"), ts) == "2019-11-02T07:58:51.000+0000"
    summer = dt.datetime(2024, 7, 1, 12, 0, tzinfo=UTC)
    winter = dt.datetime(2024, 1, 1, 12, 0, tzinfo=UTC)
    assert one(spark, tf.iso_text("ts", "America/New_York"), summer) == "2024-07-01T08:00:00.000-0400"
    assert one(spark, tf.iso_text("ts", "America/New_York"), winter) == "2024-01-01T07:00:00.000-0500"
    assert one(spark, tf.iso_text("ts", "Asia/Kolkata", literal_utc_suffix=True), ts).endswith("+0000")


def test_text_does_not_depend_on_the_session_zone(spark):
    ts = dt.datetime(2024, 3, 10, 7, 30, tzinfo=UTC)  # 02:30 would not exist in New York
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        in_ny = one(spark, tf.stored_text("ts", "UTC"), ts)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert in_ny == "2024-03-10 07:30:00.000"


def test_parse_rejects_impossible_dates(spark):
    ddl = "t string"
    assert one(spark, tf.parse_stored_text("t"), "2020-02-30 00:00:00.000", ddl) is None
    assert one(spark, tf.parse_stored_text("t"), "2023-02-29 00:00:00.000", ddl) is None
    assert one(spark, tf.parse_stored_text("t"), "2024-01-01 24:00:00.000", ddl) is None
    assert one(spark, tf.parse_stored_text("t"), "2024-01-01 00:00:60.000", ddl) is None
    assert one(spark, tf.parse_stored_text("t"), "2024-01-01T00:00:00.000", ddl) is None
    got = one(spark, tf.parse_stored_text("t"), "2024-02-29 23:59:59.999", ddl)
    assert got.astimezone(UTC) == dt.datetime(2024, 2, 29, 23, 59, 59, 999000, tzinfo=UTC)


def test_day_bounds_over_a_daylight_saving_change(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 10),)], "d date")
    row = df.select(
        tf.day_begin("d", "America/New_York").alias("b"), tf.day_end("d", "America/New_York").alias("e")
    ).first()
    assert row["b"].astimezone(UTC) == dt.datetime(2024, 3, 10, 5, 0, tzinfo=UTC)
    assert row["e"].astimezone(UTC) == dt.datetime(2024, 3, 11, 3, 59, 59, 999000, tzinfo=UTC)


def test_pattern_formatting_cuts_fractions(spark):
    ts = dt.datetime(2024, 12, 31, 23, 59, 59, 987654, tzinfo=UTC)
    assert one(spark, tf.format_with_pattern("ts", "yyyy/MM/dd HH:mm:ss"), ts) == "2024/12/31 23:59:59"
    assert one(spark, tf.format_with_pattern("ts", "yyyyMMdd'T'HHmmss.SS"), ts) == "20241231T235959.98"
    assert one(spark, tf.format_with_pattern("ts", "yy-M-d", "Asia/Shanghai"), ts) == "25-1-1"
    assert one(spark, tf.format_with_pattern("ts", "yy-MM-dd", "Asia/Shanghai"), ts) == "25-01-01"


def test_day_key_parsing(spark):
    ddl = "k string"
    assert one(spark, tf.parse_day_key("k"), "20240230", ddl) is None
    assert one(spark, tf.parse_day_key("k"), "2024022", ddl) is None
    assert one(spark, tf.parse_day_key("k"), "20240229", ddl) == dt.date(2024, 2, 29)
    parts = spark.createDataFrame([("20240104",)], ddl).select(*[
        c.alias(n) for n, c in tf.split_day_key("k").items()
    ]).first()
    assert (parts["year"], parts["month"], parts["day"]) == ("2024", 1, 4)
