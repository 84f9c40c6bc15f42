"""Forgiving parsers and key normalisation."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from crmlake.functions import (
    email_domain,
    email_key,
    parse_amount,
    parse_bool,
    parse_iso_timestamp,
    phone_key,
    utc_date,
)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_amount(spark):
    values = ["1500.50", " 12.5 ", "1e3", "1.234e3", "-7", "", "abc", "1,000", "$5",
              "NaN", "inf", "12d", "1_000", "n/a", None, "\t42\n"]
    got = _one_col(spark, values, parse_amount)
    want = [Decimal("1500.5"), Decimal("12.5"), Decimal("1000"), Decimal("1234"), Decimal("-7"),
            None, None, None, None, None, None, None, None, None, None, Decimal("42")]
    assert [None if g is None else Decimal(g) for g in got] == want


def test_parse_iso_timestamp(spark):
    utc = dt.timezone.utc
    values = [
        "2024-03-01T10:15:30.123Z",
        "2024-03-01T17:15:30+07:00",
        "2024-03-01",
        "2024-03-01T10:15:30",
        "2024-03-01T17:15:30+0700",
        "2024-03-01T17:15:30+07",
        "2024-03-01T10:15Z",
        "2024-03-01 10:15:30.1234567Z",
        "",
        "2024-02-30",
        "03/01/2024",
        "1709288130123",
        "now",
        "2024",
        "epoch",
        "not-a-date",
        None,
        "2024-03-01T24:00:00Z",
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(v,) for v in values], "x string")
        got = [r[0] for r in df.select(F.unix_micros(parse_iso_timestamp("x"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def micros(*a):
        return int(dt.datetime(*a, tzinfo=utc).timestamp() * 1_000_000)

    want = [
        micros(2024, 3, 1, 10, 15, 30) + 123_000,
        micros(2024, 3, 1, 10, 15, 30),
        micros(2024, 3, 1),
        micros(2024, 3, 1, 10, 15, 30),
        micros(2024, 3, 1, 10, 15, 30),
        micros(2024, 3, 1, 10, 15, 30),
        micros(2024, 3, 1, 10, 15),
        micros(2024, 3, 1, 10, 15, 30) + 123_456,
    ] + [None] * 10
    assert got == want


def test_parse_bool(spark):
    got = _one_col(spark, ["true", " TRUE ", "False", "yes", "", None], parse_bool)
    assert got == [True, True, False, None, None, None]


def test_email_and_phone_keys(spark):
    # Made-up addresses and numbers for the test.
    emails = [" Ana@Example.COM ", "n/a", "", None, "x@", "ÉLODIE@exämple.fr"]
    assert _one_col(spark, emails, email_key) == [
        "ana@example.com", None, None, None, "x@", "élodie@exämple.fr"
    ]
    assert _one_col(spark, emails, email_domain) == [
        "example.com", None, None, None, None, "exämple.fr"
    ]
    phones = ["+1 (555) 010-2030", "555-12", None, "12345678"]
    assert _one_col(spark, phones, phone_key) == ["15550102030", None, None, "12345678"]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([("2024-03-01T23:30:00Z",)], "x string")
        got = df.select(utc_date(parse_iso_timestamp("x"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2024, 3, 1)
