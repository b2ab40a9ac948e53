"""Type 2 history on hand-built change logs (made-up customers), in both modes."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerwise.plans import mart
from ledgerwise.schemas import RAW_SCHEMAS

T0 = dt.datetime(2025, 1, 1)


def log(spark, rows):
    """rows: (id, first, last, status, hours after T0)."""
    data = [
        (i, f, l, "+380501234567", s, "2024-01-01", T0 + dt.timedelta(hours=h), "CORE_DB")
        for i, f, l, s, h in rows
    ]
    return spark.createDataFrame(data, RAW_SCHEMAS["raw_customers"])


def versions(df):
    return [
        (r["customer_id"], r["first_name"], r["last_name"], r["status"], r["is_current"])
        for r in df.orderBy("customer_id", "valid_from").collect()
    ]


def test_a_b_a_gives_three_versions_and_phone_only_none(spark):
    raw = log(spark, [
        ("c1", "olena", "ko", "active", 0), ("c1", "Olena", "Ko", "blocked", 1),
        ("c1", "olena", "ko", "ACTIVE", 2), ("c1", "OLENA", "KO", "active", 3),
    ])
    assert versions(mart.dim_customer(raw)) == [
        ("c1", "Olena", "Ko", "ACTIVE", False), ("c1", "Olena", "Ko", "BLOCKED", False),
        ("c1", "Olena", "Ko", "ACTIVE", True),
    ]


def test_equal_instants_keep_the_tie_winner(spark):
    raw = log(spark, [("c1", "Anna", "B", "ACTIVE", 0), ("c1", "Anna", "B", "ACTIVE", 1),
                      ("c1", "Zoe", "B", "ACTIVE", 1)])
    got = versions(mart.dim_customer(raw))
    assert got == [("c1", "Anna", "B", "ACTIVE", False), ("c1", "Zoe", "B", "ACTIVE", True)]


def test_null_equals_null_but_not_empty(spark):
    raw = log(spark, [("c1", None, "B", "ACTIVE", 0), ("c1", None, "B", "ACTIVE", 1),
                      ("c1", "", "B", "ACTIVE", 2)])
    assert len(versions(mart.dim_customer(raw))) == 2


def test_intervals_are_contiguous_with_one_current(spark, odd):
    dim = mart.dim_customer(spark.read.parquet(f"{odd}/raw_customers.parquet"))
    assert dim.groupBy("customer_id").agg(F.sum(F.col("is_current").cast("int")).alias("n")).where(
        "n != 1"
    ).count() == 0
    assert dim.select("customer_key").distinct().count() == dim.count()
    from pyspark.sql import Window

    w = Window.partitionBy("customer_id").orderBy("valid_from")
    gaps = dim.withColumn("next_from", F.lead("valid_from").over(w)).where(
        ~F.col("valid_to").eqNullSafe(F.col("next_from"))
    )
    assert gaps.count() == 0


def test_compat_compares_raw_concatenation(spark):
    raw = log(spark, [("c1", "ab", "c", "active", 0), ("c1", "a", "bc", "active", 1),
                      ("c1", "A", "bc", "active", 2)])
    got = versions(mart.dim_customer_compat(raw))
    # ('ab','c') -> ('a','bc') is no change; 'a' -> 'A' is one.
    assert [g[1] for g in got] == ["Ab", "A"]
