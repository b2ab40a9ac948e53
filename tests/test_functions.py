"""Column functions on small rows built here, odd rows included."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwise.functions import json as J
from ledgerwise.functions import keys, money, parsing, rules, text
from ledgerwise.session import configure


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_title_case_breaks_at_every_non_alphanumeric(spark):
    cases = {
        " anna-mariia\t": "Anna-Mariia",
        "o'NEIL": "O'Neil",
        "ВАСИЛЬ іван": "Василь Іван",
        "2pac smith": "2pac Smith",
        " olena　": "Olena",
        "": "",
        None: None,
    }
    for raw, expected in cases.items():
        assert one(spark, text.title_case, raw) == expected, raw


def test_trim_keeps_inner_whitespace(spark):
    assert one(spark, text.trim_unicode, "\t a\nb  ") == "a\nb"
    assert one(spark, text.digits_only, "+38 (067) 123-45-67") == "380671234567"


def test_instant_parsing(spark):
    p = parsing.parse_instant
    assert str(one(spark, p, "2024-01-01T10:00:00+02:00")) == "2024-01-01 08:00:00"
    assert str(one(spark, p, "2024-01-01 10:00:00")) == "2024-01-01 10:00:00"
    assert str(one(spark, p, "2024-01-01T10:00:00.123Z")) == "2024-01-01 10:00:00.123000"
    assert one(spark, p, "01/02/2024 10:00:00") is None
    assert one(spark, p, "2024-13-01T10:00:00Z") is None
    assert one(spark, p, "2024-01-01T10:00:00.1234567Z") is None


def test_decimal_and_date_parsing(spark):
    d = parsing.parse_decimal
    assert one(spark, d, "-12.5") == Decimal("-12.500000000")
    assert one(spark, d, "5.") == Decimal("5.000000000")
    for junk in ["N/A", "1 000.00", "5,000.00", "", "--", "1.1234567891"]:
        assert one(spark, d, junk) is None, junk
    assert str(one(spark, parsing.parse_ymd, "2024-1-5")) == "2024-01-05"
    assert one(spark, parsing.parse_ymd, "2024") is None
    assert one(spark, parsing.parse_ymd, "2024-02-30") is None
    assert one(spark, parsing.parse_ymd, "05.01.2024") is None
    assert str(one(spark, parsing.parse_dmy, "05.01.2024")) == "2024-01-05"


def test_json_fields(spark):
    doc = '{"s": "x", "n": 7, "b": true, "o": {"a": 1}, "a": [1], "z": null}'
    df = spark.createDataFrame([(doc,), ("{truncated",), ("[1, 2]",)], "v string")
    v = J.parse(F.col("v"))
    row = df.select(
        *[J.scalar_text(J.field(v, f"$.{k}")).alias(k) for k in "snboaz"],
        J.kind(J.field(v, "$.o")).alias("ko"),
        J.is_object_text(F.col("v")).alias("obj"),
    ).collect()
    assert row[0]["s"] == "x" and row[0]["n"] == "7" and row[0]["b"] == "true"
    assert row[0]["o"] is None and row[0]["a"] is None and row[0]["z"] is None
    assert row[0]["ko"] == "object"
    assert [r["obj"] for r in row] == [True, False, False]


def test_scalar_texts_need_no_schema(spark):
    # Made-up values, among them strings that look like other types.
    values = {'"{}"': "{}", '"null"': "null", '"say \\"x\\""': 'say "x"', "1.50": "1.5", "-0.0000001": "-0.0000001",
              "false": "false", '""': "", "null": None, "[]": None, "{}": None}
    df = spark.createDataFrame([(v,) for v in values], "v string")
    found = df.select("v", J.scalar_text(J.parse(F.col("v"))).alias("text"))
    assert {r["v"]: r["text"] for r in found.collect()} == values
    assert "schema" not in found._jdf.queryExecution().optimizedPlan().toString().lower()


def test_json_must_be_one_whole_document(spark):
    # Deliberately malformed payloads, made up for the test.
    bad = ['{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1},"end"] x', '', ' ']
    good = ['{"a":1}', ' {"a":0,"a":1}\n']
    configure(spark)
    df = spark.createDataFrame([(t,) for t in bad + good], "v string")
    texts = df.select("v", J.is_object_text(F.col("v")).alias("ok")).collect()
    assert {r["v"] for r in texts if r["ok"]} == set(good)
    docs = J.with_document(df, "v").where(J.is_object_doc(F.col("v"), F.col("_doc")))
    found = docs.select("v", J.scalar_text(J.field(F.col("_doc"), "$.a")).alias("a")).collect()
    assert {(r["v"], r["a"]) for r in found} == {(t, "1") for t in good}


def test_transaction_rules(spark):
    cases = [
        ("Pokupka: SILPO, KYIV", "POS Purchase", "Debit"),
        ("Povernennya: Apple.com/bill", "Online Subscription", "Credit"),
        ("INTEREST_CHARGE_NOV25", "System Charge", "Debit"),
        ("interestXcharge", "System Charge", "Debit"),
        ("Perekaz na kartu", "P2P Transfer", "Credit"),
        ("Oplata: line\nbreak", "Bill Payment", "Debit"),
        (None, "Other", "Debit"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "d string")
    out = df.select(
        rules.transaction_type(F.col("d")).alias("t"), rules.transaction_category(F.col("d")).alias("c")
    ).collect()
    assert [(r["t"], r["c"]) for r in out] == [(c[1], c[2]) for c in cases]


def test_merchant_names(spark):
    cases = [
        ("Pokupka: SILPO, KYIV", "SILPO", "SILPO"),
        ("POKUPKA: Shop 1 #12", "Shop 1", None),
        ("Oplata: x\ny, z", None, None),
        ("Apple.com/bill", "Apple.com/bill", "Apple.com/bill"),
        ("Oplata: , KYIV", None, ""),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "d string")
    out = df.select(
        rules.merchant_name(F.col("d")).alias("m"), rules.merchant_name_exact_prefix(F.col("d")).alias("c")
    ).collect()
    assert [(r["m"], r["c"]) for r in out] == [(c[1], c[2]) for c in cases]


def test_conversion_is_exact(spark):
    df = spark.createDataFrame(
        [(Decimal("-15.50"), "EUR", Decimal("41.25")), (Decimal("1.123456789"), "USD", Decimal("38.551234")),
         (Decimal("10"), "UAH", None), (Decimal("10"), "USD", None), (Decimal("10"), None, Decimal("2"))],
        "a decimal(38,9), c string, r decimal(38,9)",
    )
    out = [r["u"] for r in df.select(money.to_base_currency(F.col("a"), F.col("c"), F.col("r")).alias("u")).collect()]
    assert out[0] == Decimal("-639.375000000")
    assert out[1] == Decimal("43.310645562")  # 43.3106455616... rounded half up
    assert out[2] == Decimal("10.000000000")
    assert out[3] is None and out[4] is None


def test_surrogate_keys_are_null_safe(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("a", None)], "x string, y string")
    k = [r["k"] for r in df.select(keys.surrogate_key(F.col("x"), F.col("y")).alias("k")).collect()]
    assert len({k[0], k[1], k[2]}) == 3 and k[0] == k[3]


def test_conversion_keeps_large_rates_and_amounts(spark):
    rows = [("2.5", "182345.123456789"), ("200000000000000", "41.5"), ("-0.000000001", "0.5"), (None, "2"), ("2", None)]
    df = spark.createDataFrame(rows, "a string, r string").select(
        money.exact_product(F.col("a").cast("decimal(38,9)"), F.col("r").cast("decimal(38,9)")).alias("u")
    )
    got = [r["u"] if r["u"] is None else format(r["u"], "f") for r in df.collect()]
    assert got == ["455862.808641973", "8300000000000000.000000000", "-0.000000001", None, None]
