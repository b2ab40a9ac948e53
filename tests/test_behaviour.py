"""What customers do: nearness in time, shared categories, and the risk of going silent."""

import datetime as dt
import random
from itertools import combinations

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from ledgerwise.plans import behaviour, churn


def test_rows_are_paired_up_to_exactly_so_many_hours(spark):
    now = dt.datetime(2025, 3, 1, 0, 0)
    micro = dt.timedelta(microseconds=1)
    first = [("a", now - dt.timedelta(hours=3)), ("a", now - dt.timedelta(hours=3) - micro), ("a", now - micro),
             ("a", now), ("a", now + micro), ("b", now - micro), (None, now - micro)]
    pairs = behaviour.followed_by(
        spark.createDataFrame(first, "who string, at timestamp"),
        spark.createDataFrame([("a", now), (None, now)], "who string, at timestamp"), "who", 3,
    )
    assert sorted((r.who, r.first_at) for r in pairs.collect()) == [first[0], first[2]]


def test_common_members_match_brute_force(spark):
    rng = random.Random(2)
    bought = {m: {rng.choice(["", "05411", "5411", "a", "b"]) for _ in range(rng.randint(1, 5))} for m in range(60)}
    bought[99] = {str(i) for i in range(40)}
    rows = [(m, i) for m, items in bought.items() for i in items]
    want = {}
    for a, b in combinations(sorted({i for _, i in rows}), 2):
        has = [sum(x <= items for items in bought.values()) for x in ({a}, {b}, {a, b})]
        if has[2]:
            want[a, b] = (*has, len(bought))
    found = behaviour.common_members(spark.createDataFrame(rows * 2, "m int, i string"), "m", "i").collect()
    assert {(r.item_a, r.item_b): (r.members_a, r.members_b, r.both, r.members) for r in found} == want
    assert behaviour.common_members(spark.createDataFrame([], "m int, i string"), "m", "i").count() == 0


def test_churn_model_beats_the_days_since_the_last_activity(spark):
    # Made-up customers, each active on any day with a chance of their own.
    rng = random.Random(8)
    start = dt.date(2025, 1, 1)
    rows = [(f"c{c}", start + dt.timedelta(days=d), 1, 0, 5.0)
            for c in range(1500) for chance in [rng.choice([0.005, 0.02, 0.05, 0.2])] for d in range(360) if rng.random() < chance]
    days = spark.createDataFrame(rows, "customer_id string, day date, transactions long, events long, spent double").cache()
    earlier, later = start + dt.timedelta(days=240), start + dt.timedelta(days=300)
    model = churn.train(churn.with_outcome(churn.features_before(days, earlier), days, earlier))
    truth = churn.with_outcome(churn.features_before(days, later), days, later)
    scored = churn.risk(truth, model).join(truth.select("customer_id", "silent"), "customer_id").cache()

    def quality(column):
        return BinaryClassificationEvaluator(rawPredictionCol=column, labelCol="silent").evaluate(scored)

    assert quality("churn_risk") > max(0.8, quality("days_since_last") + 0.02)


def test_churn_of_the_smallest_tables(spark, small):
    risks = churn.run_predict_customer_churn(spark, small).collect()
    assert len({r.customer_id for r in risks}) == len(risks) > 0
    assert all(0 < r.churn_risk < 1 and 1 <= r.days_since_last <= churn.LOOK_BACK_DAYS for r in risks)
