"""Property tests on random made-up change logs: history and latest images against a
brute-force reading of the same rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerwise.operators.latest import latest_per_key
from ledgerwise.plans import mart
from ledgerwise.schemas import RAW_SCHEMAS

T0 = dt.datetime(2025, 1, 1)
names = st.sampled_from(["anna", "Anna", "bob", None, ""])
statuses = st.sampled_from(["active", "ACTIVE", "blocked", None])
rows = st.lists(
    st.tuples(st.sampled_from(["c1", "c2", "c3"]), names, names, statuses, st.integers(0, 5)),
    min_size=1, max_size=25,
)


def to_df(spark, log):
    data = [(i, f, l, None, s, None, T0 + dt.timedelta(hours=h), "CORE_DB") for i, f, l, s, h in log]
    return spark.createDataFrame(data, RAW_SCHEMAS["raw_customers"])


def key(v):
    return (v is not None, v if v is not None else "")


def title(v):
    if v is None:
        return None
    return v[:1].upper() + v[1:].lower() if v else v


def brute_history(log):
    out = []
    for cid in sorted({r[0] for r in log}):
        mine = [r for r in log if r[0] == cid]
        winners = {}
        for r in mine:
            best = winners.get(r[4])
            cand = tuple(key(x) for x in (r[1], r[2], None, r[3], None, "CORE_DB"))
            if best is None or cand > best[0]:
                winners[r[4]] = (cand, r)
        versions, current = [], None
        for h in sorted(winners):
            r = winners[h][1]
            state = (title(r[1]), title(r[2]), r[3].upper() if r[3] else r[3])
            if current is None or state != current:
                versions.append((cid, *state, h))
                current = state
        for i, v in enumerate(versions):
            nxt = versions[i + 1][4] if i + 1 < len(versions) else None
            out.append((*v, nxt))
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_history_matches_brute_force(spark, log):
    got = [
        (r["customer_id"], r["first_name"], r["last_name"], r["status"],
         int((r["valid_from"] - T0).total_seconds() // 3600),
         None if r["valid_to"] is None else int((r["valid_to"] - T0).total_seconds() // 3600))
        for r in mart.dim_customer(to_df(spark, log)).collect()
    ]
    assert sorted(got, key=repr) == brute_history(log)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_latest_image_matches_brute_force(spark, log):
    got = {r["id"]: (r["first_name"], r["last_name"], r["status"], r["_ingested_at"])
           for r in latest_per_key(to_df(spark, log), ["id"]).collect()}
    expected = {}
    for i, f, l, s, h in log:
        cand = (h, tuple(key(x) for x in (f, l, None, s, None, "CORE_DB")))
        if i not in expected or cand > expected[i][0]:
            expected[i] = (cand, (f, l, s, T0 + dt.timedelta(hours=h)))
    assert got == {i: v[1] for i, v in expected.items()}
