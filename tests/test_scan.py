"""Running sums and neighbouring rows against brute force, with a key that owns most rows."""

import datetime as dt
import random
from decimal import Decimal

from ledgerwise.operators.scan import neighbours, running_sums

START = dt.datetime(2025, 1, 1)


def rows_of(rng, count):
    """(key, time, id, value) with a hot key, some rows without a key, and up to a few hundred rows a day."""
    keys = ["hot"] * 12 + [None] + [f"k{i}" for i in range(7)]
    return [
        (rng.choice(keys), START + dt.timedelta(hours=rng.choice([rng.randrange(30), rng.randrange(3000)])), f"t{i:05d}",
         None if rng.random() < 0.05 else Decimal(rng.randrange(-10000, 10000)) / 100)
        for i in range(count)
    ]


def by_key(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r[1:3]):
        groups.setdefault(row[0], []).append(row)
    return groups.values()


def test_running_sums_match_brute_force(spark):
    rows = rows_of(random.Random(3), 3000)
    df = spark.createDataFrame(rows, "k string, ts timestamp, id string, v decimal(38,9)")
    ordered = {r["id"]: r["run"] for r in running_sums(df, "k", ["ts", "id"], {"run": "v"}).collect()}
    tied = {r["id"]: r["run"] for r in running_sums(df, "k", ["ts"], {"run": "v"}).collect()}
    expected, expected_tied = {}, {}
    for group in by_key(rows):
        total, at = Decimal(0), {}
        for _, ts, i, v in group:
            total += v or 0
            expected[i] = at[ts] = total
        expected_tied |= {i: at[ts] for _, ts, i, _ in group}
    assert ordered == expected
    assert tied == expected_tied


def test_neighbours_match_brute_force(spark):
    rows = rows_of(random.Random(9), 2000)
    df = spark.createDataFrame(rows, "k string, ts timestamp, id string, v decimal(38,9)")
    found = neighbours(df, "k", ["ts", "id"], ["id", "v"]).collect()
    got = {r["id"]: (r["_prev_id"], r["_prev_v"], r["_next_id"], r["_next_v"]) for r in found}
    expected = {}
    for group in by_key(rows):
        padded = [(None,) * 4, *group, (None,) * 4]
        for before, row, after in zip(padded, group, padded[2:]):
            expected[row[2]] = (*before[2:], *after[2:])
    assert len(found) == len(rows) and got == expected


def test_scans_of_no_rows(spark):
    none = spark.createDataFrame([], "k string, ts timestamp, v long")
    assert running_sums(none, "k", ["ts"], {"run": "v"}).count() == 0
    assert neighbours(none, "k", ["ts"], ["v"]).count() == 0
