"""Street episodes and 28-day histories against brute force, over a busy street and many periods. All crashes are made up."""

import datetime as dt
import random

from crashlens.plans.circumstances import crash_circumstances
from crashlens.plans.streets import secondary_crashes, street_risk_history
from crashlens.operators.staging import stage_crashes
from handmade import raw_crashes

START = dt.datetime(2024, 1, 1)


def crashes():
    rng = random.Random(4)
    at, rows = START, []
    for i in range(600):
        at += dt.timedelta(minutes=rng.choice([0, 10, 30, 30, 31, 600, 60 * 24 * 28, 3000]), seconds=rng.choice([0, 0, 1]))
        rows.append(dict(crash_record_id=f"k{i}", street_name="MAIN ST" if i % 5 else None, crash_date=at.isoformat(timespec="milliseconds"), injuries_fatal=rng.choice(["0", "1", "nan", None])))
    # One episode that lasts longer than a period of the grouping below.
    chain = [dict(crash_record_id=f"c{i}", street_name="LONG ST", crash_date=(START + dt.timedelta(minutes=30 * i)).isoformat(timespec="milliseconds")) for i in range(200)]
    return rows + rows[:9] + chain


def by_street(rows):
    out = {}
    for r in {r["crash_record_id"]: r for r in rows if r["street_name"]}.values():
        out.setdefault(r["street_name"], []).append((dt.datetime.fromisoformat(r["crash_date"]), r["crash_record_id"], r.get("injuries_fatal") == "1"))
    return {street: sorted(found) for street, found in out.items()}


def test_episodes_equal_brute_force_across_periods(spark):
    rows, want = crashes(), []
    for street, found in by_street(rows).items():
        episodes = [[found[0]]]
        for crash in found[1:]:
            if crash[0] - episodes[-1][-1][0] > dt.timedelta(minutes=30):
                episodes.append([])
            episodes[-1].append(crash)
        want += [(street, e[0][0], e[-1][0], len(e), sum(c[2] for c in e)) for e in episodes if len(e) > 1]
    for period in (1, 28):
        got = secondary_crashes(raw_crashes(spark, rows), period_days=period)
        assert sorted(map(tuple, got.collect())) == sorted(want)


def test_history_equals_brute_force(spark):
    rows, want = crashes(), []
    for street, found in by_street(rows).items():
        for at, key, _ in found:
            before = [c for c in found if at - dt.timedelta(days=28) <= c[0] < at]
            want.append((key, street, at, len(before), sum(c[2] for c in before)))
    assert sorted(map(tuple, street_risk_history(raw_crashes(spark, rows)).collect())) == sorted(want)


def test_combinations_at_exactly_the_least_share_count(spark):
    rows = [dict(crash_record_id=str(i), prim_contributory_cause="A" if i < 2 else "B", weather_condition="RAIN" if i < 4 else None, injuries_fatal="1" if i == 0 else None) for i in range(200)]
    found = {(r[0], r[1]): (r.crashes, round(r.lift, 6), r.severe_ratio) for r in crash_circumstances(stage_crashes(raw_crashes(spark, rows))).collect()}
    assert found == {("A", "RAIN"): (2, 50.0, 50.0), ("B", "RAIN"): (2, round(2 / 200 / (198 / 200 * 4 / 200), 6), 0.0)}
    assert crash_circumstances(stage_crashes(raw_crashes(spark, []))).count() == 0
