"""Weekly profiles from daily summaries against exact ones in plain Python."""

import datetime as dt
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from sensorlake.plans import daily_summaries, pipeline
from sensorlake.sources.landing import Landing

FEEDS = {"accelerometer_landing": "timestamp", "step_trainer_landing": "sensorreadingtime"}


def monday(ms):
    day = dt.date(1970, 1, 1) + dt.timedelta(days=ms // 86_400_000)
    return day - dt.timedelta(days=day.weekday())


def check(profile, feeds):
    columns = defaultdict(list)
    for table, rows in feeds.items():
        for r in rows.collect():
            if r[FEEDS[table]] is not None:
                for name, value in r.asDict().items():
                    columns[monday(r[FEEDS[table]]), table, name].append(value)
    got = {(r["week_start"], r["table_name"], r["column_name"]): r for r in profile.collect()}
    assert got.keys() == columns.keys()
    errors = []
    for key, values in columns.items():
        r, known = got[key], sorted(v for v in values if v is not None)
        assert (r["row_count"], r["null_count"]) == (len(values), len(values) - len(known))
        errors.append(abs(r["distinct_est"] - len(set(known))) / max(len(set(known)), 1))
        if not known or isinstance(known[0], str):
            assert r["median_est"] is None
        else:
            below, upto = bisect_left(known, r["median_est"]), bisect_right(known, r["median_est"])
            assert below < upto and below <= 0.51 * len(known) and upto >= 0.49 * len(known)
    assert max(errors) <= 0.1 and sum(e > 0.05 for e in errors) <= 0.05 * len(errors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile(spark, data_dir, folder):
    land = Landing(spark, os.path.join(data_dir, folder))
    store = pipeline.ZoneStore.fresh(spark)
    daily_summaries.add_readings(store, land.readings(), land.steps())
    check(daily_summaries.weekly_profile(store), {"accelerometer_landing": land.readings(), "step_trainer_landing": land.steps()})


def test_late_readings_change_their_day_only(spark, data_dir):
    land = Landing(spark, os.path.join(data_dir, "sf0.001"))
    late = "timestamp % 86400000 < 40000000 AND timestamp BETWEEN 1710028800000 AND 1710287999999"
    store = pipeline.ZoneStore.fresh(spark)
    daily_summaries.add_readings(store, land.readings().where(f"NOT coalesce({late}, false)"), land.steps())
    files = set(store.table(daily_summaries.TABLE).inputFiles())
    daily_summaries.add_readings(store, land.readings().where(late), land.steps().limit(0))
    changed = files ^ set(store.table(daily_summaries.TABLE).inputFiles())
    days = {f.split("day=")[1][:10] for f in changed}
    assert days and days <= {"2024-03-10", "2024-03-11", "2024-03-12"}
    check(daily_summaries.weekly_profile(store), {"accelerometer_landing": land.readings(), "step_trainer_landing": land.steps()})
