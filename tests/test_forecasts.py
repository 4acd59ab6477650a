"""Forecasts use the past only, and give every store and caller of the past a finite value."""

from __future__ import annotations

import datetime as dt
import random

from tallyloom.plans.forecasts import caller_churn_forecast, store_sales_forecast
from tests.conftest import numbered


def days(rng, first, last, n):
    span = (last - first).days
    return [(first + dt.timedelta(days=rng.randrange(span))).isoformat() for _ in range(n)]


def test_sales_forecast_follows_each_store(spark):
    rng = random.Random(1)
    start = dt.date(2016, 12, 4)
    past = [f"1,9,2,1.5,{d} 10:00:00" for d in days(rng, dt.date(2016, 1, 1), start, 600)]
    past += ["2,9,-3,1,2016-12-03 00:00:00", "3,9,5,1,2010-01-01 00:00:00", "4,9,x,1,2016-05-05 00:00:00"]
    later = ["1,9,900,1,2016-12-04 00:00:00", "5,9,1,1,2016-12-24 00:00:00"]

    def forecast(lines):
        return {(r.store_id, r.day): r.forecast_qty
                for r in store_sales_forecast(numbered(spark, lines)).collect()}

    found = forecast(past)
    assert found == forecast(past + later)
    assert len(found) == 3 * 28 and {s for s, _ in found} == {"1", "2", "3"}
    of_first = [q for (store, _), q in found.items() if store == "1"]
    assert 2.5 < sum(of_first) / 28 < 4.5
    assert all(q == 0 for (store, _), q in found.items() if store == "3")


def test_churn_forecast_tells_regular_callers_from_lost_ones(spark):
    rng = random.Random(2)
    lines = []
    for i in range(150):
        lines += [f"regular{i},b,{d} 10:00:00" for d in days(rng, dt.date(2016, 1, 1), dt.date(2016, 12, 1), 40)]
        lines += [f"lost{i},b,{d} 10:00:00" for d in days(rng, dt.date(2016, 1, 1), dt.date(2016, 7, 1), 3)]
    later = ["lost1,b,2016-12-01 00:00:00", "new,b,2016-12-05 00:00:00"]
    found = {r.caller: r.p_active for r in caller_churn_forecast(numbered(spark, lines + later)).collect()}
    assert found == {r.caller: r.p_active for r in caller_churn_forecast(numbered(spark, lines)).collect()}
    assert len(found) == 300
    assert min(found[f"regular{i}"] for i in range(150)) > 0.9
    assert max(found[f"lost{i}"] for i in range(150)) < 0.1


def test_churn_forecast_without_a_past_to_learn_from(spark):
    lines = numbered(spark, ["a,b,2016-11-20 10:00:00", ",b,2016-11-20 10:00:00", "c,b,2016-12-20 10:00:00"])
    assert [tuple(r) for r in caller_churn_forecast(lines).collect()] == [("a", 0.5)]
