"""A closed month keeps its reported revenue; the latest month takes up what changes later."""

import datetime as dt
from decimal import Decimal as D

from martforge.plans.closing import booked_revenue, close_months
from martforge.plans.pipeline import published_runs
from martforge.sources.store import TableStore
from martforge.sources.workspace import shared_folder


def _publish(spark, root, days):
    mart = spark.createDataFrame([(dt.date.fromisoformat(d), D(usd)) for d, usd in days.items()], "report_date date, total_revenue_usd decimal(38,2)")
    store = TableStore(spark, f"{root}/warehouse")
    staged = store.stage({"mart_daily_metrics": mart})
    published_runs(spark, root).commit({f"warehouse/{t}": p for t, p in staged.items()}, {f"warehouse/{t}": x for t, x in store.schemas.items()})


def _booked(spark, root):
    return {r.month: (r.closed, int(r.live_revenue_usd), int(r.change_usd), int(r.booked_revenue_usd)) for r in booked_revenue(spark, root).collect()}


def test_closed_months_stay(spark, tmp_path):
    root = f"{shared_folder(spark)}/closing-{tmp_path.name}"
    _publish(spark, root, {"2024-01-05": 10, "2024-01-06": 5, "2024-03-01": 7, "2024-04-01": 1})
    close_months(spark, root)
    # Later deliveries change January, add a day in the empty February, and open two more months.
    _publish(spark, root, {"2024-01-05": 12, "2024-01-06": 5, "2024-02-01": 4, "2024-03-01": 7, "2024-04-01": 2, "2024-05-01": 3, "2024-06-01": 9})
    want = {"2024_01": (True, 17, 2, 15), "2024_02": (True, 4, 4, 0), "2024_03": (True, 7, 0, 7),
            "2024_04": (False, 2, 0, 2), "2024_05": (False, 3, 0, 3), "2024_06": (False, 9, 0, 15)}
    assert _booked(spark, root) == want
    close_months(spark, root)
    want |= {"2024_04": (True, 2, 0, 2), "2024_05": (True, 3, 0, 3)}
    assert _booked(spark, root) == want
    close_months(spark, root)
    assert _booked(spark, root) == want
