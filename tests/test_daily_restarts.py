"""The strict daily job started day by day, late files, lost dimension loads, missing lists."""

import datetime as dt
from collections import Counter

import pytest

from cardsentry.plans import daily as D
from cardsentry.session import new_run_dir

DAYS = D.batch_days()[:3]


def job(spark, data, root):
    return D.DailyJob(spark, data, root, strict=True)


def test_one_start_per_day_equals_one_run(spark, sf001):
    whole = job(spark, sf001, new_run_dir(spark, "test-whole"))
    whole.run(DAYS)
    root = new_run_dir(spark, "test-single-days")

    def stop(day, step):
        raise D.StopRun(step)

    # The first start ends while the dimensions are being loaded.
    loaded = D.load_dimensions_to
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(D, "load_dimensions_to", lambda *a: (loaded(*a), stop(None, "dimensions")))
        with pytest.raises(D.StopRun):
            job(spark, sf001, root).run(DAYS[:1])
    for day in DAYS:
        job(spark, sf001, root).run([day])
    single = job(spark, sf001, root)
    assert Counter(single.report().collect()) == Counter(whole.report().collect())
    assert Counter(single.history.history_after(DAYS[-1]).collect()) == Counter(
        whole.history.history_after(DAYS[-1]).collect())


def test_day_without_terminal_list_stops(spark, sf001):
    late = dt.date(2021, 5, 1)  # no file of that day exists
    with pytest.raises(D.MissingTerminalList):
        job(spark, sf001, new_run_dir(spark, "test-no-list")).run([late])
