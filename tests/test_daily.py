"""The strict daily job: a rerun changes nothing, a stopped run resumes to the same end state."""

from collections import Counter

import pytest

from cardsentry.plans import daily as D
from cardsentry.session import new_run_dir

DAYS = D.batch_days()[:4]


def state(job):
    return {
        "facts": Counter(job.facts().collect()),
        "blacklist": Counter(job.blacklist().collect()),
        "history": Counter(job.history.history_after(DAYS[-1]).collect()),
        "report": Counter(job.report().collect()),
    }


@pytest.fixture(scope="module")
def single_run(spark, sf001):
    job = D.DailyJob(spark, sf001, new_run_dir(spark, "test-daily"), strict=True)
    job.run(DAYS)
    return state(job)


def test_rerun_of_a_day_changes_nothing(spark, sf001, single_run):
    job = D.DailyJob(spark, sf001, new_run_dir(spark, "test-daily-rerun"), strict=True)
    job.run(DAYS)
    job.run_day(DAYS[2], DAYS[1], lambda d, s: None)
    job.run_day(DAYS[3], DAYS[2], lambda d, s: None)
    assert state(job) == single_run


@pytest.mark.parametrize("step", ["transactions", "history"])
def test_resume_after_stop(spark, sf001, single_run, step):
    root = new_run_dir(spark, "test-daily-stop")

    def stop(day, s):
        if day == DAYS[2] and s == step:
            raise D.StopRun(s)

    with pytest.raises(D.StopRun):
        D.DailyJob(spark, sf001, root, strict=True).run(DAYS, stop)
    job = D.DailyJob(spark, sf001, root, strict=True)
    job.run(DAYS)
    assert state(job) == single_run


def test_report_has_each_alert_once(single_run):
    keys = Counter((r["transaction_id"], r["event_type"], r["passport"], r["fio"], r["phone"]) for r in single_run["report"])
    assert all(n == 1 for n in keys.values())
