"""Days of the daily job overlap in their work, and still become visible one by one."""

import pytest

from cardsentry.plans import daily as D
from cardsentry.session import new_run_dir

DAYS = D.batch_days()[:3]


@pytest.mark.parametrize("strict", [True, False])
def test_next_day_loads_while_the_rules_run(spark, sf001, strict):
    steps = []
    job = D.DailyJob(spark, sf001, new_run_dir(spark, "test-turns"), strict=strict)

    def look(day, step):
        steps.append((day, step))
        if step == "done":
            assert max(job.done_days()) == day

    job.run(DAYS, look)
    assert [day for day, step in steps if step == "done"] == DAYS
    assert steps.index((DAYS[1], "transactions")) < steps.index((DAYS[0], "done"))
