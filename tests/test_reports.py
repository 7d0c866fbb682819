"""City rules and whole reports on odd tables, against SQL over a plainly replayed terminal history."""

import pyarrow as pa
import pytest

from cardsentry.plans import daily, fraud
from cardsentry.session import new_run_dir
from tests import plain_history as P
from tests.helpers import assert_same_bag, duckdb_rows

KIND = pa.schema([("terminal_id", pa.string()), ("terminal_type", pa.string()), ("terminal_city", pa.string()),
                  ("terminal_address", pa.string()), ("start_dttm", pa.timestamp("us")), ("end_dttm", pa.timestamp("us")),
                  ("deleted_flg", pa.int32())])


def table(rows):
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), KIND, strict=True)], schema=KIND)


@pytest.fixture(scope="module")
def as_written(odd):
    return table(list(P.as_written(odd)))  # repeats of a version do not change the report


@pytest.fixture(scope="module")
def strict(odd):
    return table(list(P.flat(P.strict(odd))))


@pytest.mark.parametrize("query,sql", [
    (fraud.fraud_city, fraud.CITY_RULE_AS_WRITTEN_SQL), (fraud.fraud_report, fraud.REPORT_AS_WRITTEN_SQL)])
def test_reports_as_written(spark, odd, as_written, query, sql):
    assert_same_bag(query(spark, odd), duckdb_rows(odd, sql, terminal_history=as_written))


@pytest.mark.parametrize("query,sql", [
    (fraud.fraud_city_strict, fraud.CITY_RULE_STRICT_SQL), (fraud.fraud_report_strict, fraud.REPORT_STRICT_SQL),
    (fraud.alert_evidence, fraud.ALERT_EVIDENCE_SQL), (fraud.alert_summary_by_day, fraud.ALERTS_BY_DAY_SQL), (fraud.client_alert_profile, fraud.ALERTS_BY_PASSPORT_SQL)])
def test_strict_reports(spark, odd, strict, query, sql):
    assert_same_bag(query(spark, odd), duckdb_rows(odd, sql, terminal_history=strict))


def test_daily_job_as_written(spark, sf001):
    """Each day's report is a whole evaluation over what was loaded by then."""
    days = daily.batch_days()[:3]
    job = daily.DailyJob(spark, sf001, new_run_dir(spark, "test-as-written"), strict=False)
    report = job.run(days)
    for day in days:
        loaded = fraud.REPORT_AS_WRITTEN_SQL
        for name in ("card_transactions", "passport_blacklist"):
            loaded = loaded.replace(name, f"(SELECT * FROM {name} WHERE batch_date <= DATE '{day}')")
        rows = duckdb_rows(sf001, loaded, terminal_history=table(list(P.as_written(sf001, day))))
        assert_same_bag(report.where(f"report_dt = '{day}'").drop("report_dt"), [r[:-1] for r in rows])
