"""Overdue alerts: the size of micro-batches and restarts make no difference."""

import os

from pyspark.sql import functions as F

from support import duck_rows, spark_rows
from thermaudit.plans.params import bind_sql
from thermaudit.sources.tables import scan_tables
from thermaudit.streaming import overdue


def test_batches_and_restarts_raise_the_same_alerts_once(spark, small_dir, small_duck, tmp_path):
    tables, landing, folder = scan_tables(spark, small_dir), str(tmp_path / "landing"), str(tmp_path / "run")
    expected = duck_rows(small_duck, bind_sql(overdue.OVERDUE_REINSPECTION_ALERTS_SQL, days=60))
    cuts = [r[0] for r in tables.steps.selectExpr("inline(transform(percentile_approx(unix_micros(cast(updated_at as timestamp)), array(0.3, 0.6)), x -> struct(x)))").collect()]
    moment = F.expr("unix_micros(cast(updated_at as timestamp))")
    raised = set()
    for low, high in zip([0, *cuts], [*cuts, 2**62]):
        # Files arrive in the order of `updated_at`; each run resumes where the last one stopped.
        tables.steps.where((moment > low) & (moment <= high)).coalesce(1).write.mode("append").parquet(landing)
        got = overdue.stream_overdue_alerts(spark, landing, tables, folder, days=60, max_files_per_trigger=1)
        ids = {r.step_id for r in got.select("step_id").collect()}
        assert raised <= ids
        raised = ids
    assert len(expected) > 10 and spark_rows(got) == expected
    assert len(os.listdir(landing)) > 3
    batches = overdue.overdue_alerts_table(spark, folder).read().select("raised_in").distinct().count()
    assert batches >= 2
