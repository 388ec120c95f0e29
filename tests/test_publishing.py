"""Publishing when there is nothing to publish."""

import os

import pytest

from thermaudit import jobs
from thermaudit.plans import protocol
from thermaudit.sources.schemas import REPORT_REQUEST
from thermaudit.sources.sinks import published_counts, published_table, write_report_tables
from thermaudit.sources.tables import scan_tables


@pytest.fixture
def without_requests(spark, small_dir, tmp_path):
    """The small tables with a request table that holds none."""
    for name in os.listdir(small_dir):
        if not name.startswith("report_request"):
            os.symlink(os.path.join(small_dir, name), tmp_path / name)
    spark.createDataFrame([], REPORT_REQUEST).write.parquet(str(tmp_path / "report_request.parquet"))
    return str(tmp_path)


def test_no_requests_give_empty_protocols(spark, without_requests):
    register = jobs.protocol_batch(spark, without_requests)
    assert register.count() == 0 and {"report_id", "step_id", "criticality"} <= set(register.columns)
    assert jobs.publish_protocol_tables(spark, without_requests).count() == 0
    documents = jobs.protocol_documents(spark, without_requests)
    assert documents.count() == 0 and {"report_id", "layout", "register_step_ids"} <= set(documents.columns)


def test_a_dataset_without_rows_keeps_its_columns(spark, tmp_path):
    rows = spark.createDataFrame([("7", 1, [1.5])], "step_id string, report_id int, found array<double>")
    rows = rows.selectExpr("cast(report_id as string) as report_id", "step_id", "found")
    write_report_tables({"register": rows.limit(0)}, str(tmp_path))
    empty = published_table(spark, str(tmp_path), "register")
    assert empty.columns == rows.columns and empty.count() == 0
    assert published_counts(spark, str(tmp_path), ["register", "never written"]).count() == 0
    write_report_tables({"register": rows}, str(tmp_path))
    assert [tuple(r) for r in published_table(spark, str(tmp_path), "register").collect()] == [("1", "7", [1.5])]


def test_header_registers_need_no_photos_and_coverage_grades_once(spark, small_dir):
    tables = scan_tables(spark, small_dir)
    requests = protocol.valid_requests(tables)
    columns = ("step_id", "row_no", "equipment_type_name")
    some = protocol.batch_register(tables.replace(image=tables.image.limit(0)), requests, columns)
    full = protocol.batch_register(tables, requests).select("report_id", *columns)
    assert sorted(map(tuple, some.collect())) == sorted(map(tuple, full.collect()))
    plan = jobs.photo_coverage(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "measured_current" not in plan
