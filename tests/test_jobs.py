"""Jobs that write: every promised table is read back from a temporary folder."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from fundscope.operators.reports import latest_run_rows
from fundscope.plans import collecting, exporting, loading, mining, preparing
from fundscope.schemas import ETL_RUNS, SCRAPING_LOGS


def test_load_writes_every_table_and_a_rerun_replaces_derived_rows(spark, small_root, tmp_path):
    paths = {"out_base": f"{tmp_path}/companies", "runs_path": f"{tmp_path}/runs",
             "quarantine_path": f"{tmp_path}/quarantine", "derived_base": f"{tmp_path}/derived"}
    batches = spark.read.parquet(f"{small_root}/landed_records.parquet") \
        .select("batch_id").distinct().count()
    for n in (1, 2):
        merged = loading.upsert_landed_records(spark, small_root, version=n, **paths)
        companies = merged.count()
        assert spark.read.parquet(f"{tmp_path}/companies/version={n}").count() == companies
        for name in ("text_analysis", "predictions"):
            assert spark.read.parquet(f"{tmp_path}/derived/{name}").count() == companies
        runs = spark.read.schema(ETL_RUNS).parquet(paths["runs_path"])
        assert Counter(r.status for r in runs.collect()) == {"running": n * batches,
                                                             "success": n * batches}
        latest = latest_run_rows(runs).collect()
        assert sorted(r.run_id for r in latest) == list(range(1, n * batches + 1))
        assert all(r.records_extracted == r.records_inserted + r.records_updated + r.failed_records
                   and r.completed_at >= r.started_at for r in latest)


def test_ingestion_logs_sources_and_quarantines_payloads(spark, small_root, tmp_path):
    loading.ingest_feed_payloads(spark, small_root, runs_path=f"{tmp_path}/runs",
                                 quarantine_path=f"{tmp_path}/quarantine",
                                 log_path=f"{tmp_path}/log")
    logged = spark.read.schema(SCRAPING_LOGS).parquet(f"{tmp_path}/log").collect()
    audit = {r.source_name: r for r in collecting.source_audit(spark, small_root).collect()}
    assert {r.source_name for r in logged} == set(audit) - {collecting.WEB_SCRAPER}
    assert all(r.records_scraped == audit[r.source_name].records_scraped and r.log_id > 0
               for r in logged)
    payloads = {r.row_id for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()
                if r.source_table == "feed_payloads"}
    assert payloads == {r.row_id for r in exporting.quarantine_inputs(spark, small_root).collect()
                        if r.source_table == "feed_payloads"}


def test_page_job_logs_start_and_end(spark, small_root, tmp_path):
    profiles = collecting.scrape_company_pages(spark, small_root, f"{tmp_path}/log",
                                               f"{tmp_path}/profiles").count()
    log = spark.read.schema(SCRAPING_LOGS).parquet(f"{tmp_path}/log").orderBy("log_id").collect()
    assert [(r.status, r.records_scraped) for r in log] == [("in_progress", 0),
                                                            ("success", profiles)]


def test_cascading_delete_writes_survivors(spark, small_root, tmp_path):
    links = preparing.cascade_delete_companies(spark, small_root, str(tmp_path))
    kept = spark.read.parquet(f"{tmp_path}/startups.parquet")
    assert kept.filter("operating_status = 'closed'").isEmpty() and not kept.isEmpty()
    assert spark.read.parquet(f"{tmp_path}/startup_investors.parquet").count() == links.count()


def test_derived_table_is_replaced(spark, small_root, tmp_path):
    for _ in range(2):
        rows = mining.build_text_analysis(spark, small_root, f"{tmp_path}/text_analysis").count()
    assert rows == spark.read.parquet(f"{small_root}/startups.parquet").count()


def test_reports_are_exported_in_order_with_nulls(spark, small_root, tmp_path):
    rows = exporting.export_reports(spark, small_root, str(tmp_path)).collect()
    by_report = {}
    for r in sorted(rows, key=lambda r: (r.report, r.position)):
        by_report.setdefault(r.report, []).append((r.position, json.loads(r.record)))
    history = [record["run_id"] for _, record in by_report["etl_runs"]]
    assert history == sorted(history, reverse=True)
    for name, records in by_report.items():
        assert [p for p, _ in records] == list(range(1, len(records) + 1))
        assert len({tuple(record) for _, record in records}) == 1, name
        assert spark.read.text(f"{tmp_path}/{name}").count() == len(records)


def test_quarantine_names_each_failing_column(spark, odd_root):
    rows = [tuple(r) for r in exporting.quarantine_inputs(spark, odd_root).collect()]
    assert len(rows) == len(set(rows))
    rejected = {(r.seq, reason) for r in preparing.validate_records(spark, odd_root).collect()
                for reason in r.reasons}
    assert {(i, reason) for table, i, reason in rows if table == "landed_records"} == rejected
