"""CSV files of company records: how they are read, and the load of a few of them."""

from __future__ import annotations

import csv
import io

from fundscope.plans import loading
from fundscope.schemas import COMPANY_CSV, ETL_RUNS, STARTUPS
from fundscope.sources.tables import table_path


def test_load(spark, tmp_path):
    # Companies and files are made up for the test.
    files = [(1, "domain,name,total_funding_usd\r\nalpha.example,\" Alpha, Inc. \",5\r\nx\r\n\r\n,Beta,1e20\r\n"),
             (2, "name,domain\nAlpha Two,alpha.example\nStored,https://www.stored.example/x\na,b,c"),
             (3, "name\n"), (4, ""), (5, None)]
    root = f"{tmp_path}/in"
    spark.createDataFrame([(n, f"{n}.csv", None, text) for n, text in files], COMPANY_CSV) \
        .write.parquet(table_path(root, "company_csv"))
    names = [f.name for f in spark.createDataFrame([], STARTUPS).schema]
    stored = {"startup_id": 40, "name": "Stored", "domain": "stored.example"}
    spark.createDataFrame([tuple(map(stored.get, names))], STARTUPS).write.parquet(table_path(root, "startups"))

    outcomes = loading.load_company_csv(
        spark, root, out_base=f"{tmp_path}/companies", runs_path=f"{tmp_path}/runs",
        quarantine_path=f"{tmp_path}/quarantine", derived_base=f"{tmp_path}/derived").collect()
    assert sorted(map(tuple, outcomes)) == [
        (1, 1, " Alpha, Inc. ", "inserted", None, None, None), (1, 2, None, "malformed", None, None, None),
        (1, 3, "Beta", "failed", None, None, None), (2, 1, "Alpha Two", "updated", None, 1, 1),
        (2, 2, "Stored", "updated", 40, None, None), (2, 3, None, "malformed", None, None, None)]
    merged = spark.read.parquet(f"{tmp_path}/companies/version=1")
    assert sorted(r.name for r in merged.collect()) == ["Alpha, Inc.", "Stored"]
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/quarantine").collect())) == [
        (1, 2, "malformed"), (1, 3, "total_funding_usd"), (2, 3, "malformed")]
    runs = {r.status: r for r in spark.read.schema(ETL_RUNS).parquet(f"{tmp_path}/runs").collect()}
    assert set(runs) == {"running", "success"}
    end = runs["success"]
    assert (end.records_extracted, end.records_inserted, end.records_updated, end.failed_records) == (6, 1, 2, 3)
    assert spark.read.parquet(f"{tmp_path}/derived/predictions").count() == 2
