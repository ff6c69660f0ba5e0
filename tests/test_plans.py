"""Whole runs: what they write, what they return, and when they fail."""

from __future__ import annotations

import glob
import json
import os

import pytest

from pricelens.operators.star import StarSchema
from pricelens.plans import export, modelling, monthly
from pricelens.sources.tables import Tables


def json_array(folder):
    parts = glob.glob(os.path.join(folder, "part-*"))
    assert len(parts) == 1
    return json.load(open(parts[0], encoding="utf-8"))


def test_build_marts_writes_everything_then_fails_on_an_error_check(spark, sf001, tmp_path):
    charges = Tables(spark, sf001).standard_charges
    out = str(tmp_path / "marts")
    with pytest.raises(modelling.DataCheckError, match="unique:dim_hospital.hospital_id"):
        modelling.build_marts_to(spark, charges, out)
    for table in ("mart_cash_price_comparison", "mart_price_variation", "mart_cash_vs_negotiated", "quality_report"):
        assert os.path.isdir(os.path.join(out, table))
    tables = modelling.build_marts_to(spark, charges, str(tmp_path / "again"), fail_on_error=False)
    star = StarSchema(charges)
    assert tables.comparison.exceptAll(star.comparison).count() == 0
    assert tables.variation.count() == star.variation.count()
    assert {r.test for r in tables.report.collect()} >= {"unique:dim_service.service_key"}
    assert {r.name for r in spark.catalog.listTables()} >= {"dim_service", "fct_standard_charges"}


def test_export_all_marts_writes_four_arrays_with_dates_as_text(spark, sf001, tmp_path):
    out = str(tmp_path / "site")
    hospitals = export.export_all_marts_to(spark, Tables(spark, sf001).standard_charges, out)
    exported = json_array(os.path.join(out, "hospitals"))
    assert len(exported) == hospitals.count()
    dated = [h["mrf_last_updated"] for h in exported if h["mrf_last_updated"] is not None]
    assert dated and all(isinstance(d, str) and len(d) == 10 for d in dated)
    assert all("pct_rows_with_cpt" in h for h in exported)
    star = StarSchema(Tables(spark, sf001).standard_charges)
    assert len(json_array(os.path.join(out, "comparison"))) == star.comparison.count()
    assert len(json_array(os.path.join(out, "variation"))) == star.variation.count()
    assert len(json_array(os.path.join(out, "cash_vs_negotiated"))) == star.cash_vs_negotiated.count()


def test_monthly_run_reports_every_registered_hospital(spark, sf001, tmp_path):
    out = str(tmp_path / "month")
    summary = monthly.monthly_refresh_to(spark, sf001, out).collect()
    registry = Tables(spark, sf001).hospital_registry
    assert {r.hospital_id for r in summary} == {r.hospital_id for r in registry.select("hospital_id").collect()}
    assert all(r.n_parsed == r.n_rejected + r.n_staged for r in summary)
    staged = sum(r.n_staged for r in summary)
    assert spark.read.parquet(os.path.join(out, "staging")).count() == staged
    assert len(json_array(os.path.join(out, "site", "comparison"))) > 0
    for report in ("discovered_urls", "failed_downloads", "unreadable_files", "rejected_counts", "ingest_run_report"):
        assert os.path.isdir(os.path.join(out, "reports", report))
    assert glob.glob(os.path.join(out, "raw", "*", "*", "*"))


def test_monthly_run_stages_a_newly_landed_file(spark, tiny, tmp_path):
    """The price file is made up for the test."""
    tables, root = Tables(spark, tiny), tmp_path / "tables"
    root.mkdir()
    for name in ("hospital_registry", "pointer_pages", "mrf_files", "csv_records", "json_roots", "json_items"):
        os.symlink(f"{tiny}/{name}.parquet", root / f"{name}.parquet")
    hospital = tables.mrf_files.join(tables.hospital_registry, "hospital_id").first().hospital_id
    body = b"hospital_name\nMade Up Clinic\ndescription,code | 1,code | 1 | type\nNew service,99999,CPT\n"
    payload = [(1, hospital, "2099-01-01", "https://example.com/new.csv", bytearray(body))]
    columns = "payload_id bigint, hospital_id string, fetched_on string, url string, content binary"
    spark.createDataFrame(payload, columns).write.parquet(str(root / "mrf_payloads.parquet"))
    out = str(tmp_path / "month")
    lines = {r.hospital_id: r for r in monthly.monthly_refresh_to(spark, str(root), out, fail_on_error=False).collect()}
    assert (lines[hospital].path, lines[hospital].n_staged) == (f"raw/{hospital}/2099-01-01/new.csv", 1)
    staged = spark.read.parquet(os.path.join(out, "staging"))
    assert [r.description for r in staged.where(staged.hospital_id == hospital).collect()] == ["New service"]
    assert staged.select("hospital_id").distinct().count() > 1


def test_monthly_run_goes_on_when_a_hospital_lands_nothing(spark, tiny, tmp_path):
    """The payloads are made up for the test; one is a damaged archive."""
    tables, root = Tables(spark, tiny), tmp_path / "tables"
    root.mkdir()
    for name in ("hospital_registry", "pointer_pages", "mrf_files", "csv_records", "json_roots", "json_items"):
        os.symlink(f"{tiny}/{name}.parquet", root / f"{name}.parquet")
    first, second = sorted(r.hospital_id for r in tables.hospital_registry.select("hospital_id").distinct().collect())[:2]
    body = b"hospital_name\nMade Up Clinic\ndescription,code | 1,code | 1 | type\nNew service,99999,CPT\n"
    payloads = [(1, first, "2099-01-01", "https://example.com/a.csv.gz", b"damaged"), (2, second, "2099-01-01", "https://example.com/b.csv", body)]
    columns = "payload_id bigint, hospital_id string, fetched_on string, url string, content binary"
    spark.createDataFrame(payloads, columns).write.parquet(str(root / "mrf_payloads.parquet"))
    lines = {r.hospital_id: r for r in monthly.monthly_refresh_to(spark, str(root), str(tmp_path / "month"), fail_on_error=False).collect()}
    assert (lines[second].path, lines[second].n_staged) == (f"raw/{second}/2099-01-01/b.csv", 1)
    assert lines[first].path is None or "2099" not in lines[first].path
