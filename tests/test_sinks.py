"""Writers: staged table, one-hospital replacement, scorecard CSV and JSON exports."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from pricelens.operators import scorecard
from pricelens.plans.ingest import raw_sources, staged_rows
from pricelens.plans.refresh import RefreshOutputs, refresh_one_hospital, refresh_staging_to
from pricelens.schema import CANONICAL_COLUMNS, SCORECARD_COLUMNS
from pricelens.sinks import scorecard as scorecard_sink
from pricelens.sinks import staging
from pricelens.sinks.export import export_json_array
from pricelens.sources.files import SelectionError
from pricelens.sources.tables import Tables


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_staging_round_trip_restores_order_and_keeps_repeats(spark, sf001, tmp_path):
    charges = Tables(spark, sf001).standard_charges
    path = str(tmp_path / "staging")
    staging.write_staging(charges, path)
    back = staging.read_staging(spark, path)
    assert back.columns == CANONICAL_COLUMNS
    assert back.count() == charges.count() and same(back, charges)
    assert os.path.isdir(os.path.join(path, f"hospital_id={charges.first().hospital_id}"))


def test_staging_schema_is_enforced(spark, sf001, tmp_path):
    charges = Tables(spark, sf001).standard_charges
    with pytest.raises(staging.SchemaMismatch):
        staging.write_staging(charges.withColumn("extra", F.lit(1)), str(tmp_path / "a"))
    with pytest.raises(staging.SchemaMismatch):
        staging.write_staging(charges.withColumn("gross_charge", F.col("gross_charge").cast("string")), str(tmp_path / "b"))


def test_one_hospital_write_leaves_the_others_alone(spark, sf001, tmp_path):
    charges = Tables(spark, sf001).standard_charges
    path = str(tmp_path / "staging")
    staging.write_staging(charges, path)
    ids = sorted(r.hospital_id for r in charges.select("hospital_id").distinct().collect())
    target, other = ids[0], ids[1]
    other_files = sorted(glob.glob(os.path.join(path, f"hospital_id={other}", "*")))
    stamps = [os.path.getmtime(f) for f in other_files]
    replacement = charges.filter(F.col("hospital_id") == target).limit(3)
    staging.write_hospital(spark, replacement, path, target)
    back = staging.read_staging(spark, path)
    assert back.filter(F.col("hospital_id") == target).count() == 3
    assert same(back.filter(F.col("hospital_id") != target), charges.filter(F.col("hospital_id") != target))
    assert [os.path.getmtime(f) for f in other_files] == stamps
    staging.write_hospital(spark, replacement.limit(0), path, target)
    assert staging.read_staging(spark, path).filter(F.col("hospital_id") == target).count() == 0


def test_refresh_one_hospital_replaces_only_its_rows(spark, sf001, tmp_path):
    charges = Tables(spark, sf001).standard_charges
    path = str(tmp_path / "staging")
    staging.write_staging(charges, path)
    sources = raw_sources(spark, sf001)
    hospital = sources.chosen().orderBy("hospital_id").first().hospital_id
    back = refresh_one_hospital(spark, sources, path, hospital)
    assert same(back.filter(F.col("hospital_id") != hospital), charges.filter(F.col("hospital_id") != hospital))
    assert same(back.filter(F.col("hospital_id") == hospital), staged_rows(sources, hospital))
    with pytest.raises(SelectionError):
        refresh_one_hospital(spark, sources, path, "no-such-hospital")
    assert same(staging.read_staging(spark, path), back)


def test_full_refresh_is_repeatable(spark, sf001, tmp_path):
    sources = raw_sources(spark, sf001)
    out = RefreshOutputs(str(tmp_path / "stg"), str(tmp_path / "sc"), str(tmp_path / "rep"))
    first = refresh_staging_to(spark, sources, out).collect()
    again = refresh_staging_to(spark, sources, out).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)
    assert len(first) == staged_rows(sources).count()
    missing = {r.hospital_id for r in spark.read.parquet(str(tmp_path / "rep" / "hospitals_without_files")).collect()}
    registered = {r.hospital_id for r in sources.registry.collect()}
    assert missing == registered - {r.hospital_id for r in sources.chosen().collect()}


def test_scorecard_csv_is_one_sorted_file_with_header(spark, sf001, tmp_path):
    card = scorecard.quality_scorecard(Tables(spark, sf001).standard_charges)
    path = str(tmp_path / "scorecard")
    scorecard_sink.write_scorecard(card, path)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    lines = open(parts[0], encoding="utf-8").read().splitlines()
    assert lines[0] == ",".join(SCORECARD_COLUMNS)
    ids = [line.split(",")[0] for line in lines[1:]]
    assert ids == sorted(ids)
    back = scorecard_sink.read_scorecard(spark, path)
    assert [f.dataType.simpleString() for f in back.schema.fields][3] == "bigint"
    assert same(back, card)


def test_json_export_is_one_array_with_explicit_nulls(spark, tmp_path):
    df = spark.createDataFrame([("a", None, 1.5, 2), ("b", "x", None, None)], "k string, s string, d double, n bigint")
    path = str(tmp_path / "out")
    export_json_array(df, path)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    data = json.load(open(parts[0], encoding="utf-8"))
    assert data == [{"k": "a", "s": None, "d": 1.5, "n": 2}, {"k": "b", "s": "x", "d": None, "n": None}]
    export_json_array(df.limit(0), str(tmp_path / "empty"))
    assert json.load(open(glob.glob(str(tmp_path / "empty" / "part-*"))[0])) == []
