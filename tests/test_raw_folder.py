"""Round trip through real files: tables written as a raw folder and read back."""

from __future__ import annotations

import csv
import io
import os

import pyarrow.parquet as pq

from pricelens.plans.ingest import raw_sources as table_sources
from pricelens.plans.ingest import staged_rows
from pricelens.sources import raw_folder


def write_raw_folder(folder: str, sf_dir: str, chosen: dict) -> None:
    """Write the chosen file of each hospital from the record tables as a real file."""
    records, roots, items = {}, {}, {}
    for r in pq.read_table(f"{sf_dir}/csv_records.parquet").to_pylist():
        records.setdefault(r["file_id"], []).append((r["record_no"], r["cells"]))
    for r in pq.read_table(f"{sf_dir}/json_roots.parquet").to_pylist():
        roots[r["file_id"]] = r["root"]
    for r in pq.read_table(f"{sf_dir}/json_items.parquet").to_pylist():
        items.setdefault(r["file_id"], []).append((r["item_no"], r["item"]))
    for source in chosen.values():
        target = os.path.join(folder, source["path"].split("/", 1)[1])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        if source["format"] == "csv":
            buf = io.StringIO()
            writer = csv.writer(buf, lineterminator="\n")
            for _, cells in sorted(records.get(source["file_id"], [])):
                writer.writerow(cells)
            body = buf.getvalue()
        else:
            root = roots[source["file_id"]].rstrip()
            listed = ", ".join(text for _, text in sorted(items.get(source["file_id"], [])))
            body = root[:-1].rstrip() + ', "standard_charge_information": [' + listed + "]}"
        with open(target, "w", encoding="utf-8", newline="") as out:
            out.write(body)


def test_raw_folder_stages_the_same_rows_as_the_tables(spark, sf001, tmp_path):
    tables = table_sources(spark, sf001)
    chosen = {r.hospital_id: r.asDict() for r in tables.chosen().collect()}
    json_ids = {r.file_id for r in tables.json_roots.select("file_id").collect()}
    csv_ids = {r.file_id for r in tables.csv_records.select("file_id").distinct().collect()}
    usable = {h: s for h, s in chosen.items()
              if (s["format"] == "csv" and s["file_id"] in csv_ids) or (s["format"] == "json" and s["file_id"] in json_ids)}
    folder = str(tmp_path / "raw")
    write_raw_folder(folder, sf001, usable)
    from_files = raw_folder.raw_sources(spark, tables.registry, folder)
    listing = {r.hospital_id: r for r in from_files.files.collect()}
    assert set(listing) == set(usable)
    assert all(listing[h].path == usable[h]["path"] for h in usable)
    expected = staged_rows(tables)
    expected = expected.join(spark.createDataFrame([(h,) for h in usable], "hospital_id string"), "hospital_id")
    got = staged_rows(from_files)
    assert got.count() == expected.select(got.columns).count()
    assert got.exceptAll(expected.select(got.columns)).count() == 0


def test_wide_late_and_oddly_named_files_load_whole(spark, tmp_path):
    """The files are made up for the test."""
    files = {
        ("h1", "x y.csv"): b"a," * 599 + b"last\n\n\"two\nlines\",b\n",
        ("h2", "x%20y.json"): b" " * 3000 + b'{"hospital_name": "H", "standard_charge_information": [{"description": "d"}]}',
        ("_h3", "_prices.csv"): b"hidden",
        ("h4", ".x.csv"): b"hidden too",
    }
    for (hospital, name), body in files.items():
        folder = tmp_path / "raw" / hospital / "2026-01-01"
        folder.mkdir(parents=True)
        (folder / name).write_bytes(body)
    registry = spark.createDataFrame([("h1",), ("h2",), ("_h3",), ("h4",)], "hospital_id string")
    sources = raw_folder.raw_sources(spark, registry, str(tmp_path / "raw"))
    records = [r.cells for r in sources.csv_records.orderBy("record_no", "cells").collect()]
    assert records == [["a"] * 599 + ["last"], ["hidden"], ["hidden too"], ["two\nlines", "b"]]
    assert [r.item for r in sources.json_items.collect()] == ['{"description": "d"}']


def test_hospitals_without_any_file_are_passed_over(spark, tmp_path):
    for hospital in ("h1", "h2", "h3"):
        (tmp_path / "raw" / hospital / "2026-01-01").mkdir(parents=True)
    assert raw_folder.list_raw_files(spark, str(tmp_path / "raw")).collect() == []
    (tmp_path / "raw" / "h2" / "2026-01-01" / "a.csv").write_bytes(b"a")
    assert [(r.hospital_id, r.length) for r in raw_folder.list_raw_files(spark, str(tmp_path / "raw")).collect()] == [("h2", 1)]
    assert raw_folder.list_raw_files(spark, str(tmp_path / "none")).collect() == []


def test_exactly_the_valid_json_is_read(spark):
    """The texts are made up for the test."""
    from pricelens.sources.nested_json import file_metadata, readable_files

    texts = ['{"version": "1", "version": "2"}', '{"version": "3"} junk', '{"version": "4"}, {}', "", '\ufeff {"version": 3.10}\n']
    roots = spark.createDataFrame(list(enumerate(texts)), "file_id long, root string")
    assert [r.version for r in file_metadata(roots).orderBy("file_id").collect()] == ["2", None, None, None, "3.10"]
    items = spark.createDataFrame([(4, "{} x")], "file_id long, item string")
    assert [r.file_id for r in readable_files(roots, items).collect()] == [0]
