"""Readers and ingest operators on hand-built rows with expected results."""

from __future__ import annotations

import gzip
import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from pricelens.operators import ingest as ops
from pricelens.operators.ingest import RawSources
from pricelens.plans import ingest
from pricelens.sources import discovery, files, landing, nested_json, tall_csv

from .conftest import as_multiset, data_sets


@pytest.mark.parametrize("folder", data_sets())
def test_kept_plus_rejected_is_everything(spark, folder):
    canon = ingest.canonicalize_charges(spark, folder)
    counts = ingest.rejected_counts(spark, folder).agg(F.sum("n_rows"), F.sum("n_rejected"), F.sum("n_kept")).first()
    assert counts[0] == canon.count()
    assert counts[2] == ingest.usable_charges(spark, folder).count()
    assert counts[0] == counts[1] + counts[2]


@pytest.mark.parametrize("folder", data_sets())
def test_canonicalize_is_idempotent(spark, folder):
    once = ingest.canonicalize_charges(spark, folder)
    twice = ops.canonicalize(once)
    assert once.exceptAll(twice).count() == 0


# Hand-built raw tables below are made up for the tests.

LISTING = "file_id bigint, hospital_id string, snapshot string, path string, name string, length bigint, head binary"


def listing(spark, rows):
    return spark.createDataFrame(rows, LISTING)


def test_snapshot_choice_skips_newer_folder_without_price_file(spark):
    rows = [
        (1, "h1", "2026-03-01", "p1", "readme.txt", 10, b"x"),
        (2, "h1", "2026-02-01", "p2", "a.csv", 100, b"a"),
        (3, "h1", "2026-02-01", "p3", "b.JSON", 300, b"{"),
        (4, "h1", "2026-01-01", "p4", "c.csv", 900, b"c"),
        (5, "h2", "2026-01-01", "p5", "csv", 5, b"c"),
    ]
    got = files.latest_snapshot(listing(spark, rows)).collect()
    assert [(r.hospital_id, r.file_id) for r in got] == [("h1", 3)]


def test_format_sniffing_ignores_extension_but_not_a_bom(spark):
    rows = [
        (1, "h", "s", "p", "x.csv", 1, b"  \r\n\t{\"a\": 1}"),
        (2, "h", "s", "p", "y.json", 1, b"\xef\xbb\xbf{\"a\": 1}"),
        (3, "h", "s", "p", "z.JSON", 1, b""),
        (4, "h", "s", "p", "w.csv", 1, b"hospital_name,x"),
        (5, "h", "s", "p", "v.txt", 1, b"{"),
    ]
    got = {r.file_id: r.format for r in files.detect_format(listing(spark, rows)).collect()}
    assert got == {1: "json", 2: "csv", 3: "csv", 4: "csv"}


def test_selection_errors_and_missing_hospitals(spark):
    registry = spark.createDataFrame([("h1", "One"), ("h2", "Two")], "hospital_id string, name string")
    rows = [(1, "h1", "s", "p", "a.csv", 1, b"a"), (2, "hx", "s", "p", "b.csv", 1, b"a")]
    lst = listing(spark, rows)
    missing = files.validate_selection(registry, lst).collect()
    assert [(m.hospital_id, m.name) for m in missing] == [("h2", "Two")]
    assert [r.hospital_id for r in files.select_sources(registry, lst).collect()] == ["h1"]
    with pytest.raises(files.SelectionError):
        files.validate_selection(registry, lst, "nope")
    with pytest.raises(files.SelectionError):
        files.validate_selection(registry, lst, "h2")


def records(spark, file_id, rows):
    return spark.createDataFrame(
        [(file_id, i + 1, cells) for i, cells in enumerate(rows)], "file_id bigint, record_no bigint, cells array<string>"
    )


def test_tall_csv_edge_records(spark):
    recs = records(spark, 7, [
        ["\ufeffHospital_Name", "", "Last_Updated_On", "version", "version"],
        ["General", "N/A", "2026-04-01", "1.0", " 2.0 "],
        ["Description", "Code | 1", "Code | 1 | Type", "Standard_Charge  | Gross", "payer_name", "payer_name",
         "setting"],
        ["MRI\nwith contrast", "70551", "cpt", "$1,200.00", "first", "Payer B", "OUTPATIENT", "extra"],
        ["Short row", " 0042 "],
        ["", " ", "\t"],
        ["Junk price", "1", "RC", "80%", "", "N/A", "both"],
    ])
    lst = listing(spark, [(7, "h7", "s", "p", "f.csv", 1, b"h")])
    out = {r.record_no: r for r in tall_csv.read_tall_csv(recs, lst).collect()}
    assert sorted(out) == [4, 5, 7]
    first = out[4]
    assert (first.hospital_name, first.last_updated_on, first.mrf_version) == ("General", "2026-04-01", "2.0")
    assert first.description == "MRI\nwith contrast" and first.gross_charge == 1200.0
    assert first.payer_name == "Payer B" and first.setting == "OUTPATIENT" and first.hospital_id == "h7"
    assert (out[5].code_1, out[5].gross_charge, out[5].setting) == ("0042", None, None)
    assert out[7].gross_charge is None and out[7].payer_name is None
    binds = {r.column_name: r.position for r in tall_csv.bind_headers(recs).collect()}
    assert binds["standard_charge|gross"] == 3 and binds["payer_name"] == 5


def test_truncated_csv_has_metadata_but_no_rows(spark):
    recs = records(spark, 8, [["hospital_name", "version"], ["Tiny", "3"]])
    lst = listing(spark, [(8, "h8", "s", "p", "f.csv", 1, b"h")])
    assert tall_csv.read_tall_csv(recs, lst).count() == 0
    meta = tall_csv.file_metadata(recs).first()
    assert (meta.hospital_name, meta.version, meta.last_updated_on) == ("Tiny", "3", None)


def test_nested_json_charges_without_payers_and_items_without_charges(spark):
    root = json.dumps({"hospital_name": " Clinic ", "last_updated_on": "2026-01-02", "version": 3})
    items = [
        {"description": "A", "code_information": [{"code": "0611", "type": "RC"}, {"code": 70551, "type": " cpt "}],
         "standard_charges": [{"setting": "inpatient", "gross_charge": "$1,000.00", "payers_information": []},
                              {"setting": "outpatient", "gross_charge": 5, "discounted_cash": True,
                               "payers_information": [{"payer_name": "P", "standard_charge_dollar": "N/A"}]}]},
        {"description": "No charges", "code_information": []},
        {"description": "Null charges", "standard_charges": None},
    ]
    roots = spark.createDataFrame([(1, "\ufeff  " + root)], "file_id bigint, root string")
    its = spark.createDataFrame([(1, i + 1, json.dumps(v)) for i, v in enumerate(items)],
                                "file_id bigint, item_no bigint, item string")
    lst = listing(spark, [(1, "h1", "s", "p", "f.json", 1, b"{")])
    got = sorted(nested_json.read_nested_json(roots, its, lst).collect(), key=lambda r: r.setting)
    assert len(got) == 2
    assert (got[0].setting, got[0].gross_charge, got[0].payer_name) == ("inpatient", 1000.0, None)
    assert (got[1].discounted_cash, got[1].payer_name, got[1].negotiated_dollar) == (1.0, "P", None)
    assert (got[0].code_1, got[0].code_1_type, got[0].code_2, got[0].code_2_type) == ("70551", "cpt", "0611", "RC")
    assert (got[0].hospital_name, got[0].mrf_version) == ("Clinic", "3")


def test_one_cut_off_item_makes_the_file_unreadable(spark):
    roots = spark.createDataFrame([(1, '{"hospital_name": "X"}')], "file_id bigint, root string")
    its = spark.createDataFrame([(1, 1, '{"description": "ok", "standard_charges": [{}]}'), (1, 2, '{"descr')],
                                "file_id bigint, item_no bigint, item string")
    lst = listing(spark, [(1, "h1", "s", "p", "f.json", 1, b"{")])
    assert nested_json.read_nested_json(roots, its, lst).count() == 0
    registry = spark.createDataFrame([("h1", "X")], "hospital_id string, name string")
    empty = spark.createDataFrame([], "file_id bigint, record_no bigint, cells array<string>")
    sources = RawSources(registry, lst, empty, roots, its)
    bad = ops.unreadable_files(sources).collect()
    assert ops.union_charges(sources).count() == 0
    assert ops.unreadable_files(sources).collect() == bad
    assert [(b.file_id, b.reason) for b in bad] == [(1, "invalid_json")]


def test_code_ranking_orders_by_type_then_file_order(spark):
    item = {"code_information": [{"code": "1", "type": "RC"}, {"code": "2", "type": "NDC"}, {"code": "3", "type": "cpt"},
                                 {"code": "4", "type": "MS-DRG"}]}
    its = spark.createDataFrame([(1, 1, json.dumps(item))], "file_id bigint, item_no bigint, item string")
    r = nested_json.rank_codes(its).first()
    assert (r.code_1, r.code_1_type, r.code_2, r.code_2_type) == ("3", "cpt", "4", "MS-DRG")


def test_discovery_prefers_registry_then_bare_domain_then_www(spark):
    registry = spark.createDataFrame(
        [("h1", "a.example", "https://reg/a.json"), ("h2", "b.example", ""), ("h3", "c.example", None),
         ("h4", "d.example", None)],
        "hospital_id string, domain string, mrf_url string",
    )
    pages = spark.createDataFrame(
        [
            ("b.example", "b.example", 404, "<html>"),
            ("b.example", "www.b.example", 200, "x: 1\r\nMRF-URL:https://b/first.csv\r\nmrf-url: https://b/second.csv"),
            ("c.example", "c.example", 200, "  mrf-url: https://c/indented.csv\nMrf-Url:\thttps://c/ok.json"),
            ("d.example", "d.example", None, None),
        ],
        "domain string, host string, status int, body string",
    )
    got = {r.hospital_id: (r.mrf_url, r.source) for r in discovery.discover_price_files(registry, pages).collect()}
    assert got == {"h1": ("https://reg/a.json", "registry"), "h2": ("https://b/first.csv", "pointer"),
                   "h3": ("https://c/ok.json", "pointer"), "h4": (None, None)}


def zipped(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def test_landing_inflates_and_extracts(spark, tmp_path):
    payloads = spark.createDataFrame(
        [
            (1, "h1", "https://x/a.csv.gz?download=1", "2026-01-01", gzip.compress(b"csv-bytes")),
            (2, "h2", "https://x/b.zip", "2026-01-02",
             zipped([("readme.txt", b"r"), ("d/", b""), ("d/a.CSV", b"A"), ("b.json", b"B")])),
            (3, "h3", "https://x/download/", "2026-01-03", b"plain"),
            (4, "h4", "https://x/c.zip", "2026-01-04", zipped([("notes.txt", b"n")])),
            (5, "h5", "https://x/d.gz", "2026-01-05", b"not gzip"),
        ],
        "payload_id bigint, hospital_id string, url string, fetched_on string, content binary",
    )
    root = str(tmp_path / "raw")
    results = {r.payload_id: r for r in landing.write_landed_files(payloads, root).collect()}
    assert {k: r.reason for k, r in results.items()} == {1: None, 2: None, 3: None, 4: "no_price_file_in_zip", 5: "bad_gzip"}
    assert (results[1].name, results[1].length, results[2].path) == ("a.csv", 9, "raw/h2/2026-01-02/a.CSV")
    assert results[3].name == "h3_standardcharges"
    assert (tmp_path / "raw" / "h2" / "2026-01-02" / "a.CSV").read_bytes() == b"A"
    assert {p.name for p in (tmp_path / "raw").rglob("*") if p.is_file()} == {"a.csv", "a.CSV", "h3_standardcharges"}
    contents = {r.payload_id: r.content and bytes(r.content) for r in landing.landed_contents(payloads).collect()}
    assert contents == {1: b"csv-bytes", 2: b"A", 3: b"plain", 4: None, 5: None}


def test_codes_in_file_order_when_no_priority(spark):
    item = {"code_information": [{"code": "1", "type": "RC"}, {"code": "3", "type": "cpt"}]}
    its = spark.createDataFrame([(1, 1, json.dumps(item))], "file_id bigint, item_no bigint, item string")
    r = nested_json.rank_codes(its, priority=None).first()
    assert (r.code_1, r.code_1_type, r.code_2, r.code_2_type) == ("1", "RC", "3", "cpt")


def test_tall_csv_reads_alike_whatever_the_column_order(spark, sf001):
    from pricelens.sources.tables import Tables

    t = Tables(spark, sf001)
    recs = t.csv_records
    one = recs.select("file_id").distinct().orderBy("file_id").first().file_id
    original = recs.filter(F.col("file_id") == one)
    width = original.filter(F.col("record_no") == 3).first().cells
    order = list(range(len(width)))[::-1]
    permuted = original.select(
        "file_id", "record_no",
        F.when(F.col("record_no") <= 2, F.col("cells")).otherwise(
            F.filter(F.array(*[F.get(F.col("cells"), i) for i in order]), lambda c: c.isNotNull())
        ).alias("cells"),
    )
    short_rows = original.filter((F.col("record_no") >= 3) & (F.size("cells") != len(width))).count()
    a = tall_csv.read_tall_csv(original, t.mrf_files)
    b = tall_csv.read_tall_csv(permuted, t.mrf_files)
    if short_rows == 0:
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    else:
        full = [r.record_no for r in original.filter(F.size("cells") == len(width)).collect()]
        a, b = (x.filter(F.col("record_no").isin(full)) for x in (a, b))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_the_files_of_a_run_are_chosen_once(spark, tiny):
    charges = ingest.union_charges(spark, tiny)
    plan = charges._jdf.queryExecution().executedPlan().toString()
    assert "mrf_files" not in plan and "hospital_registry" not in plan
    assert plan.count("BroadcastHashJoin") >= 2
