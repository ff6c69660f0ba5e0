"""Jobs over several price files, on small files made up for the tests."""

from __future__ import annotations

import json
import logging
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from pricelens.operators import compliance, drugs, history, ingest, matching
from pricelens.operators.ingest import RawSources
from pricelens.plans import ingest as ingest_jobs
from pricelens.plans.refresh import RefreshOutputs, guarded_refresh_to, with_downloads
from pricelens.schema import CANONICAL_COLUMNS

HEADERS = ["description", "code|1", "code|1|type", "standard_charge|gross", "standard_charge|discounted_cash", "payer_name", "standard_charge|negotiated_dollar"]


def csv_file(*rows, updated="2026-01-01"):
    """Records of a tall CSV file; rows are (description, code, gross, cash, payer, rate)."""
    data = [[d, code, "CPT", gross, cash, payer, rate] for d, code, gross, cash, payer, rate in rows]
    return [["hospital_name", "last_updated_on", "version"], ["Made up", updated, "3.0"], HEADERS, *data]


def sources(spark, hospitals, files) -> RawSources:
    """`files` are (hospital, snapshot, name, length, content): records of a CSV file or the items of a JSON one."""
    listing, records, roots, items = [], [], [], []
    for number, (hospital, snapshot, name, length, content) in enumerate(files, 1):
        is_csv = name.endswith("csv")
        listing.append((number, hospital, snapshot, f"raw/{hospital}/{snapshot}/{name}", name, length, b"a" if is_csv else b"{"))
        if is_csv:
            records += [(number, n, cells) for n, cells in enumerate(content, 1)]
        else:
            roots.append((number, '{"last_updated_on": "2026-01-01"}'))
            items += [(number, n, item if isinstance(item, str) else json.dumps(item)) for n, item in enumerate(content, 1)]
    return RawSources(
        spark.createDataFrame([(h, h, f"{h}.example") for h in hospitals], "hospital_id string, name string, domain string"),
        spark.createDataFrame(listing, "file_id long, hospital_id string, snapshot string, path string, name string, length long, head binary"),
        spark.createDataFrame(records, "file_id long, record_no long, cells array<string>"),
        spark.createDataFrame(roots, "file_id long, root string"),
        spark.createDataFrame(items, "file_id long, item_no long, item string"),
    )


def item(code, cash):
    return {"description": "d", "code_information": [{"code": code, "type": "CPT"}], "standard_charges": [{"discounted_cash": cash}]}


def test_price_changes_pass_over_what_cannot_be_read(spark):
    files = [
        ("h1", "2026-01-01", "a.csv", 9, csv_file(("A", "1", "", "10", "", ""), ("A", "1", "", "12", "", ""), ("B", "2", "", "", "", ""), ("C", "3", "", "5", "", ""))),
        ("h1", "2026-01-01", "draft.csv", 3, csv_file(("Z", "9", "", "1", "", ""))),
        ("h1", "2026-02-01", "broken.csv", 9, [["hospital_name"]]),
        ("h1", "2026-02-15", "readme.txt", 99, []),
        ("h1", "2026-03-01", "b.json", 9, [item("1", 15), item("2", 7), item("4", 1)]),
        ("h1", "2026-04-01", "c.json", 9, ['{"cut off']),
        ("h1", "2026-05-01", "d.csv", 9, csv_file()),
        ("h2", "2026-01-01", "only.csv", 9, csv_file(("A", "1", "", "10", "", ""))),
        ("unknown", "2026-01-01", "a.csv", 9, csv_file(("A", "1", "", "10", "", ""))),
        ("unknown", "2026-02-01", "a.csv", 9, csv_file(("A", "1", "", "11", "", ""))),
    ]
    rows = history.price_changes(sources(spark, ["h1", "h2", "h3"], files)).drop("hospital_id").collect()
    march, may = ("2026-03-01", "2026-01-01"), ("2026-05-01", "2026-03-01")
    assert {tuple(row) for row in rows} == {
        (*march, "1-CPT", "kept", 12.0, 15.0, 3.0), (*march, "2-CPT", "kept", None, 7.0, None),
        (*march, "3-CPT", "removed", 5.0, None, None), (*march, "4-CPT", "added", None, 1.0, None),
        (*may, "1-CPT", "removed", 15.0, None, None), (*may, "2-CPT", "removed", 7.0, None, None), (*may, "4-CPT", "removed", 1.0, None, None),
    }


def test_each_missed_duty_is_found(spark):
    full = ("A", "1", "5", "4", "P", "3")
    files = [
        ("good", "2026-06-01", "a.csv", 9, csv_file(full, updated="4/1/2026")),
        ("late", "2026-06-01", "a.csv", 9, csv_file(full, updated="2025-05-31")),
        ("vague", "2026-06-01", "a.csv", 9, csv_file(("A", "1", "", "", "", ""), ("A", "1", "", "4", "P", ""), ("", "1", "", "", "", ""), updated="13/13/2026")),
        ("broken", "2026-06-01", "a.csv", 9, [["x"]]),
        ("www", "2026-06-01", "a.csv", 9, csv_file(full, updated="2025-06-01")),
    ]
    run = sources(spark, ["good", "late", "vague", "broken", "www", "none"], files)
    pages = [("good.example", 200, "MRF-URL: https://x/a"), ("late.example", 404, "mrf-url: https://x/a"), ("www.www.example", 200, "a\nmrf-url:b")]
    unreadable = ingest.unreadable_files(run)
    charges = ingest.usable_charges(ingest.canonicalize(ingest.union_charges(run)))
    found = compliance.compliance_findings(run, spark.createDataFrame(pages, "host string, status int, body string"), charges, unreadable)
    assert {tuple(row) for row in found.collect()} == {
        ("late", "no_pointer", None), ("late", "overdue", None), ("vague", "no_pointer", None), ("vague", "undated", None),
        ("vague", "gross_missing", 2), ("vague", "cash_missing", 1), ("vague", "rate_missing", 1),
        ("broken", "no_pointer", None), ("broken", "unreadable", None), ("none", "no_pointer", None), ("none", "no_file", None),
    }


def test_a_download_replaces_the_held_file_of_its_path(spark, tmp_path):
    held = sources(spark, ["h1", "h2", "h3"], [
        ("h1", "2026-01-01", "a.csv", 10_000, csv_file(("old", "1", "", "", "", ""))),
        ("h2", "2026-02-01", "b.csv", 10, csv_file(("newest", "1", "", "", "", ""))),
    ])
    text = "\n".join(",".join(row) for row in csv_file(("new", "1", "", "", "", ""))).encode()
    payloads = spark.createDataFrame([
        (1, "h1", "https://x/a.csv", "2026-01-01", text), (2, "h2", "https://x/c.csv", "2026-01-01", text),
        (3, "h3", "https://x/..", "2026-01-01", text), (4, "h3", "https://x/odd%20%C3%A9 #1.csv", "2026-01-01", text),
    ], "payload_id long, hospital_id string, url string, fetched_on string, content binary")
    for _ in range(2):  # landing again changes nothing
        staged = ingest_jobs.staged_rows(with_downloads(spark, held, payloads, str(tmp_path)))
        assert sorted((row.hospital_id, row.description) for row in staged.collect()) == [("h1", "new"), ("h2", "newest"), ("h3", "new")]
    assert [row.reason for row in spark.read.parquet(f"{tmp_path}/reports/failed_downloads").collect()] == ["bad_name"]


def test_a_held_file_stays_when_its_hospital_lands_nothing(spark, tmp_path):
    held = sources(spark, ["h1", "h2"], [("h1", "2026-01-01", "a.csv", 10, csv_file(("held", "1", "", "", "", "")))])
    text = "\n".join(",".join(row) for row in csv_file(("new", "1", "", "", "", ""))).encode()
    payloads = spark.createDataFrame([
        (1, "h1", "https://x/a.csv.gz", "2026-02-01", b"damaged"), (2, "h2", "https://x/b.csv", "2026-02-01", text),
    ], "payload_id long, hospital_id string, url string, fetched_on string, content binary")
    staged = ingest_jobs.staged_rows(with_downloads(spark, held, payloads, str(tmp_path)))
    assert sorted((row.hospital_id, row.description) for row in staged.collect()) == [("h1", "held"), ("h2", "new")]


def test_records_are_canonical_usable_and_counted(spark):
    rows = [(1, "h1", "A", "Inpatient", " 01\t", "cpt", None, None), (1, "h1", None, "BOTH", "1", "CPT", None, None), (1, "h1", "B", None, None, "RC", " 7 ", "ms-drg"),
            (2, "h2", "C", None, None, None, None, None)]
    charges = spark.createDataFrame(rows, "file_id long, hospital_id string, description string, setting string, code_1 string, code_1_type string, code_2 string, code_2_type string")
    canonical = ingest.canonicalize(charges)
    assert [tuple(row)[2:] for row in ingest.usable_charges(canonical).collect()] == [
        ("A", "inpatient", "01", "CPT", None, None), ("B", None, None, "RC", "7", "MS-DRG"),
    ]
    assert {tuple(row) for row in ingest.rejected_counts(canonical).collect()} == {("h1", 3, 1, 2), ("h2", 1, 1, 0)}


def test_skipped_hospitals_are_reported(spark, tiny, caplog):
    with caplog.at_level(logging.WARNING, logger="pricelens.plans.ingest"):
        ingest_jobs.select_sources(spark, tiny)
    skipped = {row.hospital_id for row in ingest_jobs.hospitals_without_files(spark, tiny).collect()}
    assert skipped and skipped == {re.search("hospital (.*) has no", message)[1] for message in caplog.messages}


WORDS = ["MRI", "mri", "knee", "with", "contrast", "é1", "left", "right", "of", "the"]


@pytest.mark.parametrize("least", [0.8, 0.5])
def test_uncoded_items_match_brute_force(spark, least):
    rng = random.Random(int(least * 10))
    rows = [(None, None, "--"), (None, None, ""), ("1", "CPT", "--"), ("1", "CPT", " ".join(map(str, range(15)))), (None, None, " ".join(map(str, range(3, 15))))]
    for k in range(300):
        text = rng.choice([" ", "-", ", "]).join(rng.choice(WORDS) for _ in range(rng.randint(1, 7)))
        rows.append((None, None, text) if k % 3 else (str(zlib.crc32(text.encode()) % 40), "CPT", text))
    staged = spark.createDataFrame(rows, "billing_code string, billing_code_type string, description string")

    def words(text):
        return {w.upper() for w in re.findall(r"[^\W_]+", text)}

    want = set()
    for text in {r[2] for r in rows if r[0] is None and words(r[2])}:
        score = {}
        for code, kind, other in rows:
            if code and words(other):
                alike = len(words(text) & words(other)) / len(words(text) | words(other))
                score[f"{code}-{kind}"] = max(score.get(f"{code}-{kind}", 0), alike)
        top = max(score.values())
        want |= {(text, key, top, sum(r[0] is None and r[2] == text for r in rows)) for key, s in score.items() if s == top >= least}
    assert {tuple(row) for row in matching.uncoded_item_matches(staged, least).collect()} == want


def test_numbers_in_codes_stay_as_written(spark):
    from pricelens.sources.nested_json import rank_codes

    texts = ['{"code_information": [{"code": 470.0, "type": "RC"}, {"code": 0.50, "type": "cpt"}]}', '{"code_information": [{"code": 470, "type": 1}]}',
             '{"code_information": []}] junk', '{"code_information": []}, {}', '{"code_information": [{"code": "0.10"}, {"code": "x"}]}']
    items = spark.createDataFrame([(1, n, text) for n, text in enumerate(texts)], "file_id long, item_no long, item string")
    assert {tuple(row)[1:] for row in rank_codes(items).collect()} == {
        (0, "0.50", "cpt", "470.0", "RC"), (1, "470", "1", None, None), (4, "0.10", None, "x", None),
    }


def test_drugs_are_priced_by_the_unit(spark):
    headers = ["description", "code|1", "code|1|type", "code|2", "code|2|type", "drug_unit_of_measurement", "Drug_Type_Of_Measurement ", "standard_charge|discounted_cash", "standard_charge|negotiated_dollar"]
    cells = [
        ["saline", "00-1", "ndc", "J1", "HCPCS", "10", "ml", "50", "20"],
        ["saline", "00-1", "NDC", "00-1", "NDC", "5", "ML", "10", "20"],
        ["saline", "00-1", "NDC", "", "", "0", "ML", "1", "1"],
        ["saline", "00-1", "NDC", "", "", "2", "N/A", "1", "1"],
        ["", "00-1", "NDC", "", "", "1", "ML", "99", ""],
    ]
    drug = {
        "description": "saline", "drug_information": {"unit": "2", "type": "ML"},
        "code_information": [{"code": "1", "type": "CPT"}, {"code": "J1", "type": "HCPCS"}, {"code": "00-1", "type": "NDC"}, {"code": "00-2", "type": " ndc"}, {"code": None, "type": "NDC"}],
        "standard_charges": [{"discounted_cash": 10, "payers_information": [{"payer_name": "P", "standard_charge_dollar": 8}]}],
    }
    unpriced = {**drug, "code_information": [{"code": "00-3", "type": "NDC"}], "standard_charges": [{"gross_charge": 4}]}
    files = [
        ("h1", "2026-01-01", "a.csv", 9, [["hospital_name"], ["Made up"], headers, *cells]),
        ("h2", "2026-01-01", "b.json", 9, [drug, unpriced]),
        ("h3", "2026-01-01", "c.json", 9, [drug, '{"cut off']),
    ]
    held = sources(spark, ["h1", "h2", "h3"], files)
    got = drugs.drug_unit_prices(drugs.drug_charges(held)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("00-1", "ML", "h1", 5.0, 3.0, True), ("00-1", "ML", "h2", 5.0, 4.0, True),
        ("00-2", "ML", "h2", 5.0, 4.0, True), ("00-3", "ML", "h2", None, None, False),
    ]


def test_a_bad_or_short_file_never_replaces_staged_rows(spark, tmp_path):
    def rows(name, count):
        return [(name, str(k), "", "1", "", "") for k in range(count)]

    def refresh(files, earlier, share):
        held = sources(spark, ["good", "short", "broken", "missing", "empty", "new"], files)
        staged = guarded_refresh_to(spark, held, earlier, out, f"{tmp_path}/marts", min_share=share)
        counts = {(r.hospital_id, r.description): r["count"] for r in staged.groupBy("hospital_id", "description").count().collect()}
        return staged, counts, {r.hospital_id: r.kept_because for r in spark.read.parquet(f"{out.reports}/kept_hospitals").collect()}

    out = RefreshOutputs(*(f"{tmp_path}/{name}" for name in ("staging", "scorecard", "reports")))
    everyone = ["good", "short", "broken", "missing", "empty", "unregistered"]
    before = [(h, "old", str(k)) for h in everyone for k in range(4)]
    old = spark.createDataFrame(before, "hospital_id string, description string, code_1 string")
    typed = ingest.union_charges(sources(spark, ["x"], [("x", "2026-01-01", "a.csv", 9, csv_file(*rows("x", 1)))])).select(CANONICAL_COLUMNS).limit(0)
    old = typed.unionByName(old, allowMissingColumns=True)
    files = [
        ("good", "2026-02-01", "a.csv", 9, csv_file(*rows("fresh", 2))), ("short", "2026-02-01", "a.csv", 9, csv_file(*rows("fresh", 1))),
        ("broken", "2026-02-01", "a.json", 9, ['{"cut off']), ("empty", "2026-02-01", "a.csv", 9, csv_file()),
        ("new", "2026-02-01", "a.csv", 9, csv_file(*rows("fresh", 1), *rows("fresh", 1))),
    ]
    expected = {(h, "old"): 4 for h in everyone if h != "good"} | {("good", "fresh"): 2, ("new", "fresh"): 2}
    reasons = {"short": "too_few_rows", "broken": "invalid_json", "missing": "no_file", "empty": "no_usable_rows"}
    staged, counts, kept = refresh(files, old, 0.5)
    assert counts == expected and kept == reasons
    marts = spark.read.parquet(f"{tmp_path}/marts/mart_cash_price_comparison").select("hospital_id", "service_key").collect()
    assert sorted(tuple(r) for r in marts) == [("good", "0-CPT"), ("good", "1-CPT"), ("new", "0-CPT")]
    # The staging table itself may be what is renewed; the same files change nothing.
    assert refresh(files, staged, 0.5)[1:] == (expected, reasons)
