"""The staged-charge chain on hand-built edge cases."""

from __future__ import annotations

import pytest

from pricelens.operators import checks, insights, marts, model, scorecard
from pricelens.operators.plans import care_plan_quotes, plan_price_comparison
from pricelens.operators.star import StarSchema
from pricelens.plans import ingest, modelled, quality, site
from pricelens.schema import CANONICAL_SCHEMA
from pricelens.sources.files import SelectionError

from .conftest import assert_same_rows, data_sets, duck


def charges(spark, rows):
    """Staged charge rows from dicts; unnamed columns are NULL."""
    full = [tuple(r.get(f.name) for f in CANONICAL_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, CANONICAL_SCHEMA)


def row(h="h1", code="70551", ctype="CPT", desc="MRI brain", setting="outpatient", cash=None, neg=None,
        payer="Payer A", gross=100.0, name=None, version="3.0.0", updated="2026-04-01", **extra):
    return dict(hospital_id=h, hospital_name=name or f"Hospital {h}", mrf_version=version, last_updated_on=updated,
                description=desc, setting=setting, code_1=code, code_1_type=ctype, discounted_cash=cash,
                negotiated_dollar=neg, payer_name=payer, gross_charge=gross, **extra)


def test_median_counts_every_row_and_averages_the_middle_pair(spark):
    rows = [row(neg=v) for v in (10.0, 20.0, 20.0, 40.0)] + [row(neg=None)] + [row(h="h2", neg=v) for v in (5.0, 7.0, 9.0)]
    prices = StarSchema(charges(spark, rows)).prices
    got = {r.hospital_id: r.median_negotiated for r in prices.collect()}
    assert got == {"h1": 20.0, "h2": 7.0}


def test_payer_counts_differ_between_scorecard_and_mart(spark):
    rows = [row(payer="A", neg=1.0), row(payer="B"), row(payer=None)]
    star = StarSchema(charges(spark, rows))
    assert star.scorecard.first().distinct_payers == 3
    assert star.prices.first().n_payers == 2


def test_procedure_coverage_three_valued_and_all_rows(spark):
    rows = [row(ctype="CPT"), row(ctype="DRG"), row(ctype="RC", code_2="x", code_2_type="NDC"),
            row(ctype="RC", code_2="70551", code_2_type="CPT")]
    df = charges(spark, rows)
    assert scorecard.quality_scorecard(df).first().pct_rows_with_cpt == 66.7
    assert scorecard.quality_scorecard(df, all_rows=True).first().pct_rows_with_cpt == 50.0


def test_zero_minimum_gives_null_ratio_but_keeps_the_row(spark):
    rows = [row(h="h1", cash=0.0), row(h="h2", cash=10.0)]
    v = StarSchema(charges(spark, rows)).variation.collect()
    assert [(r.spread_ratio, r.absolute_spread, r.n_hospitals) for r in v] == [(None, 10.0, 2)]


def test_cash_equal_to_median_is_not_a_win(spark):
    rows = [row(h="h1", cash=50.0, neg=40.0), row(h="h1", cash=50.0, neg=60.0)]
    got = StarSchema(charges(spark, rows)).cash_vs_negotiated.first()
    assert (got.cash_minus_median_negotiated, got.cash_beats_insurance) == (0.0, False)


def test_comparable_keeps_unpriced_rows_of_comparable_services(spark):
    rows = [row(h="h1", cash=10.0), row(h="h2", cash=20.0), row(h="h3", cash=None),
            row(h="h1", code="0611", ctype="RC", cash=5.0), row(h="h2", code="0611", ctype="RC", cash=6.0)]
    got = StarSchema(charges(spark, rows)).comparable.select("hospital_id", "cash_price").collect()
    assert sorted((r.hospital_id, r.cash_price) for r in got) == [("h1", 10.0), ("h2", 20.0), ("h3", None)]


def test_dim_service_picks_most_frequent_pair_with_stable_ties(spark):
    rows = [row(desc="b"), row(desc="b"), row(desc="a", setting="inpatient"), row(desc="a", setting="inpatient"),
            row(desc="c")]
    s = StarSchema(charges(spark, rows))
    got = s.services.first()
    assert (got.service_key, got.canonical_description, got.setting) == ("70551-CPT", "a", "inpatient")
    ties = checks.service_description_ties(model.description_pair_counts(s.staged)).collect()
    assert [(t.service_key, t.top_rows, t.n_tied) for t in ties] == [("70551-CPT", 2, 2)]


def test_two_names_for_one_hospital_fan_out_and_fail_uniqueness(spark):
    rows = [row(cash=10.0), row(name="HOSPITAL H1", version="2.0.0", cash=12.0, updated="2026-05-01")]
    s = StarSchema(charges(spark, rows))
    dims = s.hospitals.collect()
    assert len(dims) == 2 and {d.mrf_last_updated.isoformat() for d in dims} == {"2026-05-01"}
    assert s.comparison.count() == 2
    unique = checks.check_unique(s.hospitals, s.services).collect()
    assert [(u.model, u.value, u.occurrences) for u in unique] == [("dim_hospital", "h1", 2)]
    report = {r.test: r.status for r in checks.quality_report(s.staged, s.hospitals, s.services).collect()}
    assert report["unique:dim_hospital.hospital_id"] == "fail"
    assert report["accepted_range:fct_standard_charges.gross_charge"] == "pass"


def test_negative_gross_only_warns(spark):
    rows = [row(gross=-1.0)]
    s = StarSchema(charges(spark, rows))
    report = {r.test: r.status for r in checks.quality_report(s.staged, s.hospitals, s.services).collect()}
    assert report["accepted_range:fct_standard_charges.gross_charge"] == "warn"


def test_summary_spread_infinite_nan_and_ranks(spark):
    rows = [row(h="h1", cash=0.0), row(h="h2", cash=10.0), row(h="h3", cash=None),
            row(h="h1", code="1", cash=0.0), row(h="h2", code="1", cash=0.0),
            row(h="h1", code="2", cash=5.0), row(h="h2", code="2", cash=5.0), row(h="h3", code="2", cash=None)]
    s = StarSchema(charges(spark, rows))
    summary = {r.service_key: r for r in s.summary.collect()}
    assert summary["70551-CPT"].spread == float("inf") and summary["70551-CPT"].high_spread is True
    assert summary["1-CPT"].spread != summary["1-CPT"].spread and summary["1-CPT"].high_spread is False
    assert summary["2-CPT"].spread == 1.0 and summary["2-CPT"].n_priced == 2
    ranks = {(r.service_key, r.hospital_id): r for r in s.ranks.collect()}
    unpriced = ranks[("70551-CPT", "h3")]
    assert (unpriced.price_rank, unpriced.is_cheapest, unpriced.position) == (None, True, None)
    assert (ranks[("2-CPT", "h1")].price_rank, ranks[("2-CPT", "h2")].price_rank) == (1, 1)
    assert ranks[("2-CPT", "h2")].position == 0.0 and ranks[("2-CPT", "h3")].is_cheapest is False
    featured = insights.featured_services(s.summary).collect()
    assert featured[0].service_key in {"70551-CPT", "1-CPT"}


def test_fact_holds_the_rows_with_a_billing_code(spark):
    rows = [row(cash=5.0, neg=3.0), row(code="9", ctype="RC"), row(code="9", ctype="RC", code_2="7", code_2_type="DRG", payer=None)]
    fact = StarSchema(charges(spark, rows)).fact.select("hospital_id", "service_key", "payer_name", "discounted_cash", "negotiated_dollar")
    assert_same_rows(fact, [("h1", "70551-CPT", "Payer A", 5.0, 3.0), ("h1", "7-DRG", None, None, None)])


def test_cash_wins_and_top_lists(spark):
    rows = [row(code=code, h=h, cash=cash, neg=neg) for code, h, cash, neg in
            [("1", "h1", 10.0, 50.0), ("1", "h2", 30.0, 20.0), ("2", "h1", 5.0, 95.0), ("2", "h2", 5.0, 5.0), ("3", "h1", None, 5.0), ("4", "h1", 1.0, None)]]
    s = StarSchema(charges(spark, rows))
    assert tuple(insights.cash_win_counts(s.cash_vs_negotiated).first()) == (2, 4)
    savings = [(r.service_key, r.cash_minus_median_negotiated) for r in insights.top_cash_savings(s.cash_vs_negotiated, 1).collect()]
    assert savings == [("2-CPT", -90.0)]
    assert [(r.service_key, r.spread_ratio) for r in insights.top_variation(s.variation, 1).collect()] == [("1-CPT", 3.0)]


def test_search_finds_descriptions_in_any_case_and_codes(spark):
    rows = [row(code=code, h=h, desc=desc, cash=cash) for code, desc in [("11", "MRI Knee"), ("22", "x-ray"), ("K3", "scan")] for h, cash in [("h1", 2.0), ("h2", 8.0)]]
    s = StarSchema(charges(spark, rows))
    for text, keys in {" knee ": ["11-CPT"], "2": ["22-CPT"], "k3": [], "a": ["22-CPT", "K3-CPT"]}.items():
        assert [r.service_key for r in insights.search_services(s.summary, text).orderBy("service_key").collect()] == keys
    cards = insights.service_comparison_cards(s.summary, s.ranks, "KNEE").collect()
    assert sorted((r.service_key, r.hospital_id, r.cash_price, r.is_cheapest) for r in cards) == [("11-CPT", "h1", 2.0, True), ("11-CPT", "h2", 8.0, False)]


def test_profiles_and_stale_publishers(spark):
    rows = [row(updated="2026-04-01"), row(updated="2025-01-01"), row(h="h2", updated="2025-03-31"), row(h="h3", updated="4/1/2026"), row(h="h4", updated="2025-04-01")]
    s = StarSchema(charges(spark, rows))
    profile = {r.hospital_id: (str(r.mrf_last_updated), r.total_rows) for r in scorecard.hospital_profile(s.hospitals, s.scorecard).collect()}
    assert profile == {"h1": ("2026-04-01", 2), "h2": ("2025-03-31", 1), "h3": ("None", 1), "h4": ("2025-04-01", 1)}
    assert {(r.hospital_id, r.days_behind) for r in scorecard.stale_publishers(s.hospitals).collect()} == {("h2", 366), ("h3", None)}


def test_violations_are_counted_by_each_check_and_the_report(spark):
    rows = [row(), row(h=None, desc=None), row(h="gone"), row(h="gone", gross=-1.0), row(h="h2", code="5", ctype="RC", gross=-1.0)]
    s = StarSchema(charges(spark, rows))
    hospitals = s.hospitals.where("hospital_id is null or hospital_id != 'gone'")
    hospitals = hospitals.union(hospitals.where("hospital_id = 'h2'"))
    services = s.services.union(s.services)
    assert {tuple(r) for r in checks.check_not_null(s.staged, hospitals, services).collect()} == {
        ("stg_standard_charges", "hospital_id", 1), ("stg_standard_charges", "description", 1), ("dim_hospital", "hospital_id", 1), ("dim_service", "service_key", 0),
    }
    assert_same_rows(checks.check_relationship(s.fact, hospitals), [("gone", 2)])
    report = {r.test.replace("standard_charges", "x"): (r.failures, r.status) for r in checks.quality_report(s.staged, hospitals, services).collect()}
    assert report == {
        "not_null:stg_x.hospital_id": (1, "fail"), "not_null:stg_x.description": (1, "fail"), "not_null:dim_hospital.hospital_id": (1, "fail"),
        "unique:dim_hospital.hospital_id": (1, "fail"), "not_null:dim_service.service_key": (0, "pass"), "unique:dim_service.service_key": (1, "fail"),
        "relationships:fct_x.hospital_id": (2, "fail"), "accepted_range:fct_x.gross_charge": (1, "warn"),
    }


def test_charges_are_read_once_for_prices_and_three_times_for_the_report(spark, sf001):
    s = modelled.star(spark, sf001)
    for table, most in ((s.prices, 1), (quality.quality_report(spark, sf001), 3)):
        assert table._jdf.queryExecution().optimizedPlan().toString().count("parquet") <= most


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = modelled.star(spark, sf001).charges
    one = marts.price_variation(StarSchema(base.coalesce(1)).comparison)
    many = marts.price_variation(StarSchema(base.repartition(13, "description")).comparison)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_modelled_plans_stay_in_the_jvm_without_cartesian_products(spark, sf001):
    s = modelled.star(spark, sf001)
    for df in (s.comparison, s.variation, s.cash_vs_negotiated, s.comparable, s.ranks, s.scorecard):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_staged_scan_reads_only_needed_columns(spark, sf001):
    plan = modelled.star(spark, sf001).variation._jdf.queryExecution().executedPlan().toString()
    assert "negotiated_percentage" not in plan and "negotiated_algorithm" not in plan


def test_approximate_mart_is_close(spark, sf001):
    s = modelled.star(spark, sf001)
    exact = {(r.service_key, r.hospital_id): r for r in s.prices.collect()}
    approx = marts.approx_service_hospital_prices(s.fact).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.service_key, r.hospital_id)]
        assert (r.median_negotiated is None) == (e.median_negotiated is None)
        assert r.cash_price == e.cash_price and r.max_negotiated == e.max_negotiated
        if e.n_payers < 10:
            assert r.n_payers == e.n_payers
        else:
            assert abs(r.n_payers - e.n_payers) <= 0.05 * e.n_payers


def test_approximate_scorecard_is_close(spark, sf001):
    t = modelled.star(spark, sf001).charges
    exact = {(r.hospital_id, r.hospital_name, r.mrf_version): r for r in scorecard.quality_scorecard(t).collect()}
    for r in scorecard.approx_quality_scorecard(t).collect():
        e = exact[(r.hospital_id, r.hospital_name, r.mrf_version)]
        assert r.total_rows == e.total_rows and r.pct_rows_with_cpt == e.pct_rows_with_cpt
        for col in ("distinct_services", "distinct_payers"):
            want, got = getattr(e, col), getattr(r, col)
            assert got == want if want < 10 else abs(got - want) <= 0.05 * want


def test_window_top_pick_is_planned_as_group_limit(spark, sf001):
    services = modelled.star(spark, sf001).services
    services.collect()
    plan = services._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_older_variants_as_parameters(spark):
    from pricelens.schema import BILLING_CODE_TYPES_WITHOUT_APR_DRG, CPT_ONLY

    rows = [row(h="h1", ctype="APR-DRG", cash=1.0), row(h="h2", ctype="APR-DRG", cash=2.0),
            row(h="h1", code="J1", ctype="HCPCS", cash=3.0)]
    df = charges(spark, rows)
    assert StarSchema(df).comparable.count() == 2
    older = StarSchema(df, code_types=BILLING_CODE_TYPES_WITHOUT_APR_DRG, procedure_types=CPT_ONLY)
    assert older.comparable.count() == 0
    assert {r.service_key for r in older.fact.collect()} == {"J1-HCPCS"}
    assert older.scorecard.filter("hospital_id = 'h1'").first().pct_rows_with_cpt is None


def test_price_index_and_payer_spread_on_small_rows(spark):
    from pricelens.operators.indices import hospital_price_index, payer_rate_spread

    rows = [row(h="h1", cash=10.0, neg=8.0, payer="A"), row(h="h2", cash=20.0, neg=4.0, payer="A"),
            row(h="h3", cash=30.0, neg=None, payer="A"),
            row(h="h1", code="2", cash=100.0), row(h="h2", code="2", cash=100.0)]
    s = StarSchema(charges(spark, rows))
    index = {r.hospital_id: (r.n_services, r.price_index) for r in hospital_price_index(s.prices).collect()}
    assert index == {"h1": (2, 0.75), "h2": (2, 1.0), "h3": (1, 1.5)}
    spread = payer_rate_spread(s.fact).collect()
    assert [(r.service_key, r.payer_name, r.n_hospitals, r.spread_ratio) for r in spread] == [("70551-CPT", "A", 2, 2.0)]


@pytest.mark.parametrize("folder", data_sets())
def test_service_summary_matches_a_brute_force_grouping(spark, folder):
    import math

    star = modelled.star(spark, folder)
    groups = {}
    for r in star.comparable.collect():
        groups.setdefault(r.service_key, []).append(r)
    got = {r.service_key: r for r in star.summary.collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        s = got[key]
        priced = [r.cash_price for r in rows if r.cash_price is not None]
        assert s.n_priced == len(priced)
        assert (s.min_cash, s.max_cash) == ((min(priced), max(priced)) if priced else (None, None))
        if len(priced) < 2:
            want = None
        elif min(priced) == 0:
            want = math.inf if max(priced) > 0 else math.nan
        else:
            want = max(priced) / min(priced)
        if want is None:
            assert s.spread is None and s.high_spread is False
        elif math.isnan(want):
            assert math.isnan(s.spread) and s.high_spread is False
        else:
            assert s.spread == want and s.high_spread == (want > 1.5)
        nested = sorted(repr((h.hospital_id, h.hospital_name, h.cash_price, h.gross_charge, h.median_negotiated))
                        for h in s.hospitals)
        flat = sorted(repr((r.hospital_id, r.hospital_name, r.cash_price, r.gross_charge, r.median_negotiated))
                      for r in rows)
        assert nested == flat
        assert (s.billing_code, s.canonical_description) == (rows[0].billing_code, rows[0].canonical_description)


def test_empty_search_shows_the_featured_services(spark, sf001):
    from pricelens.operators.insights import SEARCH_COLUMNS

    summary = modelled.star(spark, sf001).summary
    featured = {r.service_key for r in insights.featured_services(summary).collect()}
    for q in ("", "   ", None):
        found = insights.search_services(summary, q)
        assert found.columns == SEARCH_COLUMNS
        assert {r.service_key for r in found.collect()} == featured


def test_unknown_hospital_is_an_error(spark, sf001):
    with pytest.raises(SelectionError, match="no-such-hospital"):
        ingest.select_sources(spark, sf001, hospital="no-such-hospital")
    one = ingest.select_sources(spark, sf001).orderBy("hospital_id").first().hospital_id
    assert [r.hospital_id for r in ingest.select_sources(spark, sf001, hospital=one).collect()] == [one]


def test_rate_outliers_on_small_rows(spark):
    from pricelens.operators.indices import rate_outliers

    rows = [row(neg=v, payer=p) for v, p in ((10.0, "A"), (10.0, "B"), (10.0, "C"), (40.0, "D"), (3.0, "E"))]
    got = sorted((r.payer_name, r.ratio_to_median) for r in rate_outliers(StarSchema(charges(spark, rows)).fact).collect())
    assert got == [("D", 4.0), ("E", 0.3)]


def test_plan_prices_rank_hospitals_and_compare_with_cash(spark):
    rows = [
        row(neg=10.0, plan_name="HMO"), row(neg=20.0, plan_name="HMO", setting="inpatient"),
        row(neg=None, gross=200.0, negotiated_percentage=50.0, plan_name="HMO"),
        row(payer=None, cash=15.0), row(h="h2", neg=20.0, plan_name="HMO"), row(h="h3", neg=30.0, plan_name="HMO", cash=30.0),
        row(h="h3", neg=1.0), row(h="h3", neg=3.0), row(h="h3", neg=None, gross=None, negotiated_percentage=5.0, plan_name="PPO"),
        row(h="h4", neg=1.0, ctype="LOCAL", plan_name="HMO"),
    ]
    got = plan_price_comparison(StarSchema(charges(spark, rows)).coded).drop("service_key", "payer_name").collect()
    assert {tuple(r) for r in got} == {
        ("HMO", "h1", 20.0, 15.0, True, 1), ("HMO", "h2", 20.0, None, None, 1), ("HMO", "h3", 30.0, 30.0, False, 3),
        (None, "h3", 2.0, 30.0, False, 1),
    }
    assert len(got) == 4


def test_care_plans_are_quoted_only_where_every_service_has_a_price(spark):
    rows = [
        row(code="1", cash=0.0, neg=5.0), row(code="2", cash=7.0, neg=6.0), row(code="3", cash=100.0, neg=100.0),
        row(code="1", neg=4.0, plan_name="HMO"), row(h="h2", code="1", cash=1.0, payer=None), row(h="h2", code="2", neg=2.0),
    ]
    coded = StarSchema(charges(spark, rows)).coded
    got = care_plan_quotes(coded, ["2-CPT", "1-CPT", "2-CPT"]).collect()
    assert {tuple(r) for r in got} == {("h1", None, None, 7.0), ("h1", "Payer A", None, 11.0)} and len(got) == 2
    assert care_plan_quotes(coded, ["1-CPT", "unknown"]).isEmpty() and care_plan_quotes(coded, []).isEmpty()
