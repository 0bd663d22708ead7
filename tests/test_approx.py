"""Approximate and random answers within their stated error bounds, measured against exact
answers computed here."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from beatwise.plans import codes, demographics, models, sampling
from beatwise.sources import tables as t


@pytest.fixture(scope="module")
def exact_rows(spark, sf_medium):
    inc = t.incidents(spark, sf_medium)
    st = {r["area_id"]: r["division"] for r in t.stations(spark, sf_medium).collect()}
    rows = inc.select("incident_id", "area_id", "codes", "victim_age", "status").collect()
    return rows, st


def test_approx_distinct_codes_within_five_percent(spark, sf_medium, exact_rows):
    rows, st = exact_rows
    exact = defaultdict(set)
    for r in rows:
        if r["area_id"] in st and r["codes"] is not None:
            exact[st[r["area_id"]]].update(tok for tok in r["codes"].split(" ") if tok)
    got = {r["division"]: r["approx_codes"] for r in codes.approx_distinct_codes_by_division(
        t.incidents(spark, sf_medium), t.stations(spark, sf_medium)).collect()}
    assert set(got) == set(exact)
    for d, v in got.items():
        assert abs(v - len(exact[d])) <= round(0.05 * len(exact[d])) + 1


def test_approx_top_codes_bounds(spark, sf_medium, exact_rows):
    rows, _ = exact_rows
    occ = Counter(tok for r in rows if r["codes"] for tok in r["codes"].split(" ") if tok)
    total = sum(occ.values())
    got = {r["code"]: r["approx_occurrences"]
           for r in codes.approx_top_codes(t.incidents(spark, sf_medium)).collect()}
    assert {c for c, n in occ.items() if n >= 0.01 * total} <= set(got)
    for c, v in got.items():
        assert occ[c] >= 0.009 * total
        assert abs(v - occ[c]) <= 0.001 * total


def test_approx_quartiles_within_rank_error(spark, sf_medium, exact_rows):
    rows, st = exact_rows
    ages = defaultdict(list)
    for r in rows:
        a = r["victim_age"]
        if r["area_id"] in st and a is not None and 1 <= a <= 120:
            ages[st[r["area_id"]]].append(a)
    got = demographics.approx_victim_age_quartiles(t.incidents(spark, sf_medium),
                                                   t.stations(spark, sf_medium)).collect()
    assert {r["division"] for r in got} == set(ages)
    for r in got:
        values = sorted(ages[r["division"]])
        n = len(values)
        assert r["ages"] == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            pos = math.ceil(p * n)
            lo, hi = max(1, pos - math.ceil(0.01 * n)), min(n, pos + math.ceil(0.01 * n))
            assert r[name] in values[lo - 1:hi]


def test_sampled_closure_rates_within_bounds(spark, sf_medium, exact_rows):
    rows, st = exact_rows
    n, closed = Counter(), Counter()
    for r in rows:
        if r["area_id"] in st:
            d = st[r["area_id"]]
            n[d] += 1
            s = r["status"]
            closed[d] += 0 if s is None or "UNK" in s or "Invest Cont" in s else 1
    got = sampling.sampled_closure_rates(t.incidents(spark, sf_medium), t.stations(spark, sf_medium),
                                         seed=3).collect()
    for r in got:
        d = r["division"]
        rate = 100.0 * closed[d] / n[d]
        assert abs(r["sampled"] - 0.1 * n[d]) <= 5 * math.sqrt(0.09 * n[d]) + 1
        assert abs(r["est_rate_pct"] - rate) <= 5 * math.sqrt(rate * (100 - rate) / r["sampled"]) + 0.5


def test_stratified_sample_is_repeatable_sub_multiset(spark, sf_small):
    inc, st = t.incidents(spark, sf_small), t.stations(spark, sf_small)
    a = sampling.stratified_incident_sample(inc, st, seed=5).collect()
    b = sampling.stratified_incident_sample(inc, st, seed=5).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    pool = Counter(tuple(r) for r in inc.join(st.select("area_id", "division"), "area_id")
                   .select("division", "incident_id", "reported_at", "area_id", "offense", "status",
                           "victim_age", "lat", "lon").collect())
    drawn = Counter(tuple(r) for r in a)
    assert all(pool[k] >= v for k, v in drawn.items())


def test_closure_classifier_auc(spark, sf_medium):
    row = models.closure_classifier(t.incidents(spark, sf_medium)).first()
    assert row["train_rows"] > 0 and row["test_rows"] > 0
    assert row["auc"] >= 0.58


def test_age_imputation_covers_unrecorded_rows(spark, sf_small):
    inc = t.incidents(spark, sf_small)
    out = models.victim_age_imputation(inc).collect()
    unrecorded = inc.where("victim_age IS NULL OR victim_age < 1 OR victim_age > 120").count()
    assert len(out) == unrecorded
    assert all(r["imputed_age"] is not None and 1 <= r["imputed_age"] <= 120 for r in out)


def test_forecast_one_row_per_area(spark, sf_small):
    inc = t.incidents(spark, sf_small)
    out = models.monthly_count_forecast(inc).collect()
    areas = {r[0] for r in inc.where("reported_at IS NOT NULL").select("area_id").distinct().collect()}
    assert {r["area_id"] for r in out} <= areas
    assert len({r["forecast_month"] for r in out}) == 1
    assert all(r["forecast"] >= 0 for r in out)


def test_age_imputation_held_out_accuracy(spark, sf_medium):
    recorded = t.incidents(spark, sf_medium).where("victim_age BETWEEN 1 AND 120")
    held = F.pmod(F.xxhash64("incident_id", "victim_age", "offense_code"), F.lit(10)) == 0
    train, test = recorded.where(~held), recorded.where(held)
    imputed = models.impute_ages(train, test.select("incident_id", "offense_code", "victim_sex",
                                                    "victim_descent", "victim_age"))
    mae = imputed.agg(F.avg(F.abs(F.col("imputed_age") - F.col("victim_age")))).first()[0]
    overall = train.agg(F.percentile_approx("victim_age", 0.5, 1000)).first()[0]
    baseline = test.agg(F.avg(F.abs(F.lit(overall) - F.col("victim_age")))).first()[0]
    assert imputed.where("imputed_age IS NULL").count() == 0
    assert mae <= baseline * 1.02


def test_forecast_held_out_month(spark, sf_medium):
    from beatwise.functions.dates import parse_report_date
    inc = t.incidents(spark, sf_medium).withColumn("_d", parse_report_date("reported_at"))
    cutoff = "2025-01-01"
    history = inc.where(F.col("_d") < cutoff).drop("_d")
    actual = {r["area_id"]: r["n"] for r in inc.where((F.col("_d") >= cutoff) & (F.col("_d") < "2025-02-01"))
              .groupBy("area_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    fc = {r["area_id"]: r for r in models.monthly_count_forecast(history).collect()}
    assert all(str(r["forecast_month"]) == cutoff for r in fc.values())
    areas = [a for a in actual if a in fc and fc[a]["last_month_rows"] is not None]
    err = sum(abs(fc[a]["forecast"] - actual[a]) for a in areas) / len(areas)
    naive = sum(abs(fc[a]["last_month_rows"] - actual[a]) for a in areas) / len(areas)
    assert err <= naive * 1.1


def test_hotspot_clusters_cover_located_rows(spark, sf_small):
    from beatwise.plans import spatial
    inc = t.incidents(spark, sf_small)
    located = spatial.located(inc)
    out = spatial.hotspot_clusters(inc, k=20).collect()
    assert len(out) == 20
    assert sum(r["rows"] for r in out) == located.count()
    box = located.agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")).first()
    for r in out:
        assert box[0] <= r["centre_lat"] <= box[1] and box[2] <= r["centre_lon"] <= box[3]
        assert 1 <= r["reports"] <= r["rows"]
