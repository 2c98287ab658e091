"""Approximate operators stay inside their error bounds; models clear their bars."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from jobscope.operators import models, reports, sketches
from jobscope.plans import posting_jobs


def _postings(spark, data_root, folder="odd"):
    return spark.read.parquet(os.path.join(data_root, folder, "postings.parquet"))


def test_heavy_hitters_within_bounds(spark, data_root):
    p = _postings(spark, data_root)
    exact = {r.keyword: r["count"] for r in reports.keyword_popularity(p).collect()}
    total = sum(exact.values())
    top = sketches.keyword_heavy_hitters(p).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r.estimate - exact[r.keyword]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    must = {k for k, v in exact.items() if v > twentieth + 0.002 * total}
    assert must <= {r.keyword for r in top}


def test_distinct_employers_within_bounds(spark, data_root):
    p = _postings(spark, data_root)
    seg = F.split(F.regexp_replace("job_area", "·+$", ""), "·")
    exact = {
        r.district: r.n
        for r in p.withColumn("seg", seg)
        .filter(F.size("seg") >= 3)
        .groupBy(F.col("seg")[1].alias("district"))
        .agg(F.count_distinct("company_name").alias("n"))
        .collect()
    }
    got = {r.district: r.employers for r in sketches.distinct_employers_by_district(p).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= max(0.05 * n, 2), d


def test_quantiles_rank_bound(spark, data_root):
    p = _postings(spark, data_root)
    mids = {}
    for r in p.select("job_category", ((F.col("min_salary") + F.col("max_salary")) / 2).alias("m")).collect():
        if r.m is not None:
            mids.setdefault(r.job_category, []).append(r.m)
    for r in sketches.salary_quantiles_by_category(p).collect():
        values = sorted(mids[r.job_category])
        n = len(values)
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_and_sized(spark, data_root):
    p = _postings(spark, data_root)
    n = p.count()
    a = {r.idx for r in sketches.sample_postings(p, 0.1, seed=7).collect()}
    b = {r.idx for r in sketches.sample_postings(p.repartition(9), 0.1, seed=7).collect()}
    c = {r.idx for r in sketches.sample_postings(p, 0.1, seed=8).collect()}
    assert a == b and a != c
    assert abs(len(a) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)


def test_salary_model_beats_category_means(spark, data_root):
    p = _postings(spark, data_root, "sf0.01")
    mid = (F.col("min_salary") + F.col("max_salary")) / 2
    base = p.withColumn("mid", mid)
    train = base.filter((F.col("idx") % 5 != 0) & F.col("mid").isNotNull())
    overall = train.agg(F.avg("mid")).first()[0]
    cat = train.groupBy("job_category").agg(F.avg("mid").alias("cm")).filter(F.col("job_category").isNotNull())
    test = (
        base.filter((F.col("idx") % 5 == 0) & F.col("mid").isNotNull())
        .join(cat, "job_category", "left")
        .withColumn("cm", F.coalesce("cm", F.lit(overall)))
    )
    scored = test.join(models.salary_model(p), "idx")
    assert scored.count() == test.count()
    r = scored.agg(
        F.avg(F.abs(F.col("predicted") - F.col("mid"))).alias("mae"), F.avg(F.abs(F.col("cm") - F.col("mid"))).alias("b")
    ).first()
    assert r.mae <= 0.85 * r.b


def test_salary_trees_keep_few_values_of_a_posting(spark, data_root, monkeypatch):
    class Stop(Exception):
        pass

    class Trees(models.GBTRegressor):
        def _fit(self, dataset):
            raise Stop(dataset.first().features.size)

    monkeypatch.setattr(models, "GBTRegressor", Trees)
    with pytest.raises(Stop) as seen:
        models.salary_model(_postings(spark, data_root, "sf0.001"))
    assert seen.value.args[0] == len(models.SALARY_FEATURES) + 1


def test_category_classifier_accuracy(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    p = _postings(spark, data_root, "sf0.01")
    pred = posting_jobs.category_classifier(spark, data_dir)
    expected_rows = p.filter(F.col("job_category").isNull() | (F.col("idx") % 5 == 0)).count()
    assert pred.count() == expected_rows
    held = pred.join(p, "idx").filter(F.col("job_category").isNotNull() & F.col("job_name").isNotNull())
    acc = held.agg(F.avg((F.col("predicted") == F.col("job_category")).cast("double"))).first()[0]
    assert acc >= 0.9
