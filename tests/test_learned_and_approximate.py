"""Queries without a single right answer, checked by their stated properties."""

from __future__ import annotations

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from loanscope import jobs
from loanscope.operators.book import current_borrowers, current_loans, disbursed
from loanscope.plans import models
from loanscope.sources.tables import RawTables

from compare import duck
from loanscope.plans import reference_sql


def test_kmeans_is_a_fixed_point(spark, sf_small):
    raw = RawTables(spark, sf_small)
    features = models.segment_features(current_borrowers(raw.customers), current_loans(raw.loans))
    labels = jobs.customer_segments_kmeans(spark, sf_small)
    pdf = features.join(labels, "customer_id").toPandas()
    assert len(pdf) == features.count() == labels.count()
    assert sorted(pdf["cluster"].unique()) == [0, 1, 2, 3, 4]
    cols = list(models.SEGMENT_FEATURES)
    means = pdf.groupby("cluster")[cols].mean()
    x = pdf[cols].to_numpy()
    d = ((x[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pdf)), pdf["cluster"].to_numpy()]
    assert (own <= d.min(axis=1) + 1e-9).all()


def test_clusters_settle_from_a_poor_start(spark):
    # Made-up points on a line, all in one cluster at first.
    rows = [(i, float(i % 3) + i / 1000, 0.0, 0.0, 0) for i in range(60)]
    points = spark.createDataFrame(rows, "customer_id long, f_score double, f_income double, f_exposure double, cluster int")
    pdf = models.settle_clusters(points, 3).toPandas()
    means = pdf.groupby("cluster")["f_score"].mean()
    assert len(means) == 3
    own = (pdf["f_score"] - pdf["cluster"].map(means)).abs()
    assert all((own <= (pdf["f_score"] - m).abs() + 1e-9).all() for m in means)


def test_rounds_leave_out_borrowers_deep_inside_their_cluster(spark, monkeypatch):
    # Made-up points: two crowds far apart and a few between them, one of those in the wrong cluster.
    at = [i / 1e5 for i in range(100)] + [10 + i / 1e5 for i in range(100)] + [4.99, 5.0, 5.02]
    rows = [(i, x, 0.0, 0.0, int(x > 5.01)) for i, x in enumerate(at)]
    points = spark.createDataFrame(rows, "customer_id long, f_score double, f_income double, f_exposure double, cluster int")
    written, checkpoint = [], type(points).checkpoint

    def counted(frame, *args, **kwargs):
        written.append(frame.count())
        return checkpoint(frame, *args, **kwargs)

    monkeypatch.setattr(type(points), "checkpoint", counted)
    assert models.settle_clusters(points, 2).count() == len(rows)
    assert max(written) <= 3


def test_fewer_different_points_than_clusters(spark):
    rows = [(i, float(i % 2), 0.0, 0.0, 0) for i in range(10)]
    points = spark.createDataFrame(rows, "customer_id long, f_score double, f_income double, f_exposure double, cluster int")
    pdf = models.settle_clusters(points, 5).toPandas()
    assert len(pdf) == 10 and pdf.groupby("f_score")["cluster"].nunique().eq(1).all()


def test_default_model_ranks_held_out_loans(spark, sf_small):
    scores = jobs.default_probability_model(spark, sf_small)
    raw = RawTables(spark, sf_small)
    examples = models.model_examples(
        current_loans(raw.loans), current_borrowers(raw.customers), raw.dim_city, raw.institutions.distinct()
    )
    held = examples.where(F.pmod("loan_id", F.lit(5)) == 0).select("loan_id", "label")
    joined = held.join(scores, "loan_id")
    assert joined.count() == held.count() == scores.count()
    assert joined.where((F.col("p_default") < 0) | (F.col("p_default") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_default", labelCol="label").evaluate(joined)
    assert auc >= 0.65


def test_approx_distinct_within_five_percent(spark, sf_small):
    approx = jobs.approx_distinct_borrowers_per_city(spark, sf_small).toPandas()
    exact = duck(sf_small).execute(reference_sql.CITY_VOLUME_SQL).df()
    m = approx.merge(exact, on="city_name", how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    ok_c = (m["approx_customers"] - m["number_of_customers"]).abs() <= 0.05 * m["number_of_customers"]
    ok_l = (m["approx_loans"] - m["number_of_loans"]).abs() <= 0.05 * m["number_of_loans"]
    assert ok_c.mean() >= 0.95 and ok_l.mean() >= 0.95


def test_approx_quantiles_within_rank_error(spark, sf_small):
    approx = jobs.approx_loan_amount_quantiles(spark, sf_small).toPandas()
    b = jobs.BookInputs(spark, sf_small)
    rows = (
        disbursed(b.book)
        .where(F.col("loan_amount").isNotNull())
        .join(b.partners, "institution_id")
        .select("institution_name", F.col("loan_amount").cast("double").alias("v"))
        .toPandas()
    )
    for _, r in approx.iterrows():
        vals = np.sort(rows.loc[rows["institution_name"] == r["institution_name"], "v"].to_numpy())
        n = len(vals)
        assert n == r["loans"]
        for p, q in ((0.5, r["approx_p50"]), (0.9, r["approx_p90"])):
            assert q in set(vals)
            lo = np.searchsorted(vals, q, side="left") + 1
            hi = np.searchsorted(vals, q, side="right")
            slack = max(1.0, 0.01 * n)
            assert lo - slack <= p * n <= hi + slack


def test_audit_sample_counts(spark, sf_small):
    sample = jobs.audit_sample_per_institution(spark, sf_small)
    again = jobs.audit_sample_per_institution(spark, sf_small)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    cur = current_loans(RawTables(spark, sf_small).loans).where(F.col("disbursement_date").isNotNull())
    expected = cur.groupBy("institution_id").count().toPandas()
    got = sample.groupBy("institution_id").agg(F.count("*").alias("k"), F.countDistinct("loan_id").alias("d"))
    m = expected.merge(got.toPandas(), on="institution_id", how="left")
    assert (m["k"] == np.minimum(20, m["count"])).all() and (m["k"] == m["d"]).all()
    assert sample.join(cur, ["institution_id", "loan_id"], "left_anti").count() == 0


def test_frequent_partners_bounds(spark, sf_small):
    got = jobs.frequent_partners_approx(spark, sf_small).toPandas()
    loans = RawTables(spark, sf_small).loans
    n = loans.count()
    counts = loans.groupBy("institution_id").count().toPandas()
    must = set(counts.loc[counts["count"] >= 0.01 * n, "institution_id"])
    never = set(counts.loc[counts["count"] < 0.005 * n, "institution_id"])
    ids = set(got["institution_id"])
    assert must <= ids and not (ids & never)
    m = got.merge(counts, on="institution_id")
    assert ((m["approx_rows"] - m["count"]).abs() <= 0.005 * n).all()


def test_native_probability_equals_the_logistic_formula(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors

    # Made-up points: two features, labels loosely following the first one.
    rows = [(Vectors.dense([float(i % 7), float((i * 3) % 5) - 2.0]), float(i % 7 > 3 or i % 11 == 0)) for i in range(80)]
    df = spark.createDataFrame(rows, ["features", "label"])
    fitted = LogisticRegression(maxIter=50, regParam=0.01).fit(df)
    got = [r[0] for r in df.select(models.probability(fitted, F.col("features"))).collect()]
    w, b = fitted.coefficients.toArray(), fitted.intercept
    want = [1.0 / (1.0 + np.exp(-(float(np.dot(w, v.toArray())) + b))) for v, _ in rows]
    assert np.allclose(got, want, rtol=0, atol=1e-12)
