"""Learned views of the book: borrower segments and a default-probability model.

Both run on Spark MLlib and DataFrame aggregations; only model parameters (five
cluster centres, a coefficient vector) ever reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.labels import DEFAULTED, STATUSES
from loanscope.functions.text import fold_key
from loanscope.operators.joins import sized_broadcast
from loanscope.session import checkpoint_root

SEGMENT_FEATURES = ("f_score", "f_income", "f_exposure")
# A borrower changes cluster only for a mean that is closer by more than this.
CLOSER = 1e-9
# How many times their last move the centres are expected to go on at most.
DRIFT = 16

# Lookup tables (per partner, per city) at or below this many rows are broadcast.
ENCODING_BROADCAST_ROWS = 2_000_000


def segment_features(borrowers: DataFrame, current: DataFrame) -> DataFrame:
    """Scaled score, income and disbursed exposure of borrowers with a usable score and income."""
    exposure = (
        current.where(F.col("disbursement_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("loan_amount").cast("decimal(28,2)").alias("exposure"))
    )
    eligible = borrowers.where(
        F.col("cibil_score").between(300, 900) & F.col("annual_income").isNotNull()
    ).select("customer_id", "cibil_score", "annual_income")
    rows = eligible.join(exposure, "customer_id", "left")
    return rows.select(
        "customer_id",
        ((F.col("cibil_score") - F.lit(300)).cast("double") / F.lit(600.0)).alias("f_score"),
        (F.col("annual_income").cast("double") / F.lit(5_000_000.0)).alias("f_income"),
        (F.coalesce(F.col("exposure"), F.lit(0)).cast("double") / F.lit(5_000_000.0)).alias("f_exposure"),
    )


def _sq_distance(center: list[float]) -> Column:
    return sum(((F.col(f) - F.lit(c)) ** 2 for f, c in zip(SEGMENT_FEATURES, center)), F.lit(0.0))


def _distances(centers: list[list[float] | None]) -> Column:
    """``d`` (squared distance) and ``j`` of every centre."""
    return F.array(*[F.struct(_sq_distance(c).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centers) if c])


def _nearest(centers: list[list[float] | None]) -> Column:
    """``d`` and ``j`` of the nearest centre, the first on ties."""
    return F.array_min(_distances(centers))


def _sums(points: DataFrame, *more: Column) -> dict[int, list[float]]:
    """Size and feature sums of every cluster that has borrowers, then ``more`` aggregates."""
    rows = points.groupBy("cluster").agg(F.count(F.lit(1)), *[F.sum(f) for f in SEGMENT_FEATURES], *more).collect()
    return {r[0]: list(r[1:]) for r in rows}


def _means(k: int, *parts: dict[int, list[float]]) -> list[list[float] | None]:
    """Mean of every cluster over all ``parts`` of its sums; None for an empty one."""
    means: list[list[float] | None] = []
    for j in range(k):
        size, *sums = map(sum, zip(*[p[j] for p in parts if j in p])) if any(j in p for p in parts) else [0]
        means.append([s / size for s in sums] if size else None)
    return means


def kmeans_segments(features: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """customer_id and cluster (0..k-1) at a fixed point of k-means.

    MLlib's k-means|| gives the start, and ``settle_clusters`` the fixed point.
    """
    checkpoint_root(features.sparkSession)
    # MLlib makes many passes over its input; pin the features once.
    features = features.checkpoint()
    assembled = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="_vec").transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="_vec", predictionCol="cluster", maxIter=50, tol=0.0).fit(assembled)
    points = model.transform(assembled).drop("_vec").withColumn("cluster", F.col("cluster").cast("int"))
    return settle_clusters(points, k).select("customer_id", "cluster")


def settle_clusters(points: DataFrame, k: int) -> DataFrame:
    """``points`` with ``cluster`` moved until none is closer to another cluster's mean.

    A borrower moves when another mean is closer by more than ``CLOSER``. Every
    round shortens the distances as a whole, so the rounds come to an end. An empty
    cluster starts again at the borrower farthest from its mean; it stays empty
    only if no borrower is away from its mean.

    Borrowers much closer to their own centre than to any other can't move while the
    centres stay near where they are. They are summed up once, and the rounds go
    over the others only, until a centre has gone too far. ``points`` is read several
    times.
    """
    centers = _restarted(points, _means(k, _sums(points)))
    if not any(centers):
        return points
    while True:
        placed = points.withColumn("cluster", _nearest(centers)["j"])
        means = _restarted(placed, _means(k, _sums(placed)))
        reach = DRIFT * _farthest_move(centers, means)
        # Two centres may each come or go by ``reach``.
        by = F.sort_array(_distances(centers))
        lead = F.sqrt(F.get(by, F.lit(1))["d"]) - F.sqrt(F.get(by, F.lit(0))["d"])
        split = placed.withColumn("_firm", F.coalesce(lead > 2 * reach + CLOSER, F.lit(True)))
        firm = _sums(split.where("_firm"))
        loose = split.where(~F.col("_firm")).select(*SEGMENT_FEATURES).checkpoint()
        start, before, centers = centers, centers, means
        while _farthest_move(start, centers) <= reach:
            # The labels that gave these centres are judged by them.
            near = loose.withColumn("cluster", _nearest(before)["j"]).withColumn("_near", _nearest(centers))
            moves = F.sqrt("_near.d") + F.lit(CLOSER) < F.sqrt(_sq_distance_to_own(centers))
            judged = near.withColumn("_moves", moves).withColumn("cluster", F.col("_near.j"))
            found = _sums(judged, F.count_if("_moves"))
            if not any(moved for *_, moved in found.values()):
                return points.withColumn("cluster", _nearest(before)["j"])
            means = _means(k, firm, {j: sums[:-1] for j, sums in found.items()})
            if None in means:
                break
            before, centers = centers, means


def _sq_distance_to_own(centers: list[list[float] | None]) -> Column:
    expr = F.lit(0.0)
    for j, c in enumerate(centers):
        if c is not None:
            expr = F.when(F.col("cluster") == j, _sq_distance(c)).otherwise(expr)
    return expr


def _restarted(points: DataFrame, centers: list[list[float] | None]) -> list[list[float] | None]:
    """``centers`` with the first empty one at the borrower farthest from its own, if any is away from it."""
    if None not in centers or not any(centers):
        return centers
    own = _sq_distance_to_own(centers)
    far = points.agg(F.max_by(F.struct(*SEGMENT_FEATURES), own).alias("at"), F.max(own).alias("d")).first()
    if far["d"] <= CLOSER**2:
        return centers
    empty = centers.index(None)
    return [*centers[:empty], list(far["at"]), *centers[empty + 1 :]]


def _farthest_move(old: list[list[float] | None], new: list[list[float] | None]) -> float:
    """Longest way of a centre from ``old`` to ``new``; endless if one appears or vanishes."""
    return max(0.0 if a == b else math.dist(a, b) if a and b else math.inf for a, b in zip(old, new, strict=True))


# Default probability


def model_examples(current: DataFrame, borrowers: DataFrame, cities: DataFrame, partners: DataFrame) -> DataFrame:
    """Disbursed current loans with a known status and borrower, with their features and label."""
    loans = current.where(F.col("disbursement_date").isNotNull() & F.col("loan_status").isin(*STATUSES))
    b = borrowers.select("customer_id", "city_id", "employment_type", "annual_income", "cibil_score")
    rows = loans.join(b, "customer_id")
    rows = rows.join(sized_broadcast(cities.select("city_id", "tier_classification")), "city_id", "left")
    age_days = F.datediff(F.col("updated_at").cast("date"), F.col("disbursement_date"))
    score_ok = F.col("cibil_score").between(300, 900)
    return rows.select(
        "loan_id",
        "institution_id",
        "city_id",
        (F.col("loan_status") == DEFAULTED).cast("double").alias("label"),
        F.when(score_ok, F.col("cibil_score")).otherwise(F.lit(650)).cast("double").alias("x_score"),
        (~score_ok | F.col("cibil_score").isNull()).cast("double").alias("x_score_missing"),
        F.log1p(F.coalesce(F.col("annual_income").cast("double"), F.lit(0.0))).alias("x_log_income"),
        F.col("annual_income").isNull().cast("double").alias("x_income_missing"),
        F.log1p(F.greatest(F.col("loan_amount").cast("double"), F.lit(0.0))).alias("x_log_amount"),
        (age_days.cast("double") / F.lit(365.25)).alias("x_age_years"),
        F.coalesce(fold_key(F.col("employment_type")), F.lit("unknown")).alias("c_employment"),
        F.coalesce(F.col("tier_classification"), F.lit("unknown")).alias("c_tier"),
    )


def _target_rate(train: DataFrame, key: str, name: str, prior: Column, strength: float = 20.0) -> DataFrame:
    """Smoothed default rate per ``key`` from training rows only."""
    stats = train.groupBy(key).agg(F.sum("label").alias("_d"), F.count(F.lit(1)).alias("_n"))
    return stats.select(key, ((F.col("_d") + F.lit(strength) * prior) / (F.col("_n") + F.lit(strength))).alias(name))


def default_probability(examples: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Train on loans with loan_id % holdout_mod != 0; return p_default for the others.

    Partner and city enter as default rates learnt from the training loans
    (smoothed towards the overall rate), so no held-out label leaks in.
    """
    checkpoint_root(examples.sparkSession)
    held = F.pmod(F.col("loan_id"), F.lit(holdout_mod)) == 0
    # Fitting makes several passes (indexers, scaler, optimiser); pin the examples once.
    examples = examples.checkpoint()
    train = examples.where(~held)
    prior = train.agg(F.avg("label")).scalar()
    enc_partner = _target_rate(train, "institution_id", "x_partner_rate", prior)
    enc_city = _target_rate(train, "city_id", "x_city_rate", prior)
    encoded = (
        examples.join(sized_broadcast(enc_partner, ENCODING_BROADCAST_ROWS), "institution_id", "left")
        .join(sized_broadcast(enc_city, ENCODING_BROADCAST_ROWS), "city_id", "left")
        .withColumn("x_partner_rate", F.coalesce(F.col("x_partner_rate"), prior))
        .withColumn("x_city_rate", F.coalesce(F.col("x_city_rate"), prior))
        .checkpoint()
    )
    numeric = [
        "x_score",
        "x_score_missing",
        "x_log_income",
        "x_income_missing",
        "x_log_amount",
        "x_age_years",
        "x_partner_rate",
        "x_city_rate",
    ]
    stages = [
        StringIndexer(inputCol="c_employment", outputCol="i_employment", handleInvalid="keep"),
        StringIndexer(inputCol="c_tier", outputCol="i_tier", handleInvalid="keep"),
        OneHotEncoder(inputCols=["i_employment", "i_tier"], outputCols=["o_employment", "o_tier"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*numeric, "o_employment", "o_tier"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
    ]
    prepare = Pipeline(stages=stages).fit(encoded.where(~held))
    fitted = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-4).fit(
        prepare.transform(encoded.where(~held))
    )
    scored = prepare.transform(encoded.where(held))
    return scored.select("loan_id", probability(fitted, F.col("features")).alias("p_default"))


def probability(fitted, features: Column) -> Column:
    """P(label = 1) of a binomial logistic model, as a native expression of its coefficients.

    Equal to the model's own probability column, but scoring does not ship
    the fitted model (which keeps a training summary tied to the session) to
    the tasks.
    """
    weights = [float(w) for w in fitted.coefficients.toArray()]
    values = vector_to_array(features)
    margin = F.lit(float(fitted.intercept))
    for i, w in enumerate(weights):
        margin = margin + values[i] * F.lit(w)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
