"""The chance that a live loan is reported Defaulted soon, learnt from earlier months.

The model looks back at the book from several past moments. For each of them it
describes every loan that was live, using only what was known by then, and notes
whether a default followed within the horizon. It then describes today's live loans in
the same way and scores them. Rows received or extracted after ``as_of`` are dropped
before anything else, so they can influence neither.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.labels import ACTIVE, DEFAULTED, OVERDUE
from loanscope.plans.feed import first_deliveries
from loanscope.plans.models import probability
from loanscope.session import checkpoint_root

HORIZON_DAYS = 180
# How many horizons back the training moments reach.
LOOK_BACKS = 3


def _days(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier).cast("double")


def _latest(rows: DataFrame, moments: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per moment and ``key``, ``columns`` of the newest row extracted by then."""
    return (
        rows.where(F.col(key).isNotNull())
        .join(F.broadcast(moments), F.col("updated_at") <= F.col("moment"))
        .groupBy("moment", key)
        .agg(F.max_by(F.struct(*columns), "updated_at").alias("_row"))
        .select("moment", key, "_row.*")
    )


def live_loans(events: DataFrame, loans: DataFrame, customers: DataFrame, moments: DataFrame) -> DataFrame:
    """Every loan that was Active or Overdue at each moment, described by what was known then.

    ``events`` are first deliveries. A loan's own history weighs most: its status, how
    long ago it was reported and how often it was overdue. Size of the loan and the
    borrower's score and income join in where an extract had them; ``known`` tells.
    """
    seen = events.join(
        F.broadcast(moments), (F.col("received_at") <= F.col("moment")) & (F.col("event_time") <= F.col("moment"))
    )
    last = F.struct("event_time", "event_id", "loan_status")
    overdue = F.col("loan_status") == OVERDUE
    history = (
        seen.groupBy("moment", "loan_id")
        .agg(
            F.max(last).alias("last"),
            F.min("event_time").alias("first_time"),
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(overdue, 1)).alias("overdues"),
        )
        .where(F.col("last.loan_status").isin(ACTIVE, OVERDUE))
    )
    loan = _latest(loans, moments, "loan_id", ["customer_id", "loan_amount"])
    borrower = _latest(customers, moments, "customer_id", ["cibil_score", "annual_income"])
    facts = history.join(loan, ["moment", "loan_id"], "left").join(borrower, ["moment", "customer_id"], "left")
    is_overdue = (F.col("last.loan_status") == OVERDUE).cast("double")
    quiet = _days(F.col("moment"), F.col("last.event_time"))
    score = F.when(F.col("cibil_score").between(300, 900), F.col("cibil_score").cast("double"))
    return facts.select(
        "moment",
        "loan_id",
        is_overdue.alias("x_overdue"),
        quiet.alias("x_quiet"),
        F.log1p(quiet).alias("x_log_quiet"),
        (quiet * is_overdue).alias("x_quiet_overdue"),
        _days(F.col("moment"), F.col("first_time")).alias("x_seen"),
        F.col("events").cast("double").alias("x_events"),
        F.col("overdues").cast("double").alias("x_overdues"),
        F.log1p(F.greatest(F.coalesce(F.col("loan_amount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("x_amount"),
        F.col("loan_amount").isNotNull().cast("double").alias("x_known"),
        F.coalesce(score, F.lit(650.0)).alias("x_score"),
        F.log1p(F.greatest(F.coalesce(F.col("annual_income").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("x_income"),
        F.col("annual_income").isNotNull().cast("double").alias("x_income_known"),
    )


def next_defaults(
    events: DataFrame, loans: DataFrame, customers: DataFrame, as_of: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """``loan_id, p_default`` of every loan live at ``as_of``.

    ``p_default`` estimates the chance of a Defaulted event within ``horizon_days``.
    Where the past holds no default, or nothing else, all loans get its plain share.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    end = F.lit(as_of).cast("timestamp_ntz")
    known = first_deliveries(events.where(F.col("received_at") <= end)).where(F.col("event_time") <= end).checkpoint()
    moments = spark.range(LOOK_BACKS + 1).select(
        (end - F.make_dt_interval(F.col("id").cast("int") * horizon_days)).alias("moment")
    )
    described = live_loans(known, loans, customers, moments).checkpoint()

    defaults = known.where(F.col("loan_status") == DEFAULTED).select("loan_id", F.col("event_time").alias("_time"))
    soon = F.make_dt_interval(F.lit(horizon_days))
    followed = (
        defaults.join(F.broadcast(moments), (F.col("_time") > F.col("moment")) & (F.col("_time") <= F.col("moment") + soon))
        .select("moment", "loan_id", F.lit(1.0).alias("label"))
        .distinct()
    )
    past = described.where(F.col("moment") < end).join(followed, ["moment", "loan_id"], "left").na.fill(0.0, ["label"])
    today = described.where(F.col("moment") == end)

    past = past.checkpoint()
    share = past.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return today.select("loan_id", F.lit(share).alias("p_default"))
    names = [c for c in described.columns if c.startswith("x_")]
    vectors = VectorAssembler(inputCols=names, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features").fit(vectors.transform(past))
    model = LogisticRegression(maxIter=100, regParam=1e-4).fit(scaler.transform(vectors.transform(past)))
    scored = scaler.transform(vectors.transform(today))
    return scored.select("loan_id", probability(model, F.col("features")).alias("p_default"))
