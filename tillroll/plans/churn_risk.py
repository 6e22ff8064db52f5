"""How likely each customer is to stay away for the next 120 days.

The question was asked before and has been answered since: at earlier dates the
same customers stood somewhere, and their next 120 days are known by now. A logistic
regression learns from those dates, all of whose answers lie before the date to score, and
is applied to where customers stand on it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.clean import clean_fact
from tillroll.plans.marts import current_date_lookup, date_history
from tillroll.session import shared_dir
from tillroll.sources.ledgers import read_ledger

HORIZON = 120
SCORED_ON = dt.date(2024, 9, 3)
# Training dates lie this many days apart, so that they see different seasons.
STEP = 60
TRAINING_DATES = 6


def purchase_days(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """The distinct (customer_id, day) of dated purchases: at most one row a customer and day, however many lines."""
    dated = fact.join(calendar.select("d_date_sk", "d_date"), fact["ss_sold_date_sk"] == F.col("d_date_sk"))
    return dated.select(F.col("ss_customer_sk").alias("customer_id"), F.col("d_date").alias("day")).distinct()


def standings(days: DataFrame, dates: Sequence[dt.date], horizon: int = HORIZON) -> DataFrame:
    """Where each customer with an earlier purchase stands on each of ``dates``, and whether they then stayed away."""
    on = days.withColumn("on", F.explode(F.array(*map(F.lit, dates))))
    ago = F.datediff("on", "day")

    def bought(within: int) -> Column:
        return F.count_if((ago > 0) & (ago <= within))

    counted = on.groupBy("customer_id", "on").agg(
        F.min(F.when(ago > 0, ago)).alias("last"), F.max(F.when(ago > 0, ago)).alias("first"),
        bought(30).alias("month"), bought(120).alias("season"), bought(365).alias("year"),
        F.count_if(ago > 0).alias("ever"), F.count_if((ago <= 0) & (ago > -horizon)).alias("next"))
    # Days between purchases so far, and how long the present silence is next to them.
    gap = F.col("first") / F.col("ever")
    return counted.filter("last IS NOT NULL").select(
        "customer_id", "on", (F.col("next") == 0).cast("double").alias("churned"),
        *[F.log1p(c).alias(c) for c in ("last", "first", "month", "season", "year", "ever")],
        F.log1p(gap).alias("gap"), F.log1p(F.col("last") / gap).alias("overdue"))


def churn_probabilities(days: DataFrame, on: dt.date, horizon: int = HORIZON) -> DataFrame:
    """``customer_id`` and ``churn_probability`` of every customer with a purchase before ``on``.

    Nothing dated ``on`` or later is used. Where history is too short to have seen both
    outcomes, everyone gets the share of known outcomes that were churn, or one half without any.
    """
    known = days.filter(F.col("day") < F.lit(on))
    past = [on - dt.timedelta(days=horizon + STEP * i) for i in range(TRAINING_DATES)]
    seen = standings(known, past, horizon).checkpoint()
    today = standings(known, [on], horizon)
    rows, churned = seen.agg(F.count(F.lit(1)), F.sum("churned")).first()
    if not rows or churned in (0, rows):
        return today.select("customer_id", F.lit(churned / rows if rows else 0.5).alias("churn_probability"))
    features = [c for c in seen.columns if c not in ("customer_id", "on", "churned")]
    model = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"),
                             LogisticRegression(labelCol="churned", regParam=1e-4, maxIter=50)]).fit(seen)
    return model.transform(today).select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def churn_risk_scores(spark: SparkSession, folder: str, on: dt.date = SCORED_ON) -> DataFrame:
    """Each customer's risk of buying nothing in the 120 days from ``on``."""
    shared_dir(spark)
    calendar = current_date_lookup(date_history(read_ledger(spark, folder, "date_dim")))
    return churn_probabilities(purchase_days(clean_fact(read_ledger(spark, folder, "store_sales")), calendar), on)
