"""Churn risk against what customers did next, and on histories too short to learn from."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from tests.conftest import data_dir
from tillroll.plans.churn_risk import HORIZON, SCORED_ON, churn_probabilities, churn_risk_scores
from tillroll.plans.reference_sql import DATE_HISTORY_CTE, FACT_CTES


def ranking_quality(scores: list[float], churned: list[bool]) -> float:
    """The chance that a churned customer scores higher than another one, ties counting half."""
    above = sum((a > b) + (a == b) / 2 for a, x in zip(scores, churned) if x for b, y in zip(scores, churned) if not y)
    return above / (sum(churned) * (len(churned) - sum(churned)))


def test_scores_rank_as_well_as_recency_and_are_calibrated(spark):
    folder = data_dir("sf0.01")
    con = duckdb.connect()
    for t in ("store_sales", "date_dim"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    t = f"DATE '{SCORED_ON}'"
    outcome = {c: (days, bool(away)) for c, days, away in con.execute(f"""
        WITH {FACT_CTES}, {DATE_HISTORY_CTE}
        SELECT ss_customer_sk, {t} - max(d_date) FILTER (d_date < {t}), count(*) FILTER (d_date BETWEEN {t} AND {t} + {HORIZON - 1}) = 0
        FROM fact JOIN dh ON ss_sold_date_sk = d_date_sk AND is_active GROUP BY 1 HAVING min(d_date) < {t}""").fetchall()}
    got = {r["customer_id"]: r["churn_probability"] for r in churn_risk_scores(spark, folder).collect()}
    assert set(got) == set(outcome) and len(got) >= 500 and all(0 <= p <= 1 for p in got.values())
    customers = sorted(got)
    churned = [outcome[c][1] for c in customers]
    by_score = ranking_quality([got[c] for c in customers], churned)
    by_recency = ranking_quality([outcome[c][0] for c in customers], churned)
    assert by_score >= by_recency - 0.02, (by_score, by_recency)
    assert abs(sum(got.values()) / len(got) - sum(churned) / len(churned)) <= 0.1


@pytest.mark.parametrize("days, want", [([], {}), ([(1, dt.date(2024, 9, 1)), (2, SCORED_ON)], {1: 0.5}),
                                        ([(1, dt.date(2023, 1, 1)), (2, dt.date(2023, 2, 1))], {1: 1.0, 2: 1.0})])
def test_short_histories_give_the_known_share(spark, days, want):
    table = spark.createDataFrame(days, "customer_id int, day date")
    assert {r[0]: r[1] for r in churn_probabilities(table, SCORED_ON).collect()} == want
