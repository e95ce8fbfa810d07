"""Probabilistic customer lifetime value: a beta-geometric / negative binomial model.

Each customer is summarised by x (repeat purchase days), t_x (time of the
last purchase since the first) and T (time from the first purchase to the
dataset's latest order date), in weeks. The BG/NBD model (Fader, Hardie and
Lee, 2005) treats purchases as Poisson with a gamma(r, alpha) rate and lets
a customer drop out after each purchase with a beta(a, b) probability.

Fitting happens in Spark: customers are grouped into a histogram of
(x, t_x, T) — bounded by the calendar, not by the number of customers — and
the log-likelihood of many candidate parameter sets is evaluated in one
aggregation over that histogram. The Spark driver only keeps the candidates'
totals and picks the next candidates (a cross-entropy search in log space).
Scores are closed-form column expressions per customer.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.sources.tables import checkpointed

WEEK_DAYS = 7.0
_HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)


def log_gamma(z: Column) -> Column:
    """ln Gamma(z) for z > 0: shift by six, then Stirling's series."""
    w = z + 6.0
    shift = F.log(z) + F.log(z + 1) + F.log(z + 2) + F.log(z + 3) + F.log(z + 4) + F.log(z + 5)
    stirling = ((w - 0.5) * F.log(w) - w + _HALF_LOG_2PI + 1 / (12 * w)
                - 1 / (360 * w * w * w) + 1 / (1260 * w * w * w * w * w))
    return stirling - shift


def purchase_history(facts: DataFrame) -> DataFrame:
    """Per customer id: x, t_x and T in weeks, and the mean order value."""
    dated = facts.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    anchor = facts.agg(F.max("order_date")).scalar()
    per = dated.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("days"),
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"),
        F.sum("order_revenue").alias("revenue"), F.count("order_revenue").alias("orders"))
    return per.select(
        "customer_id",
        (F.col("days") - 1).alias("x"),
        (F.datediff("last_date", "first_date") / WEEK_DAYS).alias("t_x"),
        (F.datediff(anchor, "first_date") / WEEK_DAYS).alias("T"),
        F.when(F.col("orders") > 0, F.col("revenue").cast("double") / F.col("orders"))
        .alias("mean_order_value"))


def _log_likelihood(r: Column, alpha: Column, a: Column, b: Column) -> Column:
    """Per-customer BG/NBD log-likelihood from columns x, t_x, T."""
    x, t_x, big_t = F.col("x"), F.col("t_x"), F.col("T")
    base = (log_gamma(r + x) - log_gamma(r) + r * F.log(alpha)
            + log_gamma(a + b) + log_gamma(b + x) - log_gamma(b) - log_gamma(a + b + x))
    first = -(r + x) * F.log(alpha + big_t)
    second = F.log(a) - F.log(F.greatest(b + x - 1, F.lit(1e-12))) - (r + x) * F.log(alpha + t_x)
    top = F.greatest(first, second)
    mixed = top + F.log(F.exp(first - top) + F.exp(second - top))
    return base + F.when(x > 0, mixed).otherwise(first)


def fit(history: DataFrame, rounds: int = 12, population: int = 48,
        seed: int = 3) -> dict[str, float]:
    """Maximum-likelihood (r, alpha, a, b) by a cross-entropy search.

    Each round evaluates `population` candidates in one Spark aggregation
    over the (x, t_x, T) histogram.
    """
    hist = checkpointed(history.groupBy("x", "t_x", "T").agg(F.count(F.lit(1)).alias("n")))
    rng = np.random.default_rng(seed)
    mean = np.log(np.array([1.0, 10.0, 1.0, 3.0]))
    spread = np.full(4, 1.5)
    best, best_ll = np.exp(mean), -math.inf
    for _ in range(rounds):
        cands = np.exp(mean + spread * rng.standard_normal((population, 4)))
        cands[0] = best
        lit = F.array(*[F.struct(F.lit(i).alias("i"), *[F.lit(float(v)).alias(k) for v, k in
                                                         zip(c, ["r", "alpha", "a", "b"])])
                        for i, c in enumerate(cands)])
        ll = (hist.select("*", F.explode(lit).alias("c"))
              .select(F.col("c.i").alias("i"),
                      (F.col("n") * _log_likelihood(F.col("c.r"), F.col("c.alpha"),
                                                    F.col("c.a"), F.col("c.b"))).alias("ll"))
              .groupBy("i").agg(F.sum("ll").alias("ll")).collect())
        scores = np.full(population, -math.inf)
        for row in ll:
            if row["ll"] is not None and not math.isnan(row["ll"]):
                scores[row["i"]] = row["ll"]
        order = np.argsort(-scores)
        elite = np.log(cands[order[: max(4, population // 6)]])
        if scores[order[0]] > best_ll:
            best_ll, best = scores[order[0]], cands[order[0]]
        mean, spread = elite.mean(axis=0), np.maximum(elite.std(axis=0), 0.02)
    return {"r": float(best[0]), "alpha": float(best[1]), "a": float(best[2]),
            "b": float(best[3]), "log_likelihood": float(best_ll)}


def score(history: DataFrame, params: dict[str, float], horizon_weeks: float = 52.0) -> DataFrame:
    """Probability alive, expected purchases and revenue over the horizon.

    P(alive) is the model's closed form. Expected purchases use the
    posterior purchase rate (r + x) / (alpha + T) and the posterior dropout
    probability a / (a + b + x) per purchase, with dropout treated as a
    continuous hazard over the horizon.
    """
    r, alpha, a, b = (F.lit(params[k]) for k in ("r", "alpha", "a", "b"))
    x, t_x, big_t = F.col("x"), F.col("t_x"), F.col("T")
    odds = F.when(x > 0, a / F.greatest(b + x - 1, F.lit(1e-12))
                  * F.pow((alpha + big_t) / (alpha + t_x), r + x)).otherwise(F.lit(0.0))
    p_alive = 1 / (1 + odds)
    rate = (r + x) / (alpha + big_t)
    drop = a / (a + b + x)
    purchases = p_alive * (1 - F.exp(-rate * drop * horizon_weeks)) / drop
    return history.select(
        "customer_id", F.col("x").alias("repeat_purchases"),
        F.round(t_x, 3).alias("recency_weeks"), F.round(big_t, 3).alias("age_weeks"),
        p_alive.alias("probability_alive"), purchases.alias("expected_purchases"),
        F.col("mean_order_value"),
        (purchases * F.col("mean_order_value")).alias("expected_revenue"))
