"""Learned estimates: held-out accuracy against the segment-mean baseline."""

from pyspark.sql import functions as F

from lotwatch.operators.models import price_estimator, sale_probability_model
from lotwatch.plans.inputs import Inputs


def test_price_estimator_beats_segment_mean(spark, sf001):
    inp = Inputs(spark, sf001)
    prepared = inp.prepared().checkpoint()
    result = price_estimator(prepared)
    err = result.holdout_error.first()
    assert err["holdout_rows"] > 0
    assert err["model_median_rel_error"] <= err["baseline_median_rel_error"]
    unsold = prepared.where(F.col("date_sold_valid").isNull()).count()
    est = result.estimates
    assert est.count() == unsold and est.where(F.col("estimated_price") <= 0).count() == 0


def test_sale_probabilities_are_probabilities(spark, sf001):
    inp = Inputs(spark, sf001)
    result = sale_probability_model(inp.listings.checkpoint(), inp.events.checkpoint(), inp.newest_date)
    probs = result.estimates
    active = inp.lifecycle.where(F.col("date_sold").isNull()).select("id").distinct().count()
    assert probs.count() == active
    assert probs.where((F.col("sale_probability_14d") < 0) | (F.col("sale_probability_14d") > 1)).count() == 0
    assert 0.0 <= result.holdout_error.first()["holdout_auc"] <= 1.0
