"""The win-probability model beats the per-level baseline on held-out runs."""

from pyspark.sql import functions as F

from runlens import jobs
from runlens.operators import model as Mo


def test_held_out_log_loss(spark, sf001):
    ev = jobs.events(spark, sf001).cache()
    pred = Mo.win_probability_model(ev).cache()
    scored = ev.where(~Mo.is_training())
    assert pred.count() == scored.count()
    assert pred.select("line_id").distinct().count() == pred.count()
    assert pred.where((F.col("win_probability") < 0) | (F.col("win_probability") > 1)).count() == 0
    model_loss = Mo.mean_log_loss(pred, ev, "win_probability")
    base_loss = Mo.mean_log_loss(Mo.level_rate_baseline(ev), ev, "p")
    assert model_loss <= base_loss
