from pyspark.sql import functions as F

from aqar.plans import models, reports


def test_a_failing_forecast_leaves_the_rest_of_the_report(spark, smoke_dir, monkeypatch):
    def failing(session, _):
        return session.range(1).select(F.lit("Units").alias("property_type"), F.lit(True).alias("is_forecast"), F.current_date().alias("ds"),
                                       *[F.raise_error(F.lit("no forecast")).cast("double").alias(c) for c in ("yhat", "yhat_lower", "yhat_upper")])

    monkeypatch.setattr(models, "forecast_all", failing)
    got = {r["section"] for r in reports.weekly_report(spark, smoke_dir).select("section").distinct().collect()}
    assert got == {"growth", "index_movers", "inventory", "top_developers", "anomalies"}
