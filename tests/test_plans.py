"""Plan checks: the hot paths stay JVM-side and results do not depend on partitioning."""
import os

from pyspark.sql import functions as F

from aqar.operators import projects as P
from aqar.operators.market import transaction_summary
from aqar.operators.transactions import clean_transactions, validate_transactions


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python_udf_and_prunes_columns(spark, smoke_dir):
    raw = spark.read.parquet(os.path.join(smoke_dir, "project_rows.parquet"))
    clean = P.clean_projects(P.validate_projects(P.conform_register(raw)))
    plan = _plan(clean)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    summary = transaction_summary(clean_transactions(validate_transactions(
        spark.read.parquet(os.path.join(smoke_dir, "deal_stats.parquet")))))
    splan = _plan(summary.select("period", "value_aed"))
    assert "ReadSchema" in splan and "quarter_ar" not in splan


def test_same_answer_after_repartition(spark, smoke_dir):
    raw = spark.read.parquet(os.path.join(smoke_dir, "project_rows.parquet"))
    a = P.clean_projects(P.validate_projects(P.conform_register(raw)))
    b = P.clean_projects(P.validate_projects(P.conform_register(raw.repartition(13, F.rand(7)))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
