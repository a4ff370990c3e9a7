import datetime as dt
import tempfile

from pyspark.sql import functions as F

from aqar.ml.anomaly import isolation_forest
from aqar.operators.features import validate_requests
from aqar.operators.names import strip_legal_forms
from aqar.session import materialize
from aqar.sinks.store import TableStore


def test_a_value_moved_to_another_nullable_column_is_published(spark):
    st = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    schema = "k int, a string, b string"
    st.publish("t", spark.createDataFrame([(1, "x", None)], schema))
    assert st.publish("t", spark.createDataFrame([(1, None, "x")], schema))["changed"]
    assert not st.publish("t", spark.createDataFrame([(1, None, "x")], schema))["changed"]
    assert st.read("t").first()["b"] == "x"


def test_changed_input_files_are_read_again_in_the_same_session(spark):
    folder = tempfile.mkdtemp(prefix="inputs-")
    for n in (3, 5):
        spark.range(n).write.mode("overwrite").parquet(folder + "/rows.parquet")
        got = materialize(spark, ("rows", folder), lambda: spark.read.parquet(folder + "/rows.parquet"))
        assert got.count() == n


def test_an_oversized_request_is_rejected_and_the_others_pass(spark):
    # Request bodies made up for the test.
    at = dt.datetime(2025, 1, 1)
    rows = [(1, at, '{"developer_name": "A", "no_of_units": 3000000000}'), (2, at, '{"developer_name": "A", "no_of_units": 3}')]
    got = {r["request_id"]: r for r in validate_requests(
        spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")).collect()}
    assert not got[1]["valid"] and got[1]["reason"] == "invalid no_of_units"
    assert got[2]["valid"] and got[2]["no_of_units"] == 3


def test_legal_forms_go_wherever_they_stand(spark):
    names = ["شركة النور(ش.م.ع)", "شركة النور ش.ذ.م.م", "النور (ذ م م).", "النور منطقة حرة"]
    got = spark.createDataFrame([(n,) for n in names], "n string").select(strip_legal_forms(F.col("n"))).collect()
    assert [r[0] for r in got] == ["شركة النور", "شركة النور", "النور", "النور"]


def test_outliers_anywhere_in_a_large_table_are_found(spark):
    odd = F.col("id") % 20_011 == 7
    rows = spark.range(120_000).select("id", F.when(odd, 500.0).otherwise(F.col("id") % 97).cast("double").alias("a"),
                                       F.when(odd, -500.0).otherwise(F.col("id") % 89).cast("double").alias("b"))
    flagged = isolation_forest(rows, "id", ["a", "b"], 0.02).filter("is_anomaly")
    assert flagged.filter("id % 20011 = 7").count() == rows.filter(odd).count() == 6
