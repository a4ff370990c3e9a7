from pyspark.sql import Row

from aqar.operators import projects as P
from aqar.operators import transactions as TX
from aqar.operators.quality import validation_report

TX_COLS = ["source_row", "year", "quarter", "quarter_number", "property_type", "transaction_group", "measure",
           "amount"]


def _tx(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'source_row' else 'string'}" for c in TX_COLS))


def test_transaction_rules_and_keep_first(spark):
    # Made-up statistics rows, including deliberately broken cells.
    rows = [
        (0, "2020", "First Quarter", "1", "Units", "Sales", "Value", "100"),
        (1, "2020", "First Quarter", "", "Units", "Sales", "Number", " 4 "),      # number from the label
        (2, "2020", "First Quarter", "1", "Units", "Sales", "Value", "999"),      # restated key: dropped
        (3, "20x5", "First Quarter", "1", "Units", "Sales", "Value", "1"),
        (4, "2020", None, "1", "Units", "Sales", "Value", "1"),
        (5, "2020", "First Quarter", "2.5", "Units", "Sales", "Value", "1"),
        (6, "2020", "First Quarter", "1", "units", "Sales", "Value", "1"),
        (7, "2020", "First Quarter", "1", "Units", "Sales", "Value", "1,234"),
        (8, "2020", "First Quarter", "1", "Units", "sales", "Count", "-1"),
        (9, "1989", "Second Quarter", "5", "Villa", "Other", "Value", "n/a"),
    ]
    v = TX.validate_transactions(_tx(spark, rows))
    reasons = {r["source_row"]: r["reasons"] for r in v.collect()}
    assert reasons[0] == [] and reasons[1] == [] and reasons[2] == []
    assert reasons[3] == ["bad_year"]
    assert reasons[4] == ["missing_quarter"]
    assert reasons[5] == ["bad_quarter_number"]
    assert reasons[6] == ["bad_property_type"]
    assert reasons[7] == ["bad_amount"]
    assert reasons[8] == ["bad_amount", "bad_group", "bad_measure"]
    assert reasons[9] == ["bad_amount", "bad_quarter_number", "bad_year"]
    clean = TX.clean_transactions(v).orderBy("id").collect()
    assert [(r["id"], r["measure"], r["amount"]) for r in clean] == [(1, "Number", 4.0), (2, "Value", 100.0)]
    assert clean[0]["period"] == 2020.0 and clean[0]["period_label"] == "2020Q1"
    rep = validation_report(v, "transactions", ["source_row"]).first()
    assert (rep["total"], rep["accepted"], rep["rejected"]) == (10, 3, 7)
    assert rep["error_sample"][0].startswith("row 3: ")


def _pr_rows(spark, rows):
    cols = ["source_file", "source_row"] + [c for c in P.TEXT_CELLS if c != "project_type"] + ["project_type_en"]
    full = []
    for r in rows:
        base = {c: None for c in cols}
        base.update(r)
        full.append(Row(**{c: base[c] for c in cols}))
    schema = ", ".join(f"{c} {'long' if c == 'source_row' else 'string'}" for c in cols)
    return spark.createDataFrame(full, schema)


def test_project_coercion_and_rejections(spark):
    # Made-up register rows, including deliberately broken cells.
    ok = dict(area_name_en="Dune Bay", developer_name="Dev A", project_status="ACTIVE")
    rows = [
        dict(source_file="a", source_row=0, project_id="1", no_of_units="3.7", percent_completed="150", **ok),
        dict(source_file="a", source_row=1, project_id=" 2 ", area_id="412.0", percent_completed="NaN",
             project_start_date="2020-01-01", project_end_date="2019-01-01", **ok),
        dict(source_file="a", source_row=2, project_id="PRJ-3", **ok),
        dict(source_file="a", source_row=3, project_id="4", no_of_units="-1", **ok),
        dict(source_file="a", source_row=4, project_id="5", no_of_villas="abc", **ok),
        dict(source_file="a", source_row=5, project_id="6", project_end_date="2021-13-45", **ok),
        dict(source_file="a", source_row=6, project_id="7", area_name_en="  ", developer_name="D",
             project_status="NaN"),
        dict(source_file="b", source_row=0, project_id="1", no_of_units="99", **ok),   # later copy of id 1
    ]
    v = P.validate_projects(P.conform_register(_pr_rows(spark, rows)))
    got = {(r["source_file"], r["source_row"]): r["reasons"] for r in v.collect()}
    assert got[("a", 2)] == ["bad_project_id"]
    assert got[("a", 3)] == ["negative_count"]
    assert got[("a", 4)] == ["bad_number"]
    assert got[("a", 5)] == ["bad_date"]
    assert got[("a", 6)] == ["missing_area", "missing_status"]
    clean = {r["project_id"]: r for r in P.clean_projects(v).collect()}
    assert set(clean) == {1, 2}
    assert clean[1]["no_of_units"] == 3 and clean[1]["percent_completed"] == 100.0
    assert clean[1]["is_offplan"] and not clean[1]["is_ready"] and clean[1]["is_delivered"]
    assert clean[2]["area_id"] == 412 and clean[2]["percent_completed"] == 0.0
    assert clean[2]["planned_duration_days"] is None and clean[2]["start_year"] == 2020
