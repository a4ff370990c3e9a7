"""Hand-worked cases; all projects, names and requests are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from aqar.operators import features, progress, projects, supply
from aqar.operators import register_review as review

CELLS = {"area_name_en": "Bay", "developer_name": "Dev", "project_status": "ACTIVE", "project_type_en": "A"}


def register(spark, *rows):
    """Raw register rows: (row number, project id, other cells)."""
    names = ["project_id", "project_name", "no_of_units", "percent_completed", *CELLS]
    data = [("f", at, *[{**CELLS, "project_id": pid, **cells}.get(n) for n in names]) for at, pid, cells in rows]
    schema = "source_file string, source_row long, " + ", ".join(f"{n} string" for n in names)
    return projects.validate_projects(projects.conform_register(spark.createDataFrame(data, schema)))


def test_dropped_revisions_are_valid_rows_with_other_values(spark):
    rows = register(spark, (0, "1", {"no_of_units": "-1"}), (1, "1", {"no_of_units": "12"}),
                    (2, " 1 ", {"no_of_units": "12.0", "project_status": "active"}), (3, "1", {"no_of_units": "13"}),
                    (3, "1", {"no_of_units": "13"}), (4, "1", {"no_of_units": "x"}), (5, "2", {}))
    assert [tuple(r) for r in review.dropped_revisions(rows).collect()] == [
        ("f", 3, 1, "f", 1, ["no_of_units", "total_assets"])]


def test_a_count_beyond_int_is_rejected(spark):
    row = register(spark, (0, "1", {"no_of_units": "3000000000"})).first()
    assert row["reasons"] == ["bad_number"] and not row["is_valid"]


def test_spellings_of_one_name(spark):
    pr = spark.createDataFrame([("Al  Noor", "Bay"), ("al noor", "Bay"), ("Al Noor", "Bay"), ("Al Noor", "BAY"), ("É", "X"), ("é", "X")],
                               "developer_name string, area_name_en string")
    got = {tuple(r) for r in review.name_spellings(pr).collect()}
    assert got == {("developer", "Al  Noor", 1, "Al Noor", 3), ("developer", "al noor", 1, "Al Noor", 3),
                   ("developer", "Al Noor", 2, "Al Noor", 3), ("area", "Bay", 3, "Bay", 2), ("area", "BAY", 1, "Bay", 2)}


def test_reconcile_names_what_differs(spark):
    clean = [projects.clean_projects(register(spark, *rows)) for rows in (
        [(0, "1", {}), (1, "2", {"project_name": "a"}), (2, "3", {"percent_completed": "5"})],
        [(0, "2", {"project_name": "A", "no_of_units": "1"}), (1, "3", {"percent_completed": "5.0"}), (2, "4", {})])]
    assert {tuple(map(str, r)) for r in review.reconcile(*clean).collect()} == {
        ("1", "register_only", "[]", "0.0", "None"), ("4", "api_only", "[]", "None", "0.0"),
        ("2", "changed", "['no_of_units', 'project_name']", "0.0", "0.0")}


def test_progress_and_outlook(spark):
    day, end = lambda d: dt.datetime(2025, 1, d, 23 if d == 1 else 1), dt.date(2025, 1, 31)
    rows = [(1, 1, day(1), 0.0), (1, 2, day(11), 50.0), (1, 3, day(21), 70.0),  # 2 points a day: 15 days more
            (2, 1, day(1), 40.0), (2, 3, day(21), 30.0),  # falls back
            (3, 3, day(21), 90.0),  # one fetch only
            (4, 1, day(1), 100.0), (4, 2, day(2), 100.0)]
    history = spark.createDataFrame([(*r, "Bay", "Dev", 5, end, True) for r in rows], (
        "project_id long, fetch_id long, fetched_at timestamp_ntz, percent_completed double, area_name_en string, "
        "developer_name string, no_of_units int, project_end_date date, is_offplan boolean"))
    changes = {(r["project_id"], r["fetch_id"]): r["percent_change"] for r in progress.percent_changes(history).collect()}
    assert changes == {(1, 1): None, (1, 2): 50, (1, 3): 20, (2, 1): None, (2, 3): -10, (3, 3): None, (4, 1): None, (4, 2): 0}
    got = {r["project_id"]: (r["pace"], r["days_to_finish"], r["days_late"]) for r in progress.completion_outlook(history).collect()}
    assert got == {1: (2.0, 15.0, 5.0), 2: (-0.5, None, None), 4: (0.0, 0.0, -29.0)}


def test_watchlist_choices_are_numbered_for_each_filter(spark):
    watch = spark.createDataFrame([("b", "d1"), ("B", "d2"), ("b", "d3")], "area_name_en string, developer_name string")
    display = spark.createDataFrame([("d1", "Zed"), ("d2", "Zed"), ("d3", "Ace")], "developer_name string, display_name string")
    assert sorted(tuple(r) for r in supply.watchlist_choices(watch, display).collect()) == [
        ("area", 1, "B"), ("area", 2, "b"), ("developer", 1, "Ace"), ("developer", 2, "Zed")]


def test_verdict_against_the_cohort(spark):
    cases = [(50.0, None, "no_cohort"), (50.0, 9.9, "too_new"), (45.0, 50.0, "on_pace"), (44.9, 50.0, "falling_behind")]
    df = spark.createDataFrame(cases, "pct double, peer double, expected string")
    assert df.filter(features.delivery_verdict(F.col("pct"), F.col("peer")) != F.col("expected")).isEmpty()


def test_stored_tables_serve_only_their_own_input(spark, smoke_dir, tmp_path):
    import shutil

    from aqar.plans import ingest
    for name in ("deal_stats", "project_rows"):
        shutil.copy(f"{smoke_dir}/{name}.parquet", tmp_path)
    folder = str(tmp_path)
    serve = lambda: {r["dataset"]: (r["source"], r["n_rows"]) for r in ingest.serve_clean_tables(spark, folder).collect()}
    fresh = serve()
    assert {s for s, _ in fresh.values()} == {"local files"}
    loaded = {"transactions": ingest.load_transactions(spark, folder).count(), "projects": ingest.load_projects(spark, folder).count()}
    assert serve() == {k: ("database", n) for k, n in loaded.items()}
    assert {k: n for k, (_, n) in fresh.items()} == loaded
