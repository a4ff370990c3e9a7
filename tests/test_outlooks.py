import datetime as dt
import math

import numpy as np
from aqar.ml.forecast import backtest
from aqar.operators.features import FEATURES, feature_drift
from aqar.operators.progress import promised_vs_delivered
from aqar.plans.ingest import clean_projects


def test_backtest_of_a_straight_line_has_no_error(spark):
    quarters = [q for q in range(12) if q != 7]  # one quarter has no value
    day = [dt.date(2020 + q // 4, 3 * (q % 4) + 1, 1) for q in quarters]
    rows = [("Units", d, 50.0 + (d - day[0]).days) for d in day] + [("Land", d, 1.0) for d in day[:3]]
    got = {r["quarters_ahead"]: r for r in backtest(spark.createDataFrame(rows, "property_type string, ds date, y double")).collect()}
    origins = quarters[3:]
    for ahead in range(1, 5):
        checks = [(q, q + ahead) for q in origins if q + ahead in quarters]
        assert got[ahead]["n_checks"] == len(checks) and got[ahead]["mae"] < 1e-3
        naive = np.mean([(day[quarters.index(b)] - day[quarters.index(a)]).days for a, b in checks])
        assert math.isclose(got[ahead]["naive_mae"], naive)


def test_promises_and_deliveries_by_month(spark):
    def day(month):
        return dt.datetime(2025, month, 15)

    # project, fetch, month of the fetch, percent, units, planned end
    rows = [(1, 1, 1, 50.0, 10, dt.date(2025, 3, 9)), (1, 2, 2, 100.0, 99, dt.date(2025, 9, 9)),  # early
            (2, 1, 1, 20.0, 5, dt.date(2025, 2, 1)), (2, 3, 3, 100.0, 5, None),  # late
            (3, 1, 1, 0.0, 7, dt.date(2025, 2, 1)), (3, 2, 2, 100.0, 7, dt.date(2025, 2, 1)),  # never under way
            (4, 1, 1, 10.0, 3, dt.date(2026, 1, 1)), (5, 3, 3, 10.0, None, dt.date(2025, 3, 1))]
    history = spark.createDataFrame([(p, f, day(m), x, "A", u, e, x == 100) for p, f, m, x, u, e in rows],
                                    "project_id long, fetch_id long, fetched_at timestamp_ntz, percent_completed double, area_name_en string, "
                                    "no_of_units int, project_end_date date, is_delivered boolean")
    got = {r["month"].month: tuple(r)[2:] for r in promised_vs_delivered(history).collect()}
    assert got == {2: (1, 5, 0, 1, 10), 3: (2, 10, 10, 1, 5)}


def test_drift_equals_plain_python(spark):
    rng = np.random.default_rng(6)
    train = np.round(rng.normal(0, 1, (150, len(FEATURES))), 1)
    asked = np.round(rng.normal(0.5, 1, (80, len(FEATURES))), 1)
    train[:, 1], asked[:, 1] = 3, 3
    schema = ", ".join(f"{c} double" for c in FEATURES)
    a, b = (spark.createDataFrame([tuple(map(float, r)) for r in x], schema) for x in (train, asked))
    got = {r["feature"]: r for r in feature_drift(a, b).collect()}
    for k, name in enumerate(FEATURES):
        t, r = np.sort(train[:, k]), asked[:, k]
        cuts = np.unique([t[math.ceil(len(t) * d / 10) - 1] for d in range(1, 10)])
        p, q = (np.maximum(np.bincount(np.searchsorted(cuts, x), minlength=len(cuts) + 1) / len(x), 1e-4) for x in (t, r))
        assert math.isclose(got[name]["psi"], ((q - p) * np.log(q / p)).sum(), abs_tol=1e-9)
        assert math.isclose(got[name]["train_mean"], t.mean(), abs_tol=1e-9) and got[name]["n_requests"] == 80
    empty = feature_drift(a, b.limit(0)).collect()
    assert len(empty) == 12 and all(r["psi"] is None and r["request_mean"] is None and r["n_train"] == 150 for r in empty)
