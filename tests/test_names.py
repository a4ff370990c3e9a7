"""English names of developers, types and labels, worked out by hand on made-up rows."""
from aqar.operators import names as N

PROJECTS = [  # made up: a known name with odd spacing, Arabic names with and without a legal form, and two that look alike
    (1, "P1", "شركة  دبي", "عادي"), (2, "P2", "شركة  دبي", "متعدد"), (3, "P3", "نور ذ.م.م", "عادي"), (4, "P4", "Acme LLC", "Villas"),
    (5, "P5", "ACME", None),
]


def _projects(spark):
    return spark.createDataFrame([(*r, "Master") for r in PROJECTS],
                                 "project_id long, project_name string, developer_name string, project_type string, master_project_en string")


def _names(spark):
    return spark.createDataFrame([("شركة دبي", "Dubai Company"), ("ACME", "Acme LLC")], "source_name string, display_name string")


def test_labels_are_translated_and_disagreements_counted(spark):
    fields = list(N.LABEL_TRANSLATIONS)
    ar, en = {f: next(iter(m)) for f, m in N.LABEL_TRANSLATIONS.items()}, {f: next(iter(m.values())) for f, m in N.LABEL_TRANSLATIONS.items()}
    row = {f + "_ar": ar[f] for f in fields} | en
    odd = row | {"measure_ar": "سعر ", "measure": "Price", "quarter": "Second Quarter"}
    got = {(r["field"], r["arabic"]): (r["english"], r["n_rows"], r["n_mismatch"])
           for r in N.translate_label_columns(spark.createDataFrame([row, row, odd])).collect()}
    assert got[("measure", "قيمة")] == ("Value", 2, 0)
    assert got[("measure", "سعر ")] == ("سعر", 1, 1)
    assert got[("quarter", "الربع الأول")] == ("First Quarter", 3, 1)
    assert got[("property_type", "وحده")] == ("Units", 3, 0)


def test_arabic_names_in_latin_letters(spark):
    got = {r["developer_name"]: (r["has_arabic"], r["romanised"]) for r in N.transliterate_names(_projects(spark)).collect()}
    assert got["شركة  دبي"] == (True, "Shrka Dby")
    assert got["Acme LLC"] == (False, "Acme LLC")
    assert len(got) == 4


def test_display_name_comes_from_the_dictionary_else_from_the_letters(spark):
    got = {r["developer_name"]: (r["name_key"], r["display_name"], r["is_known"])
           for r in N.developer_display(_projects(spark), _names(spark)).collect()}
    assert got == {"شركة  دبي": ("شركة دبي", "Dubai Company", True), "نور ذ.م.م": ("نور ذ.م.م", "Nwr", False),
                   "Acme LLC": ("Acme LLC", "Acme LLC", True), "ACME": ("ACME", "Acme LLC", True)}


def test_english_view_has_no_arabic_and_no_project_name(spark):
    view = N.english_view(_projects(spark), _names(spark))
    assert view.columns == ["project_id", "developer_name", "project_type", "master_project"]
    got = {r["project_id"]: (r["developer_name"], r["project_type"]) for r in view.collect()}
    assert got == {1: ("Dubai Company", "Standard"), 2: ("Dubai Company", "Mixed-use"), 3: ("Nwr", "Standard"),
                   4: ("Acme LLC", "Villas"), 5: ("Acme LLC", None)}


def test_labels_of_known_developers_are_unique(spark):
    got = [(r["position"], r["developer_name"], r["label"], r["n_projects"])
           for r in N.developer_labels(_projects(spark), _names(spark)).orderBy("position").collect()]
    assert got == [(1, "شركة  دبي", "Dubai Company", 2), (2, "ACME", "Acme LLC", 1), (3, "Acme LLC", "Acme LLC (2)", 1)]
