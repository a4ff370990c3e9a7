"""Bilingual names: label translation, romanisation, developer display names.

All of it is built-in string expressions (regexp_replace, translate, maps), so
it stays inside whole-stage codegen. Dictionaries are joined as tables and AQE
broadcasts them only when their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqar.functions.ranking import rank_rows
from aqar.functions.text import col_of, collapse_ws, title_case, ustrip

# Arabic labels of the transaction statistics and their English values.
LABEL_TRANSLATIONS = {
    "quarter": {"الربع الأول": "First Quarter", "الربع الثاني": "Second Quarter",
                "الربع الثالث": "Third Quarter", "الربع الرابع": "Fourth Quarter"},
    "property_type": {"وحده": "Units", "مبنى": "Building", "أرض": "Land", "فيلا": "Villa"},
    "transaction_group": {"المبايعات": "Sales", "الرهون": "Mortgages", "أخرى": "Other"},
    "measure": {"قيمة": "Value", "عدد": "Number"},
}

# English display of the register's project types.
PROJECT_TYPE_DISPLAY = {"عادي": "Standard", "متعدد": "Mixed-use", "بنية تحتية": "Infrastructure"}

ARABIC_CHAR = r"[\x{0600}-\x{06FF}]"

# Our romanisation table. Two-letter spellings first, then one letter per character;
# characters listed with an empty spelling (hamza, ayn, tatweel, short vowel marks) are dropped.
DIGRAPHS = {"ث": "th", "خ": "kh", "ذ": "dh", "ش": "sh", "غ": "gh", "چ": "ch"}
LETTERS = {
    "ا": "a", "أ": "a", "إ": "i", "آ": "a", "ب": "b", "ت": "t", "ج": "j", "ح": "h", "د": "d",
    "ر": "r", "ز": "z", "س": "s", "ص": "s", "ض": "d", "ط": "t", "ظ": "z", "ف": "f", "ق": "q",
    "ك": "k", "ل": "l", "م": "m", "ن": "n", "ه": "h", "و": "w", "ي": "y", "ى": "a", "ة": "a",
    "ؤ": "w", "ئ": "y", "پ": "p", "گ": "g", "ک": "k", "ی": "y",
    "٠": "0", "١": "1", "٢": "2", "٣": "3", "٤": "4", "٥": "5", "٦": "6", "٧": "7", "٨": "8", "٩": "9",
    "۰": "0", "۱": "1", "۲": "2", "۳": "3", "۴": "4", "۵": "5", "۶": "6", "۷": "7", "۸": "8", "۹": "9",
}
DROPPED = "ءعـًٌٍَُِّْٰ"

# Arabic legal-form markers: initials, with or without dots and spaces between them, and whole phrases.
INITIALS = ["شذمم", "شمع", "شمخ", "ذمم"]
PHRASES = ["مساهمة عامة", "منطقة حرة", "منطقه حره"]
LEGAL_FORM_PATTERN = rf"\(?\s*(?:{'|'.join([r'[\s.]*'.join(x) for x in INITIALS] + PHRASES)})[\s.]*\)?\.?"


def has_arabic(c) -> Column:
    return col_of(c).rlike(ARABIC_CHAR)


def romanise(c) -> Column:
    """Latin rendering of Arabic text; text without Arabic is only stripped.

    Pass a column reference: the input is referenced three times, so callers
    stage a computed input with ``withColumn`` first.
    """
    s = col_of(c)
    r = s
    for ar, la in DIGRAPHS.items():
        r = F.regexp_replace(r, ar, la)
    src = "".join(LETTERS.keys()) + DROPPED
    dst = "".join(LETTERS.values())
    r = F.translate(r, src, dst)
    r = F.regexp_replace(r, r"[^A-Za-z0-9 &()\-.]", " ")
    r = F.regexp_replace(r, r" +", " ")
    r = F.regexp_replace(r, r"^[ .\-]+|[ .\-]+$", "")
    r = F.array_join(F.transform(F.split(r, " "), lambda w: title_case(w)), " ")
    return F.when(has_arabic(s), r).otherwise(ustrip(s))


def strip_legal_forms(c) -> Column:
    s = F.regexp_replace(col_of(c), LEGAL_FORM_PATTERN, " ")
    return F.regexp_replace(s, r"^[\s\-.\x{060C}]+|[\s\-.\x{060C}]+$", "")


def label_map(field: str) -> Column:
    return F.create_map(*[F.lit(x) for kv in LABEL_TRANSLATIONS[field].items() for x in kv])


def translate_label(c, field: str) -> Column:
    """English value of an Arabic label; unknown values pass through stripped."""
    s = ustrip(c)
    return F.coalesce(F.try_element_at(label_map(field), s), s)


def translate_label_columns(raw: DataFrame) -> DataFrame:
    """Per Arabic label column and distinct value: English value, rows, rows disagreeing with the English column."""
    parts = []
    for field in LABEL_TRANSLATIONS:
        ar = F.col(field + "_ar")
        english = translate_label(ar, field)
        mismatch = F.coalesce(english != ustrip(F.col(field)), F.lit(True))
        parts.append(raw.filter(ar.isNotNull())
                     .groupBy(ar.alias("arabic"))
                     .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(mismatch).alias("n_mismatch"))
                     .select(F.lit(field).alias("field"), "arabic",
                             translate_label(F.col("arabic"), field).alias("english"), "n_rows", "n_mismatch"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def transliterate_names(projects: DataFrame) -> DataFrame:
    """Each distinct developer name with its Arabic flag and Latin rendering."""
    names = projects.select("developer_name").distinct()
    return names.select("developer_name", has_arabic("developer_name").alias("has_arabic"),
                        romanise("developer_name").alias("romanised"))


def dictionary_by_key(names: DataFrame) -> DataFrame:
    """Developer dictionary keyed by the white-space-collapsed source name (one row per key)."""
    return (names.select(collapse_ws("source_name").alias("name_key"), "display_name", "source_name")
            .groupBy("name_key").agg(F.min_by("display_name", "source_name").alias("dict_display")))


def developer_display(projects: DataFrame, names: DataFrame) -> DataFrame:
    """Each distinct developer name: lookup key, English display name and known flag."""
    dev = projects.select("developer_name").distinct().withColumn("name_key", collapse_ws("developer_name"))
    j = (dev.join(dictionary_by_key(names), "name_key", "left")
         .withColumn("_stripped", strip_legal_forms(F.col("name_key")))
         .withColumn("_rom", F.when(F.col("_stripped") == "", romanise("name_key")).otherwise(romanise("_stripped"))))
    return j.select(
        "developer_name", "name_key",
        F.coalesce(F.col("dict_display"), F.col("_rom")).alias("display_name"),
        (F.col("dict_display").isNotNull() | ~has_arabic(F.col("name_key"))).alias("is_known"),
    )


def project_type_display(c) -> Column:
    m = F.create_map(*[F.lit(x) for kv in PROJECT_TYPE_DISPLAY.items() for x in kv])
    s = col_of(c)
    return F.coalesce(F.try_element_at(m, s), romanise(s))


def english_view(projects: DataFrame, names: DataFrame) -> DataFrame:
    """Clean projects with English developer and type names, project name dropped."""
    disp = developer_display(projects, names).select("developer_name", "display_name")
    j = projects.join(disp, "developer_name", "left")
    cols = []
    for c in projects.columns:
        if c == "project_name":
            continue
        if c == "developer_name":
            cols.append(F.col("display_name").alias("developer_name"))
        elif c == "project_type":
            cols.append(project_type_display(F.col("project_type")).alias("project_type"))
        elif c == "master_project_en":
            cols.append(F.col(c).alias("master_project"))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def developer_labels(projects: DataFrame, names: DataFrame) -> DataFrame:
    """Unique display labels for known developers, ordered by project count."""
    disp = developer_display(projects, names).filter("is_known")
    counts = projects.groupBy("developer_name").agg(F.count(F.lit(1)).alias("n_projects"))
    j = counts.join(disp, "developer_name")
    ranked = rank_rows(j, [F.col("n_projects").desc(), F.col("developer_name")], "position")
    dup = F.row_number().over(Window.partitionBy("display_name").orderBy("position"))
    return ranked.select(
        "developer_name", "n_projects", "position",
        F.when(dup == 1, F.col("display_name"))
        .otherwise(F.concat(F.col("display_name"), F.lit(" ("), dup.cast("string"), F.lit(")"))).alias("label"))
