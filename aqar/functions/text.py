"""Text clean-up expressions: Unicode strip, missing markers, title case, status codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() removes it.
_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_ANY_WS_RUN = rf"{_WS}+"

# Cell text that stands for an empty cell in the register extracts.
MISSING_MARKERS = ("", "NaN", "NaT")

# Project status codes and their readable form.
STATUS_CODES = {
    "FINISHED": "Finished",
    "ACTIVE": "Active",
    "NOT_STARTED": "Not Started",
    "PENDING": "Pending",
    "CONDITIONAL_ACTIVATING": "Conditional Activating",
    "FRIEZED": "Frozen",
}
READY_STATUSES = ("Finished",)
OFFPLAN_STATUSES = ("Active", "Not Started", "Pending", "Conditional Activating")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Every character Python's str.isspace() accepts: Unicode white space plus the ASCII separators.
WHITESPACE_CHARS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def ustrip(c) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.trim(col_of(c), F.lit(WHITESPACE_CHARS))


def collapse_ws(c) -> Column:
    """Collapse every white-space run to one space and strip the ends."""
    return ustrip(F.regexp_replace(col_of(c), _ANY_WS_RUN, " "))


def clean_cell(c, markers=MISSING_MARKERS) -> Column:
    """Stripped text, or NULL for an empty cell or a missing marker."""
    s = ustrip(c)
    return F.when(s.isin(*markers), F.lit(None).cast("string")).otherwise(s)


def title_case(c) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter; lower-case the rest."""
    parts = F.split(col_of(c), r"(?<=\P{L})", -1)
    return F.array_join(F.transform(parts, lambda p: F.initcap(p)), "")


def status_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in STATUS_CODES.items() for x in kv])


def normalise_status(c, stripped: bool = False) -> Column:
    """Readable status: known codes by case-insensitive lookup, other text title-cased.

    Give a column reference (it is used several times); pass ``stripped=True``
    when white space was already removed.
    """
    s = col_of(c) if stripped else ustrip(c)
    mapped = F.try_element_at(status_map(), F.upper(s))
    out = F.coalesce(mapped, title_case(s))
    return F.when(s.isNull() | (s == ""), F.lit(None).cast("string")).otherwise(out)
