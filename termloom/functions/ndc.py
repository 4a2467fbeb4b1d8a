"""National Drug Code (NDC) normalization. A code has three segments: labeler, product and package.

Concepts store the 11-digit 5-4-2 format. Packages print 10 digits, with one segment a digit short. The
dashes identify which segment needs a leading zero, so 10 digits without dashes can't be converted.
All functions take a column name, and only ``clean_ndc`` trims its input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.functions.text import strip_to_null

# Maps each 10-digit layout to the zero-based position of its missing zero.
ZERO_PAD_POSITIONS = {"4-4-2": 0, "5-3-2": 5, "5-4-1": 9}

# Anchor with \z because $ would accept a trailing line break.
VALID_NDC_PATTERN = (
    r"\A(?:\d{10,11}|\d{4}-\d{4}-\d{2}|\d{5}-\d{3}-\d{2}|\d{5}-\d{4}-\d{1,2})\z"
)

# Maps each layout to a SQL predicate, evaluated in this order on well-formed codes, and a SQL expression
# for its 11-digit form. Extracting by position is several times faster than splitting on dashes.
LAYOUTS = {
    "plain11": ("length({0}) = 11", "{0}"),
    "ambiguous10": ("length({0}) = 10", "NULL"),
    "5-4-2": (
        "length({0}) = 13",
        "concat(left({0}, 5), substr({0}, 7, 4), substr({0}, 12))",
    ),
    "4-4-2": (
        "substr({0}, 5, 1) = '-'",
        "concat('0', left({0}, 4), substr({0}, 6, 4), substr({0}, 11))",
    ),
    "5-3-2": (
        "substr({0}, 10, 1) = '-'",
        "concat(left({0}, 5), '0', substr({0}, 7, 3), substr({0}, 11))",
    ),
    "5-4-1": (
        "substr({0}, 11, 1) = '-'",
        "concat(left({0}, 5), substr({0}, 7, 4), '0', substr({0}, 12))",
    ),
}

# Characters entered in place of a zero, dash or digit. Some listings mark the missing zero with an asterisk.
CONFUSABLE_CHARS = {
    "Oo*": "000",
    " ‐‑–—−": "------",
    "０１２３４５６７８９": "0123456789",
}


def ndc_format(column: str) -> Column:
    """Return the layout: the segment lengths of a dashed code, ``plain11``, ``ambiguous10`` or ``invalid``."""
    return _case_by_layout(
        column,
        {cond: f"'{layout}'" for layout, (cond, _) in LAYOUTS.items()},
        "'invalid'",
    )


def to_ndc11(column: str) -> Column:
    """Convert a code to 11 digits, or null if it is ambiguous or invalid."""
    return _case_by_layout(column, dict(LAYOUTS.values()), "NULL")


def _case_by_layout(column: str, branches: dict[str, str], if_invalid: str) -> Column:
    cases = " ".join(
        f"WHEN {cond} THEN {result}" for cond, result in branches.items()
    ).format(f"`{column}`")
    return F.expr(
        f"if(`{column}` RLIKE r'{VALID_NDC_PATTERN}', CASE {cases} END, {if_invalid})"
    )


def format_with_dashes(column: str) -> Column:
    """Format an 11-digit code in the dashed 5-4-2 layout."""
    return F.expr(
        f"concat(left(`{column}`, 5), '-', substr(`{column}`, 6, 4), '-', right(`{column}`, 2))"
    )


def pad_to_ndc11(column: str, layout: str) -> Column:
    """Zero-pad a 10-digit code to 11 digits according to the given layout."""
    return F.expr(
        f"overlay(`{column}` PLACING '0' FROM {ZERO_PAD_POSITIONS[layout] + 1} FOR 0)"
    )


def clean_ndc(column: str) -> Column:
    """Strip surrounding whitespace and any "NDC" prefix, and replace confusable characters."""
    stripped = F.regexp_replace(strip_to_null(column), r"\A(?i:NDC)[ :#]*", "")
    return F.translate(
        stripped, "".join(CONFUSABLE_CHARS), "".join(CONFUSABLE_CHARS.values())
    )
