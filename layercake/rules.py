"""Cleansing rules: code maps, thresholds and the two rule presets.

The silver load keeps its long-standing cleansing behaviour (``AS_WRITTEN``)
or applies the documented intent where the two differ (``AS_DOCUMENTED``).
The presets differ in which duplicate customer survives, how product end
dates are derived, and whether an impossible integer date fails the load.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Value written for unknown or missing categorical values.
UNKNOWN = "n/a"

# Declared width of every string column in the warehouse tables.
STRING_WIDTH = 50

# Error budget of a bronze load: a table fails if its rejected rows are more than this many and more than this share.
MAX_LOAD_ERRORS = 10
MAX_LOAD_ERROR_SHARE = 0.01

# The date the reports and birth-date checks are evaluated against.
DEFAULT_AS_OF = _dt.date(2025, 12, 31)

# Reporting scope of the gold layer, by order year.
SCOPE_FIRST_YEAR = 2020
SCOPE_LAST_YEAR = 2024

# Oldest plausible birth date; older dates are reported by the quality checks.
OLDEST_BIRTHDATE = _dt.date(1924, 1, 1)

# Code maps: trimmed, upper-cased source code -> label. Anything else is UNKNOWN.
CRM_GENDER = {"M": "Male", "F": "Female"}
MARITAL_STATUS = {"S": "Single", "M": "Married"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}

# Country aliases: trimmed, upper-cased code -> name. Other values pass through trimmed.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Customer segmentation thresholds.
VIP_MIN_SALES = 5000
NEW_MAX_LIFESPAN_MONTHS = 12

# Age bands over whole years of age: (label, lowest age, highest age or None).
AGE_BANDS = (
    ("under 25", None, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65 and over", 65, None),
)


@dataclass(frozen=True)
class Rules:
    """Options of the silver load and the quality checks.

    keep: which customer record survives per ``cst_id``: ``"earliest"`` or ``"latest"``.
    end_basis: product end date from the next version's ``"next_end"`` or ``"next_start"``.
    on_invalid_date: an impossible ``yyyyMMdd`` integer ``"error"``s or becomes ``"null"``.
    as_of: the date after which birth dates are treated as future dates.
    """

    keep: str = "earliest"
    end_basis: str = "next_end"
    on_invalid_date: str = "error"
    as_of: _dt.date = DEFAULT_AS_OF


AS_WRITTEN = Rules()
AS_DOCUMENTED = Rules(keep="latest", end_basis="next_start", on_invalid_date="null")
