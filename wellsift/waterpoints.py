"""Column definitions, value mappings and type conversions for the water point dataset."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wellsift.functions.numbers import finite_or_null
from wellsift.functions.sql import quote_identifier, select, with_columns
from wellsift.functions.values import days_until, null_if_in, map_with_default
from wellsift.roles import ColumnRoles

SEED = 23

# Water point status labels, indexed by class code.
CLASS_NAMES = ("non functional", "functional needs repair", "functional")
NEEDS_REPAIR = CLASS_NAMES.index("functional needs repair")

MEASUREMENTS = (
    "amount_tsh",
    "gps_height",
    "longitude",
    "latitude",
    "num_private",
    "population",
    "construction_year",
)
COORDINATES = ("longitude", "latitude")
POSITION = (*COORDINATES, "gps_height")
FLAGS = ("public_meeting", "permit")

CORE_CATEGORIES = (
    "basin",
    "region",
    "extraction_type_group",
    "management",
    "payment",
    "water_quality",
    "quantity",
    "source",
    "waterpoint_type",
)
FREE_TEXT = ("funder", "installer", "wpt_name", "scheme_name")
CATEGORIES = (
    *CORE_CATEGORIES,
    *FREE_TEXT,
    "subvillage",
    "ward",
    "region_code",
    "district_code",
)

CORE_FEATURES = ColumnRoles(MEASUREMENTS, CORE_CATEGORIES)
ALL_FEATURES = ColumnRoles(MEASUREMENTS, CATEGORIES)

# Reference date for computing record age.
AS_OF_DATE = datetime.date(2022, 12, 31)

# Placeholder values that field staff enter for missing measurements.
MEASUREMENT_PLACEHOLDERS = {
    "longitude": (0.0,),
    "latitude": (0.0, -2e-08),
    "gps_height": (0.0,),
    "population": (0.0,),
    "construction_year": (0.0,),
}

# Missing-value placeholders for all categorical columns and for specific free-text columns.
UNKNOWN_WORDS = ("Unknown", "unknown")
FREE_TEXT_PLACEHOLDERS = {
    "funder": ("0",),
    "installer": ("0", "-"),
    "wpt_name": ("24", "21"),
}

# Per-column mappings from synonyms to canonical category values.
SYNONYMS = {
    "payment": {
        "pay annually": "annually",
        "pay per bucket": "per bucket",
        "pay when scheme fails": "on failure",
        "pay monthly": "monthly",
    },
    "water_quality": {"soft": "good", "fluoride abandoned": "fluoride"},
    "waterpoint_type": {"dam": "other"},
    "region_code": {"40": "60"},
}

# (retained, redundant) column pairs. Cleaning drops the second, a finer, coarser or equivalent version of the first.
REDUNDANT_COLUMN_PAIRS = (
    ("quantity", "quantity_group"),
    ("management", "management_group"),
    ("payment", "payment_type"),
    ("water_quality", "quality_group"),
    ("waterpoint_type", "waterpoint_type_group"),
    ("source", "source_type"),
    ("source", "source_class"),
    ("extraction_type_group", "extraction_type_class"),
    ("extraction_type_group", "extraction_type"),
)

# Grouping keys for imputing missing categories from similar water points, ordered from fine to coarse.
SIMILARITY_LEVELS = (
    ("basin", "region", "region_code", "district_code"),
    ("basin", "region", "extraction_type_group", "waterpoint_type"),
    ("basin", "region"),
    ("basin",),
)

# Minimum number of training rows for a value to be treated as a separate category.
MIN_OCCURRENCES = 25


def class_code(status: str) -> str:
    """Return a SQL expression mapping a status label to its class code, or null if there is no exact match."""
    return map_with_default(
        status, {name: code for code, name in enumerate(CLASS_NAMES)}
    )


def class_name(code: str) -> str:
    """Return a SQL expression mapping a class code to its status label."""
    return map_with_default(code, dict(enumerate(CLASS_NAMES)))


def record_age() -> str:
    """Return a SQL expression for record age in days; null if `date_recorded` is not a strict ISO date."""
    return days_until("date_recorded", AS_OF_DATE)


def cast_measurements(df: DataFrame) -> DataFrame:
    """Cast the measurement columns present in `df` to finite doubles or null, preserving placeholder zeros."""
    return with_columns(
        df,
        {
            name: finite_or_null(quote_identifier(name))
            for name in MEASUREMENTS
            if name in df.columns
        },
    )


def select_known_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns`, casting measurements to double and categorical columns to string.

    Placeholder and non-finite measurements become null.
    """
    measurement_exprs = {
        name: null_if_in(
            finite_or_null(quote_identifier(name)),
            MEASUREMENT_PLACEHOLDERS.get(name, ()),
        )
        for name in MEASUREMENTS
    }
    cast_exprs = measurement_exprs | {
        name: f"string({quote_identifier(name)})" for name in CATEGORIES
    }
    return select(
        df, [], {name: cast_exprs.get(name, quote_identifier(name)) for name in columns}
    )
