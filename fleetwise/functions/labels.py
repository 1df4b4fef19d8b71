"""Normalization of free-text labels exported by the source systems.

Labels arrive with case and leading/trailing space variants.  Each is
trimmed and matched ignoring case against its canonical spelling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical tracking event types, in the spelling reports use.
EVENT_TYPES = ("Pickup", "Delivery", "In Transit", "Exception")

# Canonical safety incident types; anything else is reported as Other.
INCIDENT_TYPES = ("Equipment Damage", "DOT Violation", "Collision", "Cargo Damage", "Other")

# Canonical on-time flag values.
FLAG_VALUES = ("True", "False")

# Performance tier labels, best first.
TIER_A = "A: High Performer"
TIER_B = "B: Standard"
TIER_C = "C: Needs Attention"
TIERS = (TIER_A, TIER_B, TIER_C)


def canonical(text: Column, spellings: tuple[str, ...], default: Column | None = None) -> Column:
    """Map trimmed, case-folded text to its canonical spelling, else ``default``."""
    key = F.lower(F.trim(text))
    expr = None
    for spelling in spellings:
        cond = key == F.lit(spelling.lower())
        expr = F.when(cond, F.lit(spelling)) if expr is None else expr.when(cond, F.lit(spelling))
    return expr.otherwise(default if default is not None else F.lit(None).cast("string"))


def event_type(text: Column) -> Column:
    """Canonical event type, null when the text names no known type."""
    return canonical(text, EVENT_TYPES)


def on_time_flag(text: Column) -> Column:
    """'True' / 'False', or null for anything else."""
    return canonical(text, FLAG_VALUES)


def incident_type(text: Column) -> Column:
    """Canonical incident type; unknown or missing types become 'Other'."""
    return canonical(text, INCIDENT_TYPES, F.lit("Other"))


def is_incident_type(text: Column, spelling: str) -> Column:
    """True when the raw incident type names ``spelling`` (trimmed, any case)."""
    return F.lower(F.trim(text)) == F.lit(spelling.lower())


def make_group(text: Column) -> Column:
    """Truck make grouped trimmed and ignoring case, shown in upper case."""
    return F.upper(F.trim(text))


def city_key(text: Column) -> Column:
    """City name compared trimmed and ignoring case, shown in upper case."""
    return F.upper(F.trim(text))
