"""The three transport modes and their aliases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.numeric import recode
from tripmart.functions.text import WHITE_SPACE, trim_whitespace

# Order matters: a mode's index is its encoded value in the models.
MODES = ("Bus", "Rail", "Air")
ALL_MODES_LABEL = "All"
SOURCE_TO_MODE = {"bus": "Bus", "railways": "Rail", "flights": "Air"}

# Lowercase aliases accepted for each mode.
MODE_ALIASES = {
    "Bus": ("bus", "buses"),
    "Rail": ("rail", "railway", "railways", "train"),
    "Air": ("air", "airline", "aviation", "flight", "flights"),
}


def encode_mode(mode: Column) -> Column:
    return recode(mode, {name: code for code, name in enumerate(MODES)})


def mode_to_source(mode: Column) -> Column:
    return recode(mode, {name: source for source, name in SOURCE_TO_MODE.items()})


def requested_mode(text: Column | str) -> Column:
    """Normalise a forecast request's mode. Null maps to Bus; anything but a bus or rail alias maps to Air."""
    normalised = F.lower(trim_whitespace(text))
    return (
        F.when(normalised.isNull() | normalised.isin(*MODE_ALIASES["Bus"]), "Bus")
        .when(normalised.isin(*MODE_ALIASES["Rail"]), "Rail")
        .otherwise("Air")
    )


def matches_filter(value: Column | str, filter_value: str) -> Column:
    """Build a case-insensitive predicate on the trimmed filter value. Blank or ``all`` matches every row."""
    normalised = filter_value.strip(WHITE_SPACE).lower()
    return F.lit(True) if normalised in ("", "all") else F.lower(value) == normalised


def matches_mode_filter(mode: Column, filter_value: str) -> Column:
    """Build a filter predicate on the transport mode, resolving aliases first."""
    normalised = filter_value.strip(WHITE_SPACE).lower()
    canonical_mode = next(
        (name for name, aliases in MODE_ALIASES.items() if normalised in aliases), None
    )
    return (
        mode == canonical_mode if canonical_mode else matches_filter(mode, filter_value)
    )
