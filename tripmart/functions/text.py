"""String expressions for trimming, normalising and searching names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)
PADDING_PATTERN = r"\p{IsWhite_Space}*+"
UNKNOWN = "Unknown"

_TITLE_CASE_PATTERN = r"\A[A-Z][a-z]*+(?:[ -][A-Z][a-z]*+)*+\z"
_NON_BLANK_PATTERN = r"\P{IsWhite_Space}"


def trim_whitespace(text: Column | str) -> Column:
    """Trim Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def tidy_name(text: Column | str) -> Column:
    """Trim a name and title-case each run of letters: `` o'NEIL-east`` becomes ``O'Neil-East``.

    Null and blank names become ``Unknown``. Most names are already normalised and take a fast path.
    """
    text = F.col(text) if isinstance(text, str) else text
    runs = F.regexp_extract_all(trim_whitespace(text), F.lit(r"\p{L}+|\P{L}+"), 0)
    title_cased = F.array_join(F.transform(runs, _capitalise_if_word), "")
    return (
        F.when(text.rlike(_TITLE_CASE_PATTERN), text)
        .when(text.rlike(_NON_BLANK_PATTERN), title_cased)
        .otherwise(UNKNOWN)
    )


def _capitalise_if_word(run: Column) -> Column:
    capitalised = F.concat(
        F.upper(F.substring(run, 1, 1)), F.lower(F.substr(run, F.lit(2)))
    )
    return F.when(run.rlike(r"\A\p{L}"), capitalised).otherwise(run)


def contains_text(text: Column | str, wanted: str) -> Column:
    """Check whether ``text`` contains the literal substring ``wanted``, ignoring case."""
    return F.contains(F.lower(text), F.lower(F.lit(wanted)))


def route_name(source: Column | str, destination: Column | str) -> Column:
    return F.concat(source, F.lit("-"), destination)


def split_route(route: Column | str) -> tuple[Column, Column]:
    """Split a route at its first hyphen into trimmed source and destination. With no hyphen, destination is null."""
    endpoints = F.split(route, "-", 2)
    return trim_whitespace(F.get(endpoints, 0)), trim_whitespace(F.get(endpoints, 1))
