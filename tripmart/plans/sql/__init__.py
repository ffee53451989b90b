"""DuckDB SQL reference implementations of the jobs whose output is exactly specified.

The statements favour clarity over performance, and tests compare job output against them.
A statement reads raw tables by name and declares dependencies on other statements in its ``-- uses:`` line.
The ``$trim``, ``$tidy``, ``$number`` and ``$day`` macros expand to expressions that clean and parse raw text.
"""

from __future__ import annotations

import re
from importlib.resources import files

_TRIM_SQL = r"regexp_replace(@, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"
_SQL_MACROS = {
    "trim": _TRIM_SQL,
    "tidy": rf"""coalesce(nullif(array_to_string([
        CASE WHEN regexp_matches(run, '^\pL') THEN upper(run[1]) || lower(run[2:]) ELSE run END
        FOR run IN regexp_extract_all({_TRIM_SQL}, '\pL+|\PL+')], ''), ''), 'Unknown')""",
    "number": rf"""CASE WHEN regexp_full_match({_TRIM_SQL}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND abs(TRY_CAST({_TRIM_SQL} AS DOUBLE)) < 1e9 THEN TRY_CAST({_TRIM_SQL} AS DOUBLE) END""",
    "day": rf"""CASE WHEN regexp_full_match({_TRIM_SQL}, '\d\d\d\d-\d\d-\d\d')
        AND {_TRIM_SQL} >= '0001' THEN TRY_CAST({_TRIM_SQL} AS DATE) END""",
}


def list_statement_names() -> list[str]:
    """Return the names of all statements, including jobs and their shared intermediate results."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Build a self-contained SELECT for the named statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE))
        ):
            add_cte(dependency)
        ctes.setdefault(
            cte_name,
            re.sub(
                r"\$(\w+)\(([^()]*)\)",
                lambda match: _SQL_MACROS[match[1]].replace("@", match[2]),
                sql,
            ),
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
