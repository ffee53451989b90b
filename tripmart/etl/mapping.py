"""Declarative column mappings with explicit inputs, so that jobs compute only the columns they need."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.text import tidy_name
from tripmart.operators.repeats import deduplicate_with_counts


class NoSourcesError(LookupError):
    """Raised when none of a job's source tables is available."""


@dataclass(frozen=True)
class ColumnRule:
    """A column definition: ``build`` is called with the column names in ``inputs``."""

    build: Callable[..., Column]
    inputs: tuple[str, ...]

    def column(self) -> Column:
        return self.build(*self.inputs)


def copied(column: str) -> ColumnRule:
    return ColumnRule(F.col, (column,))


def derived(build: Callable[..., Column], *inputs: str) -> ColumnRule:
    return ColumnRule(build, inputs)


def constant_rule(value: Any) -> ColumnRule:
    return ColumnRule(lambda: F.lit(value), ())


def parse_and_deduplicate(
    raw_df: DataFrame, parsers: Mapping[str, ColumnRule], columns: Collection[str]
) -> DataFrame:
    """Deduplicate a raw table and return ``row_id``, the requested ``columns`` that have a parser, and ``copies``."""
    selected_rules = {name: rule for name, rule in parsers.items() if name in columns}
    name_columns = [
        name for name, rule in selected_rules.items() if rule.build is tidy_name
    ]
    input_columns = {
        input_column for rule in selected_rules.values() for input_column in rule.inputs
    }
    deduped_df = deduplicate_with_counts(
        raw_df,
        input_columns,
        together=selected_rules[name_columns[0]].inputs if name_columns else (),
    )
    parsed_columns = {
        name: rule.column().alias(name) for name, rule in selected_rules.items()
    }
    # tidy_name uses a lambda, which Spark's codegen doesn't support. Isolating it keeps codegen on for the rest.
    if name_columns:
        deduped_df = deduped_df.withColumn(
            "tidy",
            F.explode(
                F.array(F.struct(*[parsed_columns[name] for name in name_columns]))
            ),
        )
        parsed_columns |= {
            name: F.col(f"tidy.{name}").alias(name) for name in name_columns
        }
    return deduped_df.select("row_id", *parsed_columns.values(), "copies")


@dataclass(frozen=True)
class SourceMapping:
    """Per-source ``rules`` for mapping to a common schema of column ``types``. Unmapped columns are null."""

    types: Mapping[str, str]
    rules: Mapping[str, Mapping[str, ColumnRule]]

    def inputs(self, source: str, columns: Collection[str]) -> set[str]:
        return {
            name
            for column, rule in self.rules[source].items()
            if column in columns
            for name in rule.inputs
        }

    def apply(
        self, clean_dfs: Mapping[str, DataFrame], columns: Collection[str] | None = None
    ) -> DataFrame:
        """Map the cleaned tables to the common schema and union them, skipping missing sources."""
        if not clean_dfs:
            raise NoSourcesError(
                f"none of the sources is present: {', '.join(self.rules)}"
            )
        output_columns = [
            name for name in self.types if columns is None or name in columns
        ]
        mapped_dfs = [
            df.select([self._column(source, name) for name in output_columns])
            for source, df in clean_dfs.items()
        ]
        return reduce(DataFrame.union, mapped_dfs).toDF(*output_columns)

    def _column(self, source: str, name: str) -> Column:
        return (
            self.rules[source]
            .get(name, constant_rule(None))
            .column()
            .cast(self.types[name])
        )
