"""Unique key and not-null constraints, the only constraints enforced on raw loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from grandstand.errors import ConstraintViolation
from grandstand.quality.gate import run_checks, describe_failures
from grandstand.quality.rules import Rule
from grandstand.sources.schemas import Table


def build_constraint_report(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per not-null or unique key constraint, with its failure count."""
    rules = [
        Rule(table.name, column, unique=column == table.key)
        for table in tables
        for column in table.required
    ]
    return run_checks({table.name: df for table, df in tables.items()}, rules)


def enforce_constraints(tables: Mapping[Table, DataFrame]) -> None:
    """Raise `ConstraintViolation` on any duplicate key or null in a required column."""
    if failures := describe_failures(build_constraint_report(tables)):
        raise ConstraintViolation("; ".join(failures))
