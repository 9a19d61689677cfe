"""Run data quality checks together to minimize scans and shuffles.

Run individually, the checks would scan the events eight times and shuffle them four times. Instead,
a key and the foreign keys that reference it form a rule group (`family`). A single aggregation over
the checked values of all tables counts each member's occurrences per group and value. Nulls,
duplicates and orphans are all derived from those counts without a join. Only standalone integer
keys, such as the event id, are checked for duplicates separately, as bitmaps make that far cheaper.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.errors import QualityGateFailed
from grandstand.operators.frames import create_literal_df, union_all
from grandstand.quality.checks import is_integer, find_duplicate_values
from grandstand.quality.rules import RULES, Rule
from grandstand.session import run_concurrently

# Index of the parent key within its rule group.
PARENT_MEMBER_INDEX = 0


@dataclass(frozen=True)
class _RuleGroupMember:
    """A rule's position in its group, and whether to aggregate all its values or only nulls."""

    rule: Rule
    family: int
    number: int
    by_value: bool


def run_checks(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return one row per check with its failure count. A failed check does not stop the others.

    Failures are null rows for `not_null`, distinct duplicated values for `unique`, and rows with
    no matching parent key for `relationships`.
    """
    spark = next(iter(tables.values())).sparkSession
    members = _group_rules(tables, rules)
    checks_df = create_literal_df(
        spark,
        [
            (member.rule.table, member.rule.column, check, member.family, member.number)
            for member in members
            for check in member.rule.checks
        ],
        "table_name string, column_name string, check_name string, family int, member int",
    )
    standalone_keys = [
        member for member in members if member.rule.unique and not member.by_value
    ]
    failures_df = union_all(
        [
            _count_group_failures(tables, members),
            *run_concurrently(
                spark,
                partial(_count_standalone_key_duplicates, tables),
                standalone_keys,
            ),
        ]
    )
    failure_count = F.coalesce("failures", F.lit(0))
    return checks_df.join(
        failures_df, ["family", "member", "check_name"], "left"
    ).select(
        "table_name",
        "column_name",
        "check_name",
        failure_count.alias("failures"),
        (failure_count == 0).alias("passed"),
    )


def _group_rules(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> list[_RuleGroupMember]:
    children_by_parent = defaultdict(list)
    for rule in rules:
        children_by_parent[rule.parent or rule] += [rule] if rule.parent else []
    members = []
    for group_id, (parent, children) in enumerate(children_by_parent.items()):
        by_value = bool(children) or (
            parent.unique and not is_integer(tables[parent.table], parent.column)
        )
        for index, rule in enumerate([parent, *children], start=PARENT_MEMBER_INDEX):
            members.append(_RuleGroupMember(rule, group_id, index, by_value))
    return members


def _count_standalone_key_duplicates(
    tables: Mapping[str, DataFrame], key: _RuleGroupMember
) -> DataFrame:
    return find_duplicate_values(tables[key.rule.table], key.rule.column).selectExpr(
        f"{key.family} AS family",
        f"{key.number} AS member",
        "'unique' AS check_name",
        "count(*) AS failures",
    )


def _unpivot_checked_columns(
    df: DataFrame, members: Sequence[_RuleGroupMember]
) -> DataFrame:
    """Unpivot a table's checked columns into one row per value, in a single scan."""

    def build_struct_expr(member: _RuleGroupMember) -> str:
        column = member.rule.column
        number_expr, text_expr = (
            (column, "NULL") if is_integer(df, column) else ("NULL", column)
        )
        return (
            f"struct({member.family} AS family, {member.number} AS member,"
            f" bigint({number_expr}) AS number, string({text_expr}) AS text,"
            f" {member.by_value} OR {column} IS NULL AS matters)"
        )

    if not any(member.by_value for member in members):
        # This filter is pushed down and evaluated against Parquet statistics.
        df = df.filter(
            " OR ".join(f"{member.rule.column} IS NULL" for member in members)
        )
    return df.selectExpr(f"inline(array({', '.join(map(build_struct_expr, members))}))")


def _count_group_failures(
    tables: Mapping[str, DataFrame], members: Sequence[_RuleGroupMember]
) -> DataFrame:
    """Count failures by rule group, member and check type, omitting zero counts."""
    unpivoted_df = union_all(
        _unpivot_checked_columns(
            tables[name], [member for member in members if member.rule.table == name]
        )
        for name in dict.fromkeys(member.rule.table for member in members)
    )
    member_indices = sorted({member.number for member in members})
    value_counts_df = (
        unpivoted_df.filter("matters")
        .groupBy("family", "number", "text")
        .agg(
            *(
                F.expr(f"count_if(member = {index}) AS held_{index}")
                for index in member_indices
            )
        )
    )
    totals_sql = ", ".join(
        f"struct({index} AS member, '{check}' AS check_name, {count_expr} AS failures)"
        for index in member_indices
        for check, count_expr in {
            "not_null": f"sum(held_{index}) FILTER (WHERE is_null)",
            "unique": f"count_if(NOT is_null AND held_{index} > 1)",
            "relationships": f"sum(held_{index}) FILTER (WHERE NOT is_null AND held_{PARENT_MEMBER_INDEX} = 0)",
        }.items()
    )
    return (
        value_counts_df.withColumn("is_null", F.isnull("number") & F.isnull("text"))
        .groupBy("family")
        .agg(F.expr(f"array({totals_sql}) AS totals"))
        .select("family", F.inline("totals"))
        .filter("failures > 0")
    )


def describe_failures(report_df: DataFrame) -> list[str]:
    """Return one message per failed check in the report."""
    return sorted(
        f"{row.table_name}.{row.column_name} {row.check_name}: {row.failures}"
        for row in report_df.filter(~F.col("passed")).collect()
    )


def require_checks_passed(report_df: DataFrame) -> None:
    """Raise `QualityGateFailed` if any check in the report failed."""
    if failures := describe_failures(report_df):
        raise QualityGateFailed("; ".join(failures))
