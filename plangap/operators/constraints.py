"""Count unique, foreign key and not-null constraint violations, which Parquet does not prevent."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plangap.operators.align import union_by_name


@dataclass(frozen=True)
class Rule:
    """A constraint that at most `allowed` rows matching `applies_to` share a `key` value.

    Values present in `parent`, a (table, column) pair, are exempt. Keys must be integers.
    """

    table: str
    name: str
    key: tuple[str, ...] = ()
    allowed: int = 0
    applies_to: str = "true"
    parent: tuple[str, str] | None = None


def unique(table: str, name: str, *key_cols: str) -> Rule:
    """Build a uniqueness rule: each row after the first with the same key is a violation."""
    return Rule(table, name, key_cols, allowed=1)


def not_null(table: str, *columns: str) -> Rule:
    """Build a not-null rule: each row with a null in any of `columns` is a violation."""
    return Rule(
        table, "not_null", applies_to=" OR ".join(f"{name} IS NULL" for name in columns)
    )


def foreign_key(table: str, column: str, parent_table: str) -> Rule:
    """Build a foreign key rule: non-null values must exist in the same column of `parent_table`."""
    return Rule(
        table,
        f"foreign_key:{column}",
        (column,),
        applies_to=f"{column} IS NOT NULL",
        parent=(parent_table, column),
    )


def count_violations(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Return `table_name`, `rule` and `violations` for each rule, including zero counts.

    Each table is scanned once and emits probe rows for every rule that references it. All rules
    then share one aggregation by rule and key, which avoids join skew from hot keys.
    """
    probes = union_by_name(
        _build_probe_rows(name, df, rules) for name, df in tables.items()
    )
    group_cols = [name for name in probes.columns if name != "is_parent"]
    allowed = f"array({', '.join(str(rule.allowed) for rule in rules)})[rule_id]"
    per_key = probes.groupBy(*group_cols).agg(
        F.expr(
            f"if(bool_or(is_parent), 0, greatest(count(*) - {allowed}, 0)) AS violations"
        )
    )
    zeros = probes.sparkSession.range(len(rules), numPartitions=1).selectExpr(
        "int(id) AS rule_id", "0L AS violations"
    )
    per_rule = (
        union_by_name([per_key, zeros])
        .groupBy("rule_id")
        .agg(F.sum("violations").alias("n"))
    )
    return per_rule.select(
        F.get(F.lit([rule.table for rule in rules]), "rule_id").alias("table_name"),
        F.get(F.lit([rule.name for rule in rules]), "rule_id").alias("rule"),
        F.col("n").alias("violations"),
    )


def _build_probe_rows(table: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Emit `rule_id`, `is_parent` and keys padded to a common width, per row and relevant rule."""
    key_width = max(len(rule.key) for rule in rules)

    def build_probe(rule_id: str, is_parent: bool, key_cols: Sequence[str]) -> str:
        padded = [*key_cols, *["0"] * (key_width - len(key_cols))]
        fields = [f"{rule_id} AS rule_id", f"{is_parent} AS is_parent"]
        fields += [
            f"bigint({column}) AS key_{index}" for index, column in enumerate(padded)
        ]
        return f"struct({', '.join(fields)})"

    probes = []
    for rule_idx, rule in enumerate(rules):
        if rule.table == table:
            probes.append(
                build_probe(f"if({rule.applies_to}, {rule_idx}, NULL)", False, rule.key)
            )
        if rule.parent and rule.parent[0] == table:
            probes.append(build_probe(str(rule_idx), True, rule.parent[1:]))
    return df.selectExpr(f"inline(array({', '.join(probes)}))").filter(
        "rule_id IS NOT NULL"
    )
