"""Route each row to one or more tables using an ordered list of rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from logwharf.frames import with_columns
from logwharf.functions.sql import case_when, literal, named_struct


@dataclass(frozen=True)
class RoutingRule:
    """Route rows that match ``when`` to ``table``. ``when``, ``bucket`` and ``output_ms`` are SQL expressions.

    A matching rule is terminal, so later rules are skipped for that row, unless ``copy`` is set.
    """

    table: str
    when: str = "TRUE"
    bucket: str = "0"
    output_ms: str = "NULL"
    copy: bool = False

    @property
    def output(self) -> str:
        """The SQL struct that describes this rule's output."""
        return named_struct(
            {
                "table_name": literal(self.table),
                "bucket": f"int({self.bucket})",
                "output_ms": f"bigint({self.output_ms})",
                "is_copy": literal(self.copy),
            }
        )


def route(
    rows: DataFrame,
    rules: Sequence[RoutingRule],
    on_null_bucket: RoutingRule | None = None,
) -> DataFrame:
    """Emit each row once per output with ``table_name``, ``bucket``, ``output_ms`` and ``is_copy``, without a shuffle.

    If ``on_null_bucket`` is given, a row whose matching rule yields a null bucket is sent to that fallback
    instead and skips the remaining rules. Copies emitted by earlier rules are kept.
    """
    terminal_cases = []
    for index, rule in enumerate(rules):
        if on_null_bucket:
            terminal_cases.append(
                (index, f"({rule.when}) AND ({rule.bucket}) IS NULL", on_null_bucket)
            )
        if not rule.copy:
            terminal_cases.append((index, rule.when, rule))
    tagged = with_columns(
        rows,
        ending=case_when(
            ((when, str(n)) for n, (_, when, _) in enumerate(terminal_cases)), "-1"
        ),
    )

    outputs = []
    for index, rule in enumerate(rules):
        if rule.copy:
            num_prior_cases = sum(
                rule_index <= index for rule_index, _, _ in terminal_cases
            )
            outputs.append(
                f"IF((ending < 0 OR ending >= {num_prior_cases}) AND ({rule.when}), {rule.output}, NULL)"
            )
    if terminal_cases:
        outputs.append(
            case_when(
                (f"ending = {n}", rule.output)
                for n, (_, _, rule) in enumerate(terminal_cases)
            )
        )
    exploded = tagged.selectExpr("*", f"inline(array({', '.join(outputs)}))")
    return exploded.filter("table_name IS NOT NULL").drop("ending")
