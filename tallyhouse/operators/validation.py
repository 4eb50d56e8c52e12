"""Validation of raw documents against the warehouse's constraints.

The checks run before defaults are applied; otherwise a malformed document would pass as a row of
zeros and ``unknown``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.functions.conditions import all_of, any_of
from tallyhouse.model import Collection, MonthRange
from tallyhouse.model.tables import TEXT, struct_of

REQUIRED = "required"
PARTITION_RANGE = "partition_range"
NUMERIC_RANGE = "numeric_range"

# Present on documents parsed from text. Holds the parse error, or null if parsing succeeded.
DEFECT_COLUMN = "defect"

REASONS_TYPE = ArrayType(struct_of(field=TEXT, rule=TEXT))


@dataclass(frozen=True)
class Rule:
    """A constraint on one field. A null value violates only the ``required`` rule."""

    field: str
    name: str
    broken: Column


class Constraints:
    """Validation rules for loading a collection into a table with the given month range."""

    def __init__(self, collection: Collection, months: MonthRange):
        self.collection = collection
        self.rules = [
            Rule(name, REQUIRED, F.isnull(name)) for name in collection.required
        ]
        if collection.time_field:
            out_of_range = ~months.holds(F.col(collection.time_field))
            self.rules.append(
                Rule(collection.time_field, PARTITION_RANGE, out_of_range)
            )
        for name, derived in collection.derived.items():
            if derived.may_overflow:
                has_inputs = all_of(map(F.isnotnull, derived.inputs))
                self.rules.append(
                    Rule(name, NUMERIC_RANGE, has_inputs & derived.column().isNull())
                )

    @cached_property
    def unfit(self) -> Column:
        """True if a document violates any rule, false otherwise; never null."""
        return any_of(rule.broken for rule in self.rules)

    def reasons(self) -> Column:
        """Return an array with the field and rule of every violation."""
        entries = [
            F.when(rule.broken, _build_reason(rule.field, F.lit(rule.name)))
            for rule in self.rules
        ]
        return F.array_compact(F.array(*entries))

    def accepted(self, documents: DataFrame) -> DataFrame:
        return documents.filter(~self.unfit)

    def rejected(self, documents: DataFrame) -> DataFrame:
        """Return the invalid documents with all their columns and the rejection ``reasons``.

        Malformed text yields no fields and is always invalid; its parse error is the only reason.
        """
        reasons = self.reasons()
        if DEFECT_COLUMN in documents.columns:
            parse_error = F.array(_build_reason("body", F.col(DEFECT_COLUMN)))
            reasons = F.when(F.isnotnull(DEFECT_COLUMN), parse_error).otherwise(reasons)
        return documents.filter(self.unfit).withColumn("reasons", reasons)

    def strict_violations(self, documents: DataFrame) -> DataFrame:
        """Count the ``violations`` in each scan that would abort a strict load.

        A strict load validates the first row for each key and every row with a null key column.
        Later duplicates are dropped without validation, so their violations don't count.
        """
        key = self.collection.key
        has_null_key = any_of(map(F.isnull, key))
        first_invalid_seq = F.min(F.when(self.unfit, F.col("ingest_seq")))
        first_is_invalid = first_invalid_seq.eqNullSafe(F.min("ingest_seq")).cast(
            "long"
        )
        per_key = documents.groupBy("scan_date", *key).agg(
            F.when(has_null_key, F.count("*"))
            .otherwise(first_is_invalid)
            .alias("violations")
        )
        return per_key.groupBy("scan_date").agg(F.sum("violations").alias("violations"))


def _build_reason(field: str, rule: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), rule.alias("rule"))
