"""Validation predicates and categorical encodings for the customer panel."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnspark.functions.sql_text import literal, double_literal
from churnspark.schema import PLAN_CODES, UNKNOWN_PLAN


def has_key() -> Column:
    """Check that both key columns, ``customer_id`` and ``obs_date``, are non-null."""
    return F.expr("customer_id IS NOT NULL AND obs_date IS NOT NULL")


def has_valid_label() -> Column:
    """Check that ``churn`` is 0 or 1. The result is never null."""
    return F.expr("churn IS NOT NULL AND churn IN (0, 1)")


def is_missing(col_name: str) -> Column:
    """Check whether a numeric column is null or NaN."""
    return F.isnull(col_name) | F.isnan(col_name)


def encode_plan_type(codes: Mapping[str, float] = PLAN_CODES) -> Column:
    """Map ``plan_type`` to its numeric code, or to null if it has no exact match in ``codes``."""
    cases = " ".join(
        f"WHEN {literal(plan)} THEN {double_literal(code)}"
        for plan, code in codes.items()
    )
    return F.expr(f"CASE plan_type {cases} END")


def plan_name() -> Column:
    """Return ``plan_type`` if it exactly matches a known plan, and 'unknown' otherwise."""
    return F.when(F.col("plan_type").isin(*PLAN_CODES), F.col("plan_type")).otherwise(
        UNKNOWN_PLAN
    )


def decode_plan_type() -> Column:
    """Map ``plan_type_encoded`` back to its plan name, defaulting to 'unknown'."""
    cases = " ".join(
        f"WHEN {double_literal(code)} THEN {literal(plan)}"
        for plan, code in PLAN_CODES.items()
    )
    return F.expr(f"CASE plan_type_encoded {cases} ELSE {literal(UNKNOWN_PLAN)} END")
