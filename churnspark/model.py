"""Fitted parameters of a logistic churn model, and the column expressions used for scoring."""

from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnspark.functions.sql_text import literal, double_literal, present
from churnspark.schema import TREND_ROWS


@dataclass(frozen=True)
class FeatureOptions:
    """Options that change feature definitions. A model stores the options it was trained with.

    ``match_year`` looks up the price index by year and month; by default the year is ignored.
    ``slope_min_values`` can be lowered to 2 to compute a slope even when one of the three values is missing.
    """

    match_year: bool = False
    slope_min_values: int = TREND_ROWS


@dataclass(frozen=True)
class FillValues:
    """Per-column values for imputing missing data.

    ``groups`` maps each value of the column ``by`` to its fill values. If ``by`` is None, the only key is None.
    """

    columns: tuple[str, ...]
    groups: Mapping[Hashable, Mapping[str, float]]
    by: str | None = None

    @classmethod
    def fixed(cls, values: Mapping[str, float]) -> Self:
        """Create ungrouped fill values that apply to every row."""
        return cls(tuple(values), {None: values})

    def of_group(self, group: Hashable = None) -> dict[str, float]:
        """Return the fill values for ``group``, raising ``ValueError`` if the group had no rows."""
        if group not in self.groups:
            raise ValueError("There are no rows to take fill values from")
        return dict(self.groups[group])

    def sql(self, name: str) -> str:
        """Return a SQL expression of type double that imputes missing values in column ``name``."""
        if not self.groups:
            return present(name)
        if self.by is None:
            return (
                f"coalesce({present(name)}, {double_literal(self.groups[None][name])})"
            )
        entries = ", ".join(
            f"{literal(group)}, {double_literal(values[name])}"
            for group, values in self.groups.items()
        )
        return f"coalesce({present(name)}, try_element_at(map({entries}), {self.by}))"

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing values in each of ``columns``."""
        return df.withColumns({name: F.expr(self.sql(name)) for name in self.columns})


class Term(NamedTuple):
    """The imputation value, scaling parameters and coefficient of one model feature.

    ``background_mean`` is the mean of the scaled feature over the background dataset used for explanations.
    """

    feature: str
    train_median: float
    feature_mean: float
    feature_scale: float
    coefficient: float
    background_mean: float = 0.0


@dataclass(frozen=True)
class ChurnModel:
    """A logistic regression on standardized features, which are matched to columns by name.

    Missing values are imputed with the training medians unless a method's ``fill`` argument overrides them.
    """

    terms: tuple[Term, ...]
    intercept: float
    feature_options: FeatureOptions = FeatureOptions()

    @property
    def features(self) -> tuple[str, ...]:
        """The feature column names, in model order."""
        return tuple(term.feature for term in self.terms)

    @property
    def coefficients(self) -> dict[str, float]:
        """The intercept and feature coefficients, keyed by name."""
        return {"intercept": self.intercept} | {
            term.feature: term.coefficient for term in self.terms
        }

    @property
    def train_medians(self) -> FillValues:
        """The training medians saved with the model, as fill values."""
        return FillValues.fixed(
            {term.feature: term.train_median for term in self.terms}
        )

    @property
    def expected_margin(self) -> float:
        """The mean log-odds over the background dataset, used as the baseline for feature contributions."""
        return self.intercept + sum(
            term.coefficient * term.background_mean for term in self.terms
        )

    def margin(self, fill: FillValues | None = None) -> Column:
        """Return a column expression for the log-odds of churn."""
        fill = fill or self.train_medians
        term_exprs = [
            f"{double_literal(term.coefficient)} * ({fill.sql(term.feature)} - {double_literal(term.feature_mean)})"
            f" / {double_literal(term.feature_scale)}"
            for term in self.terms
        ]
        return F.expr(f"{double_literal(self.intercept)} + ({' + '.join(term_exprs)})")

    def contributions(self, fill: FillValues | None = None) -> dict[str, Column]:
        """Return each feature's Shapley value in log-odds. Their sum plus ``expected_margin`` equals the margin."""
        fill = fill or self.train_medians
        return {
            term.feature: F.expr(
                f"{double_literal(term.coefficient)} * (({fill.sql(term.feature)} - {double_literal(term.feature_mean)})"
                f" / {double_literal(term.feature_scale)} - {double_literal(term.background_mean)})"
            )
            for term in self.terms
        }
