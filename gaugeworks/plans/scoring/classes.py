"""Classify settings as model inputs or outputs using the first matching rule in an ordered list."""

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws

from gaugeworks.functions.basic import all_of, any_of, first_match
from gaugeworks.operators.filters import exclude_listed, is_listed
from gaugeworks.plans.measurements import feature
from gaugeworks.workspace import collect_small

NO_CLASS = "none"


@dataclass(frozen=True)
class FeatureRule:
    """Assigns ``label`` to rows that match all of its conditions; unset conditions always match.

    ``excluded`` lists the features to exclude when this rule assigns the label.
    """

    rule_no: int
    label: str
    header_1_in: Sequence[str] | None = None
    header_2_prefixes: Sequence[str] | None = None
    header_2_contains: str | None = None
    header_2_equals: str | None = None
    header_3_in: Sequence[str] | None = None
    excluded: Sequence[str] | None = None

    def condition(self) -> Column:
        header_2 = col("header_2")
        predicates = [
            (self.header_1_in, lambda names: col("header_1").isin(list(names))),
            (self.header_3_in, lambda names: col("header_3").isin(list(names))),
            (
                self.header_2_prefixes,
                lambda prefixes: any_of(map(header_2.startswith, prefixes)),
            ),
            (self.header_2_contains, header_2.contains),
            (self.header_2_equals, lambda text: header_2 == text),
        ]
        return all_of(
            predicate(value) for value, predicate in predicates if value is not None
        )


class Classifier:
    """Compiles rules into one ``CASE`` expression, so classification needs no join or shuffle."""

    def __init__(self, rules: Sequence[FeatureRule]):
        sorted_rules = sorted(rules, key=lambda rule: rule.rule_no)
        self._cases = [(rule.condition(), rule) for rule in sorted_rules]

    @classmethod
    def from_table(cls, rules: DataFrame) -> "Classifier":
        """Build a classifier from a table of :class:`FeatureRule` fields; unused ones are optional."""
        names = [
            field.name for field in fields(FeatureRule) if field.name in rules.columns
        ]
        rows = collect_small(rules.select(*names), "feature rules")
        return cls([FeatureRule(**row.asDict()) for row in rows])

    def rule_no(self) -> Column:
        """Return the lowest matching rule number, or null if no rule matches."""
        return first_match(
            (condition, rule.rule_no) for condition, rule in self._cases
        ).cast("long")

    def label(self) -> Column:
        """Return the row's class label."""
        return first_match(
            ((condition, rule.label) for condition, rule in self._cases), NO_CLASS
        )

    def feature_key(self) -> Column:
        """Return the ``<feature>_<label>`` key that models use to identify a setting."""
        return concat_ws("_", feature(), self.label())

    def is_excluded(self) -> Column:
        """Check whether the first matching rule excludes the row's feature."""
        return any_of(
            is_listed(scope, feature(), excluded)
            for scope, excluded in self._exclusions()
        )

    def drop_excluded(self, raw: DataFrame) -> DataFrame:
        """Return the rows for which :meth:`is_excluded` is false."""
        for scope, excluded in self._exclusions():
            raw = exclude_listed(raw, scope, feature(), excluded)
        return raw

    def classify(self, raw: DataFrame) -> DataFrame:
        """Add ``feature``, ``rule_no``, ``label`` and ``excluded`` to every row."""
        return raw.select(
            "*",
            feature(),
            self.rule_no().alias("rule_no"),
            self.label().alias("label"),
            self.is_excluded().alias("excluded"),
        )

    def _exclusions(self) -> list[tuple[Column, Sequence[str]]]:
        """Return (row predicate, excluded features) pairs.

        The rule's own condition is cheap and short-circuits the predicate for most rows.
        """
        return [
            (condition & (self.rule_no() == rule.rule_no), rule.excluded)
            for condition, rule in self._cases
            if rule.excluded
        ]
