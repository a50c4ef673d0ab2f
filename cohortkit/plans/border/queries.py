"""Entry points for border crossing analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans.border import voyages
from cohortkit.plans.border.voyages import GroupRule
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.release import Release


def border_group_companions(
    spark: SparkSession,
    release_dir: str,
    min_known: int = GroupRule.min_known,
    min_share: float = GroupRule.min_share,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Return people who crossed the border with groups of known military travellers."""
    records_df = Release(spark, release_dir)["agency_records"]
    trips_df = voyages.get_distinct_trips(records_df)
    known_df = voyages.get_known_travellers(records_df, rules)
    return voyages.find_companions(trips_df, known_df, GroupRule(min_known, min_share))


def border_association_rounds(
    spark: SparkSession,
    release_dir: str,
    min_known: int = GroupRule.min_known,
    min_share: float = GroupRule.min_share,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Expand the set of likely military travellers through shared voyages until it converges."""
    records_df = Release(spark, release_dir)["agency_records"]
    trips_df = voyages.get_distinct_trips(records_df)
    known_df = voyages.get_known_travellers(records_df, rules)
    return voyages.propagate_associations(
        trips_df, known_df, GroupRule(min_known, min_share)
    )
