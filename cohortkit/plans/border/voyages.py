"""Identify group voyages and the people they link to known military travellers."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.reshape import append
from cohortkit.operators.skew import many_to_many_join, salted_join
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.plans.service.signals import extract_border_journey_signals
from cohortkit.sources.scratch import materialize

# Materialize the members DataFrame after this many unions to truncate its lineage.
UNIONS_PER_CHECKPOINT = 8

CLASS_COLUMNS = ["itinerary", "class_size"]


@dataclass(frozen=True)
class GroupRule:
    """The minimum count and share of known travellers required for a group voyage."""

    min_known: int = 3
    min_share: float = 0.5

    def holds(self) -> Column:
        """Return the rule as a predicate on the ``n_known`` and ``n_travellers`` columns."""
        n_known = F.col("n_known")
        return (n_known >= self.min_known) & (
            n_known / F.col("n_travellers") >= self.min_share
        )


DEFAULT_GROUP_RULE = GroupRule()


def get_distinct_trips(records_df: DataFrame) -> DataFrame:
    """Return the distinct ``(uid, voyage_id)`` pairs in the border records."""
    is_voyage_record = (F.col("dataset") == "border") & F.isnotnull("voyage_id")
    return records_df.filter(is_voyage_record).select("uid", "voyage_id").distinct()


def get_known_travellers(
    records_df: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return people who declared a military occupation at any border crossing."""
    return extract_border_journey_signals(records_df, rules).select("uid").distinct()


def find_companions(
    trips_df: DataFrame, known_df: DataFrame, rule: GroupRule = DEFAULT_GROUP_RULE
) -> DataFrame:
    """Return the other people on group voyages, with their count of distinct known co-travellers.

    People with the same set of group voyages form an equivalence class with one representative, so
    joins compare classes rather than individuals. A class's largest voyage contributes its full
    count of known travellers, so only those added by its smaller voyages need deduplicating.
    """
    flagged_df = salted_join(
        trips_df, known_df.withColumn("known", F.lit(True)), ["uid"], "left"
    )
    flagged_df = materialize(flagged_df)
    group_voyages_df = (
        flagged_df.groupBy("voyage_id")
        .agg(F.count("*").alias("n_travellers"), F.count("known").alias("n_known"))
        .filter(rule.holds())
    )
    group_trips_df = materialize(
        salted_join(
            flagged_df, group_voyages_df, ["voyage_id"], "inner", "n_travellers"
        )
    )
    # Identify each set of voyages by a 128-bit hash to avoid collecting the voyages into one row.
    itinerary_hash = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "known", "voyage_id")) for seed in (0, 1))
    )
    people_df = materialize(
        group_trips_df.groupBy("uid").agg(
            itinerary_hash.alias("itinerary"),
            F.count("*").alias("n_voyages"),
            F.max(F.struct("n_known", "voyage_id"))["voyage_id"].alias("largest"),
        )
    )
    classes_df = materialize(
        people_df.groupBy("itinerary", "n_voyages", "largest").agg(
            F.min("uid").alias("uid"), F.count("*").alias("class_size")
        )
    )
    group_trips_df = materialize(
        salted_join(group_trips_df, classes_df, ["uid"], "inner", "n_voyages")
    )
    companion_trips_df = group_trips_df.filter(F.isnull("known"))
    is_largest_voyage = F.col("voyage_id") == F.col("largest")
    known_counts_df = append(
        companion_trips_df.filter(is_largest_voyage).select(*CLASS_COLUMNS, "n_known"),
        _count_known_on_other_voyages(
            companion_trips_df.filter(~is_largest_voyage),
            group_trips_df.filter("known"),
        ),
    )
    totals_df = materialize(
        known_counts_df.groupBy(CLASS_COLUMNS).agg(
            F.sum("n_known").alias("n_companions")
        )
    )
    companions_df = salted_join(
        people_df, totals_df, ["itinerary"], "inner", "class_size"
    )
    return companions_df.select("uid", "n_voyages", "n_companions")


def _count_known_on_other_voyages(
    other_trips_df: DataFrame, known_trips_df: DataFrame
) -> DataFrame:
    """Return the sizes of known classes on each class's smaller voyages but not on its largest.

    Each pair of voyages is compared once, regardless of how many classes travelled on both.
    """
    known_classes_df = known_trips_df.selectExpr(
        "voyage_id", "uid AS party", "class_size AS n_known"
    )
    already_counted_df = known_classes_df.select(
        F.col("voyage_id").alias("largest"), "party"
    )
    pair_cols = ["largest", "voyage_id"]
    candidates_df = many_to_many_join(
        other_trips_df.select(pair_cols).distinct(), known_classes_df, ["voyage_id"]
    )
    uncounted_df = materialize(
        candidates_df.join(already_counted_df, ["largest", "party"], "left_anti")
    )
    return (
        many_to_many_join(
            uncounted_df, other_trips_df.select(*CLASS_COLUMNS, *pair_cols), pair_cols
        )
        .select(*CLASS_COLUMNS, "party", "n_known")
        .distinct()
        .drop("party")
    )


def propagate_associations(
    trips_df: DataFrame, known_df: DataFrame, rule: GroupRule = DEFAULT_GROUP_RULE
) -> DataFrame:
    """Iteratively add everyone on a group voyage to the known set until it converges.

    Returns each person with their ``round_nbr`` and the lowest ``voyage_id`` that qualified them.
    Counting is incremental: each round adds only the trips of the frontier (the people added in
    the previous round) to a running count per voyage.
    """
    voyage_sizes_df = trips_df.groupBy("voyage_id").agg(
        F.count("*").alias("n_travellers")
    )
    eligible_voyages_df = voyage_sizes_df.filter(F.col("n_travellers") > rule.min_known)
    trips_df = materialize(salted_join(trips_df, eligible_voyages_df, ["voyage_id"]))
    voyage_cols = ["voyage_id", "n_travellers"]

    frontier_df = materialize(known_df)
    members_df = frontier_df.select(
        "uid",
        F.lit(0).alias("round_nbr"),
        F.lit(None).cast("bigint").alias("voyage_id"),
    )
    pending_voyages_df = trips_df.select(*voyage_cols).limit(0)
    for round_nbr in count(1):
        frontier_trips_df = salted_join(
            trips_df, frontier_df.selectExpr("uid", "1 AS n_known"), ["uid"]
        )
        known_counts_df = materialize(
            append(pending_voyages_df, frontier_trips_df)
            .groupBy(voyage_cols)
            .agg(F.sum("n_known").alias("n_known"))
        )
        pending_voyages_df = known_counts_df.filter(~rule.holds())
        frontier_df = materialize(
            salted_join(
                trips_df,
                known_counts_df.filter(rule.holds()),
                ["voyage_id"],
                "left_semi",
            )
            .groupBy("uid")
            .agg(F.min("voyage_id").alias("voyage_id"))
            .join(members_df, "uid", "left_anti")
        )
        if frontier_df.isEmpty():
            break
        members_df = members_df.unionByName(
            frontier_df.withColumn("round_nbr", F.lit(round_nbr))
        )
        if round_nbr % UNIONS_PER_CHECKPOINT == 0:
            members_df = materialize(members_df)
    return members_df
