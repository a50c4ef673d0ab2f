"""Count roll rows whose ids link to different people, and resolve the conflicts where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import total
from cohortkit.operators.reshape import append, make_struct, stack_structs
from cohortkit.operators.skew import salted_join
from cohortkit.plans.roll.crosswalk import Crosswalk
from cohortkit.plans.roll.linkage import ID_TYPES
from cohortkit.sources.scratch import materialize

# The two routes that each check compares, with the outcome label used when only that one matches.
ROUTE_CHECKS = {
    "concordance_vs_swn": {
        "msd": "Only security concordance table",
        "msd_in_swn": "Only msd_swn table",
    },
    "msd_vs_swn": {"msd_in_swn": "Only msd_uid matches", "swn": "Only swn_nbr matches"},
}
CHECKED_ROUTES = ("msd", "msd_in_swn", "swn")

# Nobody born after this year can have served in the conflict that the roll covers.
LATEST_BIRTH_YEAR = 1973


def count_route_agreement(roll_df: DataFrame, crosswalk: Crosswalk) -> DataFrame:
    """Count the roll's welfare ids by whether two routes resolve them to the same person.

    An id with multiple matches can be counted under both "Match" and "Different".
    """
    crosswalk = crosswalk.on(CHECKED_ROUTES)
    enriched_df = crosswalk.describe(
        roll_df.select("msd_uid", "swn_nbr").distinct(),
        crosswalk.reach(first=F.min("uid")),
    )
    mismatches, matches = [], []
    for check_name, route_labels in ROUTE_CHECKS.items():
        left, right = route_labels
        n_left = F.col(f"{left}_people")
        n_right = F.col(f"{right}_people")
        mismatch = (
            F.when(n_left + n_right == 0, "Both null")
            .when(n_right == 0, route_labels[left])
            .when(n_left == 0, route_labels[right])
            .when(
                (n_left + n_right > 2)
                | (F.col(f"{left}_first") != F.col(f"{right}_first")),
                "Different",
            )
        )
        mismatches.append(make_struct(check_name=check_name, outcome=mismatch))
        match = F.when(F.least(f"{left}_copies", f"{right}_copies") > 0, "Match")
        matches.append(make_struct(check_name=check_name, outcome=match))
    agreed_df = crosswalk.agreed_people(
        enriched_df.filter(crosswalk.n_routes("people") > 1)
    )
    return (
        append(
            stack_structs(enriched_df, ["msd_uid"], mismatches),
            stack_structs(agreed_df, ["msd_uid"], matches),
        )
        .filter(F.isnotnull("outcome"))
        .groupBy("check_name", "outcome")
        .agg(F.count_distinct("msd_uid").alias("n"))
    )


def resolve_by_age(
    roll_df: DataFrame,
    crosswalk: Crosswalk,
    people_df: DataFrame,
    latest_birth_year: int = LATEST_BIRTH_YEAR,
) -> DataFrame:
    """Return ambiguous rows, with ``uid`` set if exactly one match is old enough to have served.

    People with an unknown birth year are treated as plausible.
    """
    too_young_df = people_df.filter(F.col("birth_year") > latest_birth_year).selectExpr(
        "uid", "0 AS is_plausible"
    )
    links_df = salted_join(crosswalk.on(ID_TYPES).links, too_young_df, ["uid"], "left")
    crosswalk = Crosswalk(ID_TYPES, materialize(links_df.fillna({"is_plausible": 1})))
    is_plausible = F.col("is_plausible")
    id_stats_df = crosswalk.reach(
        plausible=F.sum(is_plausible),
        choice=F.min(F.when(is_plausible == 1, F.col("uid"))),
    )
    enriched_df = crosswalk.describe(roll_df.distinct(), id_stats_df)

    # Sum the per-route counts, then subtract the overcount for people matched on multiple routes.
    plausible_uids = (
        F.when(F.col(f"{r}_plausible") > 0, F.col(f"{r}_choice")) for r in ID_TYPES
    )
    route_totals_df = enriched_df.select(
        *roll_df.columns,
        total(F.col(f"{route}_people") for route in ID_TYPES).alias("people"),
        total(F.col(f"{route}_plausible") for route in ID_TYPES).alias("plausible"),
        F.coalesce(*plausible_uids).alias("choice"),
    )
    overcount = crosswalk.n_routes("copies") - 1
    adjustments_df = crosswalk.agreed_people(
        enriched_df.filter(crosswalk.n_routes("people") > 1)
    ).select(
        *roll_df.columns,
        (-overcount).alias("people"),
        (-overcount * is_plausible).alias("plausible"),
    )
    return (
        append(route_totals_df, adjustments_df)
        .groupBy(roll_df.columns)
        .agg(
            F.sum("people").cast("int").alias("n_candidates"),
            F.sum("plausible").cast("int").alias("n_plausible"),
            F.when(F.sum("plausible") == 1, F.max("choice")).alias("uid"),
        )
        .filter(F.col("n_candidates") > 1)
    )
