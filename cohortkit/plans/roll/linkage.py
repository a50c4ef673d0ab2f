"""Link the roll's three agency ids to people and decide which links to accept.

A *candidate* is a distinct roll row with one crosswalk match for each of its linked ids. It is
accepted if all these matches resolve to the same person. If one of the row's ids has a conflict
elsewhere on the roll, all three ids must also be linked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import flag, product, total
from cohortkit.operators.reshape import append, make_struct, stack_structs
from cohortkit.operators.skew import many_to_many_join, repeat_rows
from cohortkit.plans.roll.crosswalk import ROUTE_ID_KEY, Crosswalk
from cohortkit.plans.roll.profile import ID_COLUMNS, count_partner_ids
from cohortkit.sources.release import Release
from cohortkit.sources.scratch import materialize

ID_TYPES = tuple(ID_COLUMNS)
PARTNER_COUNT_COLUMNS = (
    "msd_to_moh",
    "msd_to_swn",
    "moh_to_msd",
    "moh_to_swn",
    "swn_to_moh",
    "swn_to_msd",
)
ID_COUNT_COLUMNS = ("n_agency_ids", "n_failures_to_link", "n_linked_uids")


def prepare_linkage_inputs(release: Release) -> tuple[DataFrame, Crosswalk]:
    """Return a release's validated roll rows and the crosswalk used to validate them."""
    crosswalk = Crosswalk.of(release, ID_TYPES)
    return validate_roll_rows(release["service_roll"], crosswalk), crosswalk


def validate_roll_rows(roll_df: DataFrame, crosswalk: Crosswalk) -> DataFrame:
    """Deduplicate the roll, flag id conflicts, and count each row's linked and unlinked ids."""
    deduped_df = roll_df.distinct()
    partner_counts_df = count_partner_ids(deduped_df).withColumnsRenamed(
        {
            "id_type": "route",
            **{f"n_{id_type}": f"to_{id_type}" for id_type in ID_TYPES},
        }
    )
    n_ids = total(flag(F.isnotnull(name)) for name in ID_COLUMNS.values())
    n_linked = crosswalk.n_routes("people")
    return crosswalk.describe(
        deduped_df, partner_counts_df.join(crosswalk.reach(), ROUTE_ID_KEY, "left")
    ).withColumns(
        {
            "bad_id_flag": flag(F.greatest(*PARTNER_COUNT_COLUMNS) > 1),
            "n_agency_ids": n_ids,
            "n_failures_to_link": n_ids - n_linked,
            "n_linked_uids": n_linked,
        }
    )


def _is_trusted() -> Column:
    return (F.col("bad_id_flag") == 0) | (F.col("n_linked_uids") == len(ID_TYPES))


def _count_match_combinations(stat: str) -> Column:
    """Count the combinations of one match per route, ignoring routes with no matches."""
    return product(F.greatest(f"{route}_{stat}", F.lit(1)) for route in ID_TYPES)


def _join_route_matches(df: DataFrame, crosswalk: Crosswalk, route: str) -> DataFrame:
    """Left-join the crosswalk matches for one route.

    A hot key on the crosswalk side can only be split in an inner join, so the left join is
    emulated by joining unmatched rows to a sentinel row.
    """
    matches_df = append(
        crosswalk.links.filter(F.col("route") == route).selectExpr(
            "true AS known", "id_value", f"uid AS uid_{route}", "n_copies AS times"
        ),
        df.sparkSession.sql("SELECT false AS known, 0L AS id_value, 1L AS times"),
    )
    has_match = F.col(f"{route}_people") > 0
    join_keys = {
        "known": has_match,
        "id_value": F.when(has_match, F.col(ID_COLUMNS[route])).otherwise(0),
    }
    return (
        many_to_many_join(df.withColumns(join_keys), matches_df, list(join_keys))
        .withColumn("n_copies", F.col("n_copies") * F.col("times"))
        .drop(*join_keys, "times")
    )


def generate_candidates(validated_df: DataFrame, crosswalk: Crosswalk) -> DataFrame:
    """Enumerate every candidate, with the uid that each of its ids resolves to."""
    candidates_df = validated_df.withColumn("n_copies", F.lit(1))
    for route in ID_TYPES:
        # Materialize so that hot key detection in later joins does not recompute this join.
        candidates_df = materialize(
            _join_route_matches(candidates_df, crosswalk, route)
        )
    uid_cols = [f"uid_{route}" for route in ID_TYPES]
    n_distinct = F.size(F.array_distinct(F.array_compact(F.array(*uid_cols))))
    return repeat_rows(
        candidates_df.select(
            *ID_COLUMNS.values(),
            *PARTNER_COUNT_COLUMNS,
            "bad_id_flag",
            *uid_cols,
            *ID_COUNT_COLUMNS,
            n_distinct.alias("n_distinct_uids"),
            "n_copies",
        )
    ).drop("n_copies")


def get_accepted_links(validated_df: DataFrame, crosswalk: Crosswalk) -> DataFrame:
    """Return ``uid``, ``match_quality`` and duplicate count ``n_copies`` of accepted candidates."""
    match_quality = F.concat_ws(
        " - ",
        F.concat("n_agency_ids", F.lit(" agency ids")),
        F.when(F.col("n_failures_to_link") == 0, "all linked").otherwise(
            "one or more failures to link"
        ),
        F.lit("all uids agree"),
        F.when(F.col("bad_id_flag") == 1, "id duplicated elsewhere"),
    )
    return (
        crosswalk.agreed_people(validated_df.filter(_is_trusted()))
        .filter(crosswalk.n_routes("copies") == F.col("n_linked_uids"))
        .select(
            "uid",
            match_quality.alias("match_quality"),
            _count_match_combinations("copies").alias("n_copies"),
        )
    )


def members(release: Release) -> DataFrame:
    """Return one row per person on the linked roll, with their link count in ``n_copies``."""
    links_df = get_accepted_links(*prepare_linkage_inputs(release))
    return links_df.groupBy("uid").agg(F.sum("n_copies").alias("n_copies"))


def summary(validated_df: DataFrame, crosswalk: Crosswalk) -> DataFrame:
    """Count the candidates by linkage quality without enumerating them.

    All of a row's candidates are first counted as if each id resolved to a different person. For
    each person on whom its ids agree, the affected candidates are then reclassified as having one
    or two distinct uids.
    """
    n_linked = F.col("n_linked_uids")
    match_counts = {route: F.col(f"{route}_copies") for route in ID_TYPES}
    n_all_agree = flag(
        crosswalk.n_routes("copies") == n_linked
    ) * _count_match_combinations("copies")
    n_one_differs = total(
        (F.col(f"{route}_matches") - match_counts[route])
        * product(match_counts[other] for other in ID_TYPES if other != route)
        for route in ID_TYPES
    )
    group_cols = ["bad_id_flag", *ID_COUNT_COLUMNS]
    counts_df = append(
        stack_structs(
            validated_df,
            group_cols,
            [
                make_struct(
                    n_distinct_uids=n_linked, n=_count_match_combinations("matches")
                )
            ],
        ),
        stack_structs(
            crosswalk.agreed_people(validated_df.filter(n_linked > 1)),
            group_cols,
            [
                make_struct(n_distinct_uids=1, n=n_all_agree),
                make_struct(n_distinct_uids=2, n=n_one_differs),
                make_struct(n_distinct_uids=n_linked, n=-(n_all_agree + n_one_differs)),
            ],
        ),
    )
    return (
        counts_df.groupBy(*group_cols, "n_distinct_uids")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > 0)
        .withColumn("accepted", flag((F.col("n_distinct_uids") == 1) & _is_trusted()))
        .orderBy("bad_id_flag", "n_distinct_uids", F.desc("n_agency_ids"), F.desc("n"))
    )
