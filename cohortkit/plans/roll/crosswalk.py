"""Resolve each row's agency ids to people without a Cartesian product of their matches.

A placeholder id can be a hot key in both the roll and the crosswalk, so a direct join would
explode the row count. Each id is therefore pre-aggregated to one row of counts, and individual
people are enumerated only where a row's ids agree on them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import flag, total
from cohortkit.operators.reshape import make_struct, stack_structs
from cohortkit.operators.skew import count_copies, many_to_many_join, salted_join
from cohortkit.sources.release import Release
from cohortkit.sources.scratch import materialize

# A route is a lookup path from an agency id to a person: (crosswalk dataset, id column).
ROUTES = {
    "moh": ("concordance", "moh_uid"),
    "msd": ("concordance", "msd_uid"),
    "swn": ("swn", "swn_nbr"),
    "msd_in_swn": ("swn", "msd_uid"),
}
ROUTE_ID_KEY = ["route", "id_value"]


@dataclass(frozen=True)
class Crosswalk:
    """A mapping from agency ids to people.

    ``links`` has one row per route, id and ``uid``, with its source row count in ``n_copies``.
    """

    routes: Sequence[str]
    links: DataFrame

    @classmethod
    def of(cls, release: Release, routes: Sequence[str] = tuple(ROUTES)) -> Crosswalk:
        """Build the links for the roll's ids, materialized so the source is scanned only once."""
        id_structs = []
        for route in routes:
            dataset, column = ROUTES[route]
            id_value = F.when(F.col("dataset") == dataset, F.col(column))
            id_structs.append(make_struct(route=route, id_value=id_value))
        links_df = stack_structs(release["id_crosswalk"], ["uid"], id_structs).dropna()
        roll_ids_df = (
            _explode_route_ids(release["service_roll"], routes)
            .select(ROUTE_ID_KEY)
            .distinct()
        )
        return cls(
            routes,
            materialize(
                count_copies(
                    salted_join(links_df, roll_ids_df, ROUTE_ID_KEY, "left_semi")
                )
            ),
        )

    def on(self, routes: Sequence[str]) -> Crosswalk:
        """Return a crosswalk filtered to the given routes."""
        return Crosswalk(routes, self.links.filter(F.col("route").isin(*routes)))

    def reach(self, **extra_aggs: Column) -> DataFrame:
        """Count ``matches`` and distinct ``people`` per route and id, plus any ``extra_aggs``."""
        aggs = {"matches": F.sum("n_copies"), "people": F.count("*"), **extra_aggs}
        return self.links.groupBy(ROUTE_ID_KEY).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )

    def describe(self, df: DataFrame, id_stats_df: DataFrame) -> DataFrame:
        """Enrich distinct rows with per-id stats as ``<route>_<stat>`` columns, defaulting to 0."""
        stat_names = [name for name in id_stats_df.columns if name not in ROUTE_ID_KEY]
        route_filters = {route: F.col("route") == route for route in self.routes}
        pivot_aggs = (
            F.zeroifnull(F.max(F.when(route_filters[route], F.col(name)))).alias(
                f"{route}_{name}"
            )
            for route in self.routes
            for name in stat_names
        )
        joined_df = salted_join(
            _explode_route_ids(df, self.routes), id_stats_df, ROUTE_ID_KEY, "left"
        )
        return materialize(joined_df.groupBy(df.columns).agg(*pivot_aggs))

    def n_routes(self, stat: str) -> Column:
        """Count the routes on which an enriched row has a positive ``<route>_<stat>``."""
        return total(flag(F.col(f"{route}_{stat}") > 0) for route in self.routes)

    def widest(self) -> Column:
        """Return an enriched row's highest-fan-out ``route`` and ``people`` count as a struct."""
        fanouts = (
            make_struct(people=F.col(f"{route}_people"), route=route)
            for route in self.routes
        )
        return F.array_max(F.array(*fanouts))

    def agreed_people(self, df: DataFrame) -> DataFrame:
        """Return the people matched by two or more of an enriched row's ids, or its only linked id."""
        has_single_linked_id = self.n_routes("people") == 1
        candidates_df = self.listed_people(df, has_single_linked_id)
        return candidates_df.filter(
            (self.n_routes("copies") > 1) | has_single_linked_id
        )

    def listed_people(self, df: DataFrame, include_widest: Column) -> DataFrame:
        """Return the people matched on any route of an enriched row except its widest.

        Adds the person columns and ``<route>_copies``, the person's match count on each route.
        Anyone matched on two routes also appears outside the widest (highest-fan-out) one, so that
        route is only probed for existing candidates. It is expanded in full only where
        ``include_widest`` is true.
        """
        person_cols = [
            name
            for name in self.links.columns
            if name not in (*ROUTE_ID_KEY, "n_copies")
        ]
        is_not_widest = F.col("route") != self.widest()["route"]
        route_ids_df = _explode_route_ids(df, self.routes).filter(
            is_not_widest | include_widest
        )
        candidates_df = (
            many_to_many_join(route_ids_df, self.links, ROUTE_ID_KEY)
            .select(*df.columns, *person_cols)
            .distinct()
        )
        match_counts = (
            F.sum(F.when(F.col("route") == r, F.col("n_copies")).otherwise(0)).alias(
                f"{r}_copies"
            )
            for r in self.routes
        )
        return (
            salted_join(
                _explode_route_ids(candidates_df, self.routes),
                self.links,
                [*ROUTE_ID_KEY, *person_cols],
            )
            .groupBy(candidates_df.columns)
            .agg(*match_counts)
        )


def _explode_route_ids(df: DataFrame, routes: Sequence[str]) -> DataFrame:
    """Explode each row into one row per route, adding ``route`` and ``id_value``."""
    id_structs = (
        make_struct(route=route, id_value=F.col(ROUTES[route][1])) for route in routes
    )
    return stack_structs(df, df.columns, id_structs)
