"""Cluster people who are connected, directly or transitively, by shared agency ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.components import connected_components
from cohortkit.operators.reshape import append, make_struct
from cohortkit.operators.skew import salted_join
from cohortkit.sources.scratch import materialize

# An identifier is a (kind, value) pair, where kind is an index into this tuple. Person nodes sort
# first, so their agency ids merge into their component in a single iteration.
ID_KINDS = ("uid", "moh_uid", "msd_uid", "hlfs_uid", "swn_nbr")
PERSON_KIND_INDEX = ID_KINDS.index("uid")
IDENTIFIER_KEY = ["kind", "value"]


def build_identity_clusters(crosswalk_df: DataFrame, roll_df: DataFrame) -> DataFrame:
    """Return each uid with its cluster's minimum uid and counts of uids and agency ids.

    Each row of either table connects all of its identifiers. Most agency ids are private: they
    belong to one person and are not on the roll. These are counted but excluded from the graph.
    """
    person_ids_df = crosswalk_df.select(
        "uid", F.inline(_agency_id_array(crosswalk_df))
    ).dropna()
    roll_ids_df = roll_df.select(F.inline(_agency_id_array(roll_df))).dropna()
    is_private = (F.min("uid") == F.max("uid")) & (F.count("uid") == F.count("*"))
    id_owners_df = materialize(
        append(person_ids_df, roll_ids_df)
        .groupBy(IDENTIFIER_KEY)
        .agg(F.when(is_private, F.min("uid")).alias("uid"))
    )
    people_df = (
        append(crosswalk_df.select("uid"), id_owners_df)
        .filter(F.isnotnull("uid"))
        .groupBy("uid")
        .agg(F.count("kind").alias("n_private"))
    )
    shared_ids_df = salted_join(
        person_ids_df, id_owners_df.filter(F.isnull("uid")).drop("uid"), IDENTIFIER_KEY
    )
    return people_df.join(
        _get_person_cluster_stats(_build_edges(shared_ids_df, roll_df), people_df),
        "uid",
        "left",
    ).select(
        "uid",
        F.coalesce("cluster_uid", "uid").alias("cluster_uid"),
        F.coalesce("n_uids", F.lit(1)).alias("n_uids"),
        F.coalesce("n_agency_ids", "n_private").alias("n_agency_ids"),
    )


def _agency_id_array(df: DataFrame) -> Column:
    id_structs = (
        F.when(F.isnotnull(name), make_struct(kind=kind, value=F.col(name)))
        for kind, name in enumerate(ID_KINDS)
        if kind != PERSON_KIND_INDEX and name in df.columns
    )
    return F.array(*id_structs)


def _build_edges(person_ids_df: DataFrame, roll_df: DataFrame) -> DataFrame:
    """Build edges from people to their agency ids, and from each roll row's first id to the rest."""
    person_node = make_struct(kind=PERSON_KIND_INDEX, value=F.col("uid"))
    row_ids = F.array_compact(_agency_id_array(roll_df))
    edges_df = append(
        person_ids_df.select(
            person_node.alias("a"), F.struct(IDENTIFIER_KEY).alias("b")
        ),
        roll_df.select(F.get(row_ids, 0).alias("a"), F.explode(row_ids).alias("b")),
    )
    return materialize(edges_df.filter(F.col("a") != F.col("b")))


def _get_person_cluster_stats(edges_df: DataFrame, people_df: DataFrame) -> DataFrame:
    """Return each person in the graph with the stats of their connected component."""
    uid = F.when(F.col("node.kind") == PERSON_KIND_INDEX, F.col("node.value"))
    nodes_df = materialize(
        connected_components(edges_df).select("component", uid.alias("uid"))
    )
    person_nodes_df = nodes_df.filter(F.isnotnull("uid"))
    cluster_stats_df = (
        append(person_nodes_df.join(people_df, "uid"), nodes_df.filter(F.isnull("uid")))
        .groupBy("component")
        .agg(
            F.min("uid").alias("cluster_uid"),
            F.count("uid").alias("n_uids"),
            (F.sum("n_private") + F.count_if(F.isnull("uid"))).alias("n_agency_ids"),
        )
    )
    return salted_join(person_nodes_df, cluster_stats_df, ["component"])
