"""Extract free-text occupations and match them against the manually coded lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.text import text_key
from cohortkit.operators.reshape import append, make_struct, stack_structs
from cohortkit.operators.similarity import join_within_two_edits
from cohortkit.operators.sketches import find_frequent_items
from cohortkit.plans.service.signals import PARTY_ROLES
from cohortkit.sources.release import Release


def extract_mentions(release: Release) -> DataFrame:
    """Return each non-empty occupation text as its lookup ``dataset``, ``uid`` and ``text_key``."""
    hospital_df = (
        release["agency_records"]
        .filter(F.col("dataset") == "hospital")
        .select("dataset", "uid", F.col("occupation_text").alias("text"))
    )
    registry_df = stack_structs(
        release["life_events"],
        [F.lit("registry").alias("dataset")],
        (
            make_struct(uid=F.col(f"{party}_uid"), text=F.col(f"{party}_text"))
            for party in PARTY_ROLES
        ),
    )
    texts_df = append(hospital_df, registry_df).filter(F.rtrim("text") != "")
    return texts_df.select("dataset", "uid", text_key("text").alias("text_key"))


def get_coded_keys(lookup_df: DataFrame) -> DataFrame:
    """Return the labelled text keys per dataset, each with its maximum ``service_related``."""
    return (
        lookup_df.filter(
            F.isnotnull("service_related") & (F.rtrim("occ_text_raw") != "")
        )
        .groupBy("dataset", text_key("occ_text_raw").alias("text_key"))
        .agg(F.max("service_related").alias("service_related"))
    )


def build_worklist(mentions_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the unlabelled texts with their counts of mentions and distinct people."""
    counts_df = mentions_df.groupBy("dataset", "text_key").agg(
        F.count("*").alias("n_mentions"), F.count_distinct("uid").alias("n_people")
    )
    return counts_df.join(
        get_coded_keys(lookup_df), ["dataset", "text_key"], "left_anti"
    )


def find_nearest_coded(uncoded_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Match each text to the nearest labelled text within two edits, breaking ties alphabetically."""
    candidates_df = join_within_two_edits(
        uncoded_df.select("dataset", F.col("text_key").alias("text")),
        get_coded_keys(lookup_df).withColumnRenamed("text_key", "known_text"),
        ["dataset"],
    )
    best_match = F.min(F.struct("edit_distance", "known_text", "service_related"))
    return candidates_df.groupBy("dataset", F.col("text").alias("text_key")).agg(
        best_match["known_text"].alias("matched_key"),
        best_match["edit_distance"].alias("edit_distance"),
        best_match["service_related"].alias("service_related"),
    )


def find_frequent_texts(
    mentions_df: DataFrame, support_denominator: int = 500
) -> DataFrame:
    """Return texts that make up at least ``1 / support_denominator`` of a dataset's mentions."""
    return find_frequent_items(
        mentions_df, "dataset", "text_key", support_denominator
    ).withColumnsRenamed({"n": "approx_mentions", "n_total": "total_mentions"})


def count_codes_for_word(records_df: DataFrame, word: str) -> DataFrame:
    """Count distinct people by hospital occupation code and text, for texts containing ``word``."""
    has_word = F.lower("occupation_text").contains(word.lower())
    return (
        records_df.filter((F.col("dataset") == "hospital") & has_word)
        .groupBy(
            F.rtrim("occupation_code").alias("occupation_code"),
            text_key("occupation_text").alias("text_key"),
        )
        .agg(F.count_distinct("uid").alias("n_people"))
    )
