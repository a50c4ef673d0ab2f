"""Predict past service from indicators, age and sex, using the known member roster as labels."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.people import FEMALE, MALE
from cohortkit.models.logistic import with_score
from cohortkit.sources.scratch import materialize

# A roster covers one generation, so birth year is modelled as a linear spline with regular knots.
FIRST_KNOT = 1910
LAST_KNOT = 2020
KNOT_SPACING = 5
PENALTY = 0.002

HOLDOUT_MODULUS = 5


def _build_feature_vector(indicator_cols: list[str]) -> Column:
    birth_year = F.col("birth_year")
    clamped_year = (
        F.when(birth_year < FIRST_KNOT, FIRST_KNOT)
        .when(birth_year > LAST_KNOT, LAST_KNOT)
        .otherwise(birth_year)
    )
    spline_basis = F.transform(
        F.sequence(F.lit(FIRST_KNOT), F.lit(LAST_KNOT), F.lit(KNOT_SPACING)),
        lambda knot: F.greatest(
            1 - F.abs(clamped_year - knot) / KNOT_SPACING, F.lit(0.0)
        ),
    )
    sex = F.col("sex_code")
    demographic_flags = F.array(birth_year.isNull(), sex == MALE, sex == FEMALE).cast(
        "array<int>"
    )
    values = F.concat(spline_basis, demographic_flags, F.array(*indicator_cols))
    return array_to_vector(F.transform(values, lambda value: F.zeroifnull(value)))


def score_people(people: DataFrame, cohort: DataFrame, members: DataFrame) -> DataFrame:
    """Return each person's membership probability, holding out every fifth uid as ``test``.

    People with the same label and inputs are aggregated into one weighted training row, so the
    optimiser iterates over distinct combinations instead of the whole population.
    """
    indicator_cols = [name for name, dtype in cohort.dtypes if dtype == "int"]
    input_cols = ["birth_year", "sex_code", *indicator_cols]
    split = F.when(F.col("uid") % HOLDOUT_MODULUS == 0, "test").otherwise("train")
    population = materialize(
        people.join(cohort, "uid", "left")
        .join(members.select("uid", F.lit(1).alias("label")), "uid", "left")
        .select(
            "uid",
            F.zeroifnull("label").alias("label"),
            split.alias("data_split"),
            *input_cols,
        )
    )
    features = _build_feature_vector(indicator_cols)
    train_df = (
        population.filter(F.col("data_split") == "train")
        .groupBy("label", *input_cols)
        .agg(F.count("*").alias("weight"))
        .withColumn("features", features)
    )
    scored = with_score(population.withColumn("features", features), train_df, PENALTY)
    return scored.select("uid", "label", "data_split", "score")
