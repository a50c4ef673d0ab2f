"""Tests for the models, using held-out rows or synthetic data with known ground truth."""

import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cohortkit import ProjectArea, Release
from cohortkit.models import membership, occupation_text, queries, reliability, weights
from cohortkit.models.convergence import ConvergenceWarning
from cohortkit.models.logistic import with_score
from cohortkit.plans.occupations.texts import extract_mentions
from cohortkit.plans.roll.sql import ROLL_LINKS
from cohortkit.plans.service import cohort as service
from cohortkit.plans.service.cohort import FORMER_COLUMN, SOURCES
from tests.support.compare import fetch_rows

pytestmark = pytest.mark.filterwarnings("error:.*did not converge")


def create_male_population_df(spark, n_people, birth_years):
    birth_year_expr = f"1930 + id % {birth_years} AS birth_year"
    return spark.range(n_people).selectExpr(
        "id AS uid", birth_year_expr, "1 AS sex_code"
    )


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    assert min(n_positive, n_negative) >= 30
    return (scores.rank()[labels == 1].mean() - (n_positive + 1) / 2) / n_negative


def compute_max_imbalance(weighted_pdf: pd.DataFrame) -> float:
    """Return the largest absolute standardized mean difference between the groups' covariates."""
    covariates = (weighted_pdf[list(weights.BINARY_COVARIATES)] == 1).assign(
        born=weighted_pdf.birth_year
    ) * 1.0
    covariates = covariates.loc[:, covariates.std() > 0]
    is_former = weighted_pdf.is_former == 1
    comparison_means = np.average(
        covariates[~is_former], weights=weighted_pdf.weight[~is_former], axis=0
    )
    return (
        (comparison_means - covariates[is_former].mean()).abs() / covariates.std()
    ).max()


@pytest.fixture
def used_session(spark, tmp_path):
    """Return a session that has already written a table, and so has collected observed metrics."""
    session = spark.newSession()
    ProjectArea(session, str(tmp_path)).write("earlier", session.range(3))
    return session


def test_classifier_scores_after_table_write(used_session):
    lookup_df = used_session.range(60).selectExpr(
        "concat(if(id % 2 = 1, 'soldier ', 'baker '), id) AS occ_text_raw",
        "int(id % 2) AS service_related",
    )
    uncoded_df = used_session.createDataFrame(
        [("soldier",), ("baker",)], "text_key string"
    )
    scored_rows = (
        occupation_text.classify(uncoded_df, lookup_df)
        .where("data_split = 'uncoded'")
        .collect()
    )
    assert {row.text_key: row.predicted for row in scored_rows} == {
        "soldier": 1,
        "baker": 0,
    }


def test_classifier_ranks_held_out_texts_without_label_leakage(spark, sample_dir):
    scored_pdf = (
        queries.occupation_text_classifier(spark, sample_dir)
        .toPandas()
        .set_index("text_key")
    )
    test_pdf = scored_pdf[scored_pdf.data_split == "test"]
    assert scored_pdf.index.is_unique
    assert all(zlib.crc32(text.encode()) % 5 == 0 for text in test_pdf.index)
    assert (scored_pdf.label.isna() == (scored_pdf.data_split == "uncoded")).all()
    assert compute_auc(test_pdf.score, test_pdf.label) > 0.95

    release = Release(spark, sample_dir)
    label = F.col("service_related")
    is_held_out = F.crc32(F.lower(F.rtrim("occ_text_raw"))) % 5 == 0
    flipped_df = release["occupation_lookup"].withColumn(
        "service_related", F.when(is_held_out, 1 - label).otherwise(label)
    )
    rescored_pdf = (
        occupation_text.classify(extract_mentions(release), flipped_df)
        .toPandas()
        .set_index("text_key")
    )
    assert np.allclose(
        rescored_pdf.score[scored_pdf.index], scored_pdf.score, rtol=0, atol=1e-9
    )


def test_membership_model_ranks_held_out_people_and_is_calibrated(spark, sample_dir):
    scored_pdf = queries.roll_membership_model(spark, sample_dir).toPandas()
    roll_uids = {uid for uid, _ in fetch_rows(sample_dir, ROLL_LINKS)}
    assert (scored_pdf.label == scored_pdf.uid.isin(roll_uids)).all()
    assert ((scored_pdf.data_split == "test") == (scored_pdf.uid % 5 == 0)).all()
    test_pdf = scored_pdf[scored_pdf.data_split == "test"]
    train_pdf = scored_pdf[scored_pdf.data_split == "train"]
    assert compute_auc(test_pdf.score, test_pdf.label) > 0.9
    assert train_pdf.score.mean() == pytest.approx(train_pdf.label.mean(), abs=0.005)


def test_membership_scores_depend_only_on_features_and_training_labels(spark):
    people_df = create_male_population_df(spark, 400, birth_years=7)
    cohort_df = people_df.where("uid % 2 = 0").select("uid", F.lit(1).alias("occ_any"))
    members_df = people_df.where("uid % 7 < 2 OR uid % 6 = 0")
    scores = [
        membership.score_people(people_df, cohort_df, roll_df)
        .toPandas()
        .set_index("uid")
        .score.sort_index()
        for roll_df in (members_df, members_df.where("uid % 5 > 0"))
    ]
    assert np.allclose(*scores, rtol=0, atol=1e-9)
    assert scores[0].nunique() == 14


def test_membership_model_scores_after_table_write(used_session):
    people_df = create_male_population_df(used_session, 200, birth_years=7)
    members_df = people_df.where("uid % 2 = 0")
    cohort_df = members_df.select("uid", F.lit(1).alias("occ_any"))
    scored_pdf = membership.score_people(people_df, cohort_df, members_df).toPandas()
    assert len(scored_pdf) == 200
    assert ((scored_pdf.score > 0.5) == (scored_pdf.uid % 2 == 0)).all()


def test_weights_balance_covariates(spark, sample_dir):
    people_df = Release(spark, sample_dir)["person_details"]
    weighted_pdf = (
        queries.comparison_group_weights(spark, sample_dir)
        .join(people_df, "uid")
        .toPandas()
    )
    is_former = weighted_pdf.is_former == 1
    assert len(weighted_pdf) == people_df.where("birth_year IS NOT NULL").count()
    assert (weighted_pdf.weight[is_former] == 1).all()
    assert weighted_pdf.weight[~is_former].sum() == pytest.approx(is_former.sum())
    assert compute_max_imbalance(weighted_pdf) < 0.01


@pytest.mark.parametrize(
    ("born", "is_former", "can_balance"),
    [
        pytest.param(
            "1930 + id % 90", "birth_year < 1933 AND uid % 4 = 1", True, id="far apart"
        ),
        pytest.param(
            "if(id = 4, 2000000000, 1930 + id % 90)", "uid % 7 = 1", True, id="outlier"
        ),
        pytest.param("1950", "uid % 7 = 1", True, id="constant"),
        pytest.param("1930 + id % 90", "birth_year < 1940", False, id="no overlap"),
    ],
)
def test_weights_are_finite_in_edge_cases(spark, born, is_former, can_balance):
    people_df = spark.range(9000).selectExpr(
        "id AS uid",
        f"{born} AS birth_year",
        "id % 2 AS sex_code",
        *(f"pmod(hash(id, {n}), {n}) AS ethnicity_{n}" for n in range(1, 7)),
    )
    cohort_df = people_df.where(is_former).select("uid", F.lit(1).alias(FORMER_COLUMN))
    weighted_pdf = (
        weights.comparison_weights(people_df, cohort_df)
        .join(people_df, "uid")
        .toPandas()
    )
    comparison_weights = weighted_pdf.weight[weighted_pdf.is_former == 0]
    assert np.isfinite(comparison_weights).all()
    assert comparison_weights.sum() == pytest.approx(weighted_pdf.is_former.sum())
    assert (compute_max_imbalance(weighted_pdf) < 0.05) == can_balance


def test_reliability_model_recovers_simulated_error_rates(spark):
    rng, n_people = np.random.default_rng(7), 60_000
    has_served = rng.random(n_people) < 0.2
    sensitivity = np.linspace(0.1, 0.7, len(SOURCES))
    false_positive_rate = np.linspace(0.02, 0.001, len(SOURCES))
    flag_probs = np.where(has_served[:, None], sensitivity, false_positive_rate)
    uids, source_indices = np.nonzero(rng.random(flag_probs.shape) < flag_probs)
    evidence_df = spark.createDataFrame(
        pd.DataFrame({"uid": uids, "source": np.take(SOURCES, source_indices)})
    )
    people_df = create_male_population_df(spark, n_people, birth_years=70)

    fitted = reliability.estimate(people_df, evidence_df)
    rates_pdf = fitted.sources.toPandas().set_index("source").loc[list(SOURCES)]
    assert np.allclose(rates_pdf.miss_rate, 1 - sensitivity, atol=0.02)
    assert np.allclose(rates_pdf.false_flag_rate, false_positive_rate, atol=0.003)
    scores = fitted.people.toPandas().set_index("uid").p_served.sort_index()
    assert scores.mean() == pytest.approx(has_served.mean(), abs=0.01)
    assert compute_auc(scores, pd.Series(has_served * 1)) > 0.99


def test_reliability_model_ranks_roll_members_higher_without_roll_labels(
    spark, sample_dir
):
    result_pdf = queries.source_reliability_model(spark, sample_dir).toPandas()
    people_pdf = result_pdf[result_pdf.row_type == "person"]
    is_on_roll = people_pdf.uid.isin(
        {uid for uid, _ in fetch_rows(sample_dir, ROLL_LINKS)}
    )
    assert sorted(result_pdf.source.dropna()) == list(SOURCES)
    assert compute_auc(people_pdf.p_served, is_on_roll * 1) > 0.8


@pytest.mark.parametrize("release", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "is_sound"),
    [
        (queries.occupation_text_classifier, "score BETWEEN 0 AND 1"),
        (queries.roll_membership_model, "score BETWEEN 0 AND 1"),
        (queries.comparison_group_weights, "weight BETWEEN 0 AND 1000"),
        (
            queries.source_reliability_model,
            "coalesce(p_served, miss_rate) BETWEEN 0 AND 1",
        ),
    ],
)
def test_model_outputs_are_non_null_and_in_range(
    spark, request, release, query, is_sound
):
    result_df = query(spark, request.getfixturevalue(release))
    assert result_df.where(f"({is_sound}) IS NOT TRUE").isEmpty()


def test_fits_warn_when_max_iterations_is_reached(spark, sample_dir):
    release = Release(spark, sample_dir)
    people_df = release["person_details"]
    train_df = spark.range(20).selectExpr("*", "int(id > 9) AS label", "1 AS weight")
    train_df = train_df.withColumn("features", array_to_vector(F.array("id")))
    with pytest.warns(ConvergenceWarning, match="logistic"):
        with_score(train_df, train_df, penalty=0.01, max_iterations=1)
    with pytest.warns(ConvergenceWarning, match="balancing"):
        weights.comparison_weights(
            people_df, service.build_service_cohort(release), max_iterations=1
        )
    with pytest.warns(ConvergenceWarning, match="reliability"):
        reliability.estimate(people_df, service.evidence(release), max_iterations=1)
