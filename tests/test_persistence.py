"""Tests for the disability persistence HMM against brute-force path enumeration on simulated histories."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise, product
from math import prod

import numpy as np
import pytest

from cohortkit.models import persistence, queries
from cohortkit.models.convergence import ConvergenceWarning
from cohortkit.models.persistence import PersistenceParams, score_persistence

RECORDS_SCHEMA = (
    "uid long, record_source string, event_date date, overall_dv_indication int"
)
TRUE_MODEL = PersistenceParams(
    p_start=0.2, p_onset=0.05, p_recovery=0.1, p_seen=0.85, p_passing=0.08
)


def simulate_records(model, n_people, n_years):
    rng = random.Random(1)
    for uid in range(n_people):
        is_persistent = rng.random() < model.p_start
        for year in range(n_years):
            for source in "AB"[: rng.choice([0, 1, 1, 2]) if year else 1]:
                observed = rng.random() < (
                    model.p_seen if is_persistent else model.p_passing
                )
                yield uid, source, date(2010 + uid % 3 + year, 6, 1), int(observed)
            is_persistent ^= rng.random() < (
                model.p_recovery if is_persistent else model.p_onset
            )


def group_records_by_person(rows):
    histories = defaultdict(list)
    for uid, _, event_date, observed, *_ in rows:
        histories[uid].append((event_date.year, observed))
    return histories


def brute_force_posteriors(history, model):
    years = range(min(history)[0], max(history)[0] + 1)
    path_probs = {}
    for path in product([0, 1], repeat=len(years)):
        transitions = [
            ((model.p_onset, model.p_recovery)[a], a != b) for a, b in pairwise(path)
        ]
        emissions = [
            ((model.p_passing, model.p_seen)[path[y - years[0]]], obs)
            for y, obs in history
        ]
        events = [(model.p_start, path[0]), *transitions, *emissions]
        path_probs[path] = prod(p if occurred else 1 - p for p, occurred in events)
    return dict(
        zip(
            years,
            np.average(list(path_probs), axis=0, weights=list(path_probs.values())),
        )
    )


def compute_reference_likelihoods(rows, models):
    """Return the mean log-likelihood per record for each five-parameter model, using a yearly forward pass."""
    p_start, p_onset, p_recovery, p_seen, p_passing = np.atleast_2d(models).T
    aligned_histories = (
        tuple(sorted((y - min(h)[0], obs) for y, obs in h))
        for h in group_records_by_person(rows).values()
    )
    log_likelihood = 0
    for history, n_people in Counter(aligned_histories).items():
        alpha_1, alpha_0 = p_start, 1 - p_start
        for year in range(history[-1][0] + 1):
            for observed in (
                observed for record_year, observed in history if record_year == year
            ):
                alpha_1 = alpha_1 * abs(1 - observed - p_seen)
                alpha_0 = alpha_0 * abs(1 - observed - p_passing)
            alpha_1, alpha_0 = alpha_1 * (
                1 - p_recovery
            ) + alpha_0 * p_onset, alpha_1 * p_recovery + alpha_0 * (1 - p_onset)
        log_likelihood = log_likelihood + n_people * np.log(alpha_1 + alpha_0)
    return log_likelihood / len(rows)


@pytest.mark.parametrize(
    "model", [TRUE_MODEL, PersistenceParams(0.5, 0.9, 0.8, 0.6, 0.5)]
)
def test_smoothing_matches_brute_force_posteriors(spark, model):
    rows = list(simulate_records(TRUE_MODEL, 60, 7))
    records_df = spark.createDataFrame([*rows, (0, "A", None, 1)], RECORDS_SCHEMA)
    expected = {
        uid: brute_force_posteriors(history, model)
        for uid, history in group_records_by_person(rows).items()
    }
    scored_rows = score_persistence(records_df, model).collect()
    assert sorted(row[:4] for row in scored_rows) == sorted(rows)
    for row in scored_rows:
        assert row.p_lasting == pytest.approx(
            expected[row.uid][row.event_date.year], abs=1e-9
        )


def test_fit_recovers_true_parameters_from_simulated_histories(spark):
    rows = list(simulate_records(TRUE_MODEL, 5000, 6))
    fitted_params = score_persistence(
        spark.createDataFrame(rows, RECORDS_SCHEMA)
    ).first()[-5:]
    assert fitted_params == pytest.approx(TRUE_MODEL, abs=0.025)
    assert compute_reference_likelihoods(
        rows, fitted_params
    ) >= compute_reference_likelihoods(rows, TRUE_MODEL)


def test_random_search_does_not_improve_on_fitted_likelihood(spark, sample_dir):
    rows = queries.disability_persistence_model(spark, sample_dir).collect()
    [fitted_params] = {row[-5:] for row in rows}
    rng = np.random.default_rng(0)
    best_logits = np.zeros(5)
    for scale in np.geomspace(3, 0.02, 14):
        candidate_logits = best_logits + rng.normal(0, scale, (1500, 5))
        log_likelihoods = compute_reference_likelihoods(
            rows, 1 / (1 + np.exp(-candidate_logits))
        )
        best_logits = candidate_logits[log_likelihoods.argmax()]
    assert (
        log_likelihoods.max() - 1e-5
        <= compute_reference_likelihoods(rows, fitted_params)
        <= log_likelihoods.max() + 0.002
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "A", date.min, 1), (1, "A", date.max, 1)],
        [
            (1, "A", date.fromordinal(730_000 + n), int(n % 730 < 300))
            for n in range(3000)
        ],
    ],
)
def test_degenerate_histories_produce_valid_probabilities(spark, rows):
    scored_rows = score_persistence(
        spark.createDataFrame(rows, RECORDS_SCHEMA)
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert 0 <= row.p_lasting <= 1 and row.p_passing <= row.p_seen
        assert all(0 < p < 1 for p in row[-5:])


def test_fit_warns_when_not_converged(spark):
    histories_df = persistence.build_histories(
        spark.createDataFrame(simulate_records(TRUE_MODEL, 20, 3), RECORDS_SCHEMA)
    )
    with pytest.warns(ConvergenceWarning):
        persistence.fit(histories_df, max_iterations=2)
