"""Two-state hidden Markov model that separates persistent from transient difficulty.

The hidden state is whether a person's difficulty is persistent in a calendar year. Each record in
that year reports a high level with a probability that depends only on the state. Identical
histories are deduplicated and weighted by their count. Each pass over the histories evaluates the
likelihood at many parameter points, enough for Newton steps of several sizes from several initial
values, so fitting takes tens of passes rather than hundreds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.models.convergence import warn_unconverged
from cohortkit.operators.reshape import make_struct
from cohortkit.sources.scratch import materialize

# The parameter bound, step sizes and finite-difference step are all on the log-odds scale.
MAX_LOG_ODDS = 16.0
STEP_SIZES = (0.02, 0.2, 1.0, 5.0)
FINITE_DIFFERENCE_STEP = 1e-3
ELEMENTS_PER_BATCH = 1 << 16


class PersistenceParams(NamedTuple):
    """Initial, transition and emission probabilities of the model.

    ``p_start`` is the probability of the persistent state in a person's first year. ``p_onset`` and
    ``p_recovery`` are the yearly probabilities of entering and leaving it. A record reports
    difficulty with probability ``p_seen`` in the persistent state and ``p_passing`` otherwise.
    """

    p_start: float
    p_onset: float
    p_recovery: float
    p_seen: float
    p_passing: float


INITIAL_PARAMS = [
    PersistenceParams(p_start, *transitions, *emissions)
    for p_start, transitions, emissions in product(
        (0.1, 0.6), [(0.03, 0.05), (0.3, 0.4), (0.8, 0.8)], [(0.9, 0.03), (0.5, 0.1)]
    )
]


def score_persistence(
    records: DataFrame, params: PersistenceParams | None = None
) -> DataFrame:
    """Return each dated record with ``p_lasting`` and the model parameters.

    ``p_lasting`` is the posterior probability of the persistent state given the person's full
    history. If ``params`` is omitted, the model is fitted to ``records``.
    """
    columns = "uid", "record_source", "event_date", "overall_dv_indication"
    dated_records = materialize(
        records.filter(F.isnotnull("event_date")).select(*columns)
    )
    histories = materialize(build_histories(dated_records))
    params = params or fit(histories)

    def add_posteriors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            years = batch["years"]
            p_lasting = _HistoryBatch(years).posterior(np.array([params]))
            offsets = years.offsets.to_numpy() - years.offsets[0].as_py()
            yield batch.append_column(
                "p_lasting", pa.ListArray.from_arrays(offsets, p_lasting)
            )

    schema = histories.withColumn("p_lasting", F.lit(None).cast("array<double>")).schema
    yearly_posteriors = (
        histories.mapInArrow(add_posteriors, schema)
        .select("uid", "first_year", F.inline(F.arrays_zip("years", "p_lasting")))
        .selectExpr("uid", "first_year + years.offset AS year", "p_lasting")
    )
    scored = dated_records.withColumn("year", F.year("event_date")).join(
        yearly_posteriors, ["uid", "year"]
    )
    param_columns = (
        F.lit(value).alias(name) for name, value in params._asdict().items()
    )
    return scored.select(*columns, "p_lasting", *param_columns)


def fit(
    histories: DataFrame, tolerance: float = 1e-6, max_iterations: int = 200
) -> PersistenceParams:
    """Estimate the parameters by maximum likelihood.

    ``tolerance`` applies to the log-likelihood per record. Empty input returns the first entry of
    :data:`INITIAL_PARAMS`.
    """
    patterns = materialize(
        histories.groupBy("years").agg(F.count("*").alias("n_people"))
    )
    stencil = _build_stencil(len(PersistenceParams._fields))
    candidates = _logit(np.array(INITIAL_PARAMS))[:, None]
    prev_logliks = np.full(len(INITIAL_PARAMS), -np.inf)
    best_loglik = -np.inf
    best_point = candidates[0, 0]
    for _ in range(max_iterations):
        points = candidates[:, :, None] + stencil
        logliks = _compute_log_likelihoods(
            patterns, points.reshape(-1, points.shape[-1])
        )
        logliks = logliks.reshape(points.shape[:-1])
        best_idx = np.arange(len(candidates)), logliks[:, :, 0].argmax(axis=1)
        centres, stencil_logliks = candidates[best_idx], logliks[best_idx]
        if stencil_logliks[:, 0].max() > best_loglik:
            best_loglik = stencil_logliks[:, 0].max()
            best_point = centres[stencil_logliks[:, 0].argmax()]
        improved = stencil_logliks[:, 0] > prev_logliks + tolerance
        if not improved.any():
            break
        steps = np.array(
            [
                _compute_newton_steps(values, centres.shape[1])
                for values in stencil_logliks[improved]
            ]
        )
        candidates = np.clip(
            centres[improved][:, None] + steps, -MAX_LOG_ODDS, MAX_LOG_ODDS
        )
        prev_logliks = stencil_logliks[improved, 0]
    else:
        warn_unconverged("the persistence model", max_iterations)
    p_start, p_onset, p_recovery, p_seen, p_passing = _sigmoid(best_point).tolist()
    if p_passing > p_seen:
        return PersistenceParams(1 - p_start, p_recovery, p_onset, p_passing, p_seen)
    return PersistenceParams(p_start, p_onset, p_recovery, p_seen, p_passing)


def build_histories(dated_records: DataFrame) -> DataFrame:
    """Aggregate records to one row per person, with a sorted array of observed ``years``.

    Each element holds the ``offset`` from ``first_year`` and the record counts ``n`` and ``n_high``.
    """
    yearly_counts = F.sort_array(F.collect_list(F.struct("year", "n", "n_high")))
    years = F.transform(
        "years",
        lambda x: make_struct(
            offset=x.year - F.col("first_year"), n=x.n, n_high=x.n_high
        ),
    )
    return (
        dated_records.groupBy("uid", F.year("event_date").alias("year"))
        .agg(F.count("*").alias("n"), F.sum("overall_dv_indication").alias("n_high"))
        .groupBy("uid")
        .agg(F.min("year").alias("first_year"), yearly_counts.alias("years"))
        .withColumn("years", years)
    )


class _HistoryBatch:
    """A batch of histories flattened into arrays with one row per person-year.

    Methods take ``params`` as a 2-D array with one row of five probabilities per parameter set.
    """

    def __init__(self, years: pa.ListArray) -> None:
        fields = years.flatten().flatten()
        self.offset, self.n, self.n_high = (
            field.to_numpy()[:, None] for field in fields
        )
        self.lengths = years.value_lengths().to_numpy()
        self.firsts = np.cumsum(self.lengths) - self.lengths

    def forward(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward algorithm.

        Returns P(persistent | records so far) and the log-likelihood contribution, each indexed by
        person-year and parameter set.
        """
        p_start, _, _, p_seen, p_passing = params.T
        loglik_persistent, loglik_transient = (
            self.n_high * np.log(p) + (self.n - self.n_high) * np.log1p(-p)
            for p in (p_seen, p_passing)
        )
        filtered = np.empty_like(loglik_transient)
        logliks = np.empty_like(loglik_transient)
        for step in range(self.lengths.max(initial=0)):
            idx = self.firsts[self.lengths > step] + step
            prior = p_start
            if step:
                p_stay, p_enter = self._moves(idx, params)
                prior = filtered[idx - 1] * p_stay + (1 - filtered[idx - 1]) * p_enter
            log_joint = np.log(prior) + loglik_persistent[idx]
            logliks[idx] = np.logaddexp(
                log_joint, np.log1p(-prior) + loglik_transient[idx]
            )
            filtered[idx] = np.exp(log_joint - logliks[idx])
        return filtered, logliks

    def posterior(self, params: np.ndarray) -> np.ndarray:
        """Return P(persistent | full history) per person-year, by forward-backward smoothing."""
        probs, _ = self.forward(params)
        for step in reversed(range(1, self.lengths.max(initial=0))):
            idx = self.firsts[self.lengths > step] + step
            p_stay, p_enter = self._moves(idx, params)
            prior = probs[idx - 1] * p_stay + (1 - probs[idx - 1]) * p_enter
            smoothed = probs[idx]
            probs[idx - 1] *= p_stay * smoothed / prior + (1 - p_stay) * (
                1 - smoothed
            ) / (1 - prior)
        return probs[:, 0].clip(0, 1)

    def _moves(
        self, idx: np.ndarray, params: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the transition probabilities from the previous observed year to rows ``idx``.

        The result is P(persistent | previously persistent), P(persistent | previously transient).
        """
        _, p_onset, p_recovery, _, _ = params.T
        decay = (1 - p_onset - p_recovery) ** (self.offset[idx] - self.offset[idx - 1])
        p_enter = p_onset / (p_onset + p_recovery) * (1 - decay)
        return p_enter + decay, p_enter


def _compute_log_likelihoods(patterns: DataFrame, points: np.ndarray) -> np.ndarray:
    """Compute the mean log-likelihood per record at every parameter point in a single pass."""
    params = _sigmoid(points)
    chunk_size = max(1, ELEMENTS_PER_BATCH // len(points))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(params))
        n_records = np.zeros(len(params))
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                histories = _HistoryBatch(chunk["years"])
                weights = np.repeat(chunk["n_people"].to_numpy(), histories.lengths)
                totals += weights @ histories.forward(params)[1]
                n_records += weights @ histories.n
        yield pa.record_batch(
            {"point": np.arange(len(params)), "total": totals, "n": n_records}
        )

    partial_sums = patterns.mapInArrow(
        sum_partition, "point long, total double, n double"
    )
    mean_loglik = F.zeroifnull(F.try_divide(F.sum("total"), F.sum("n")))
    loglik_by_point = dict(partial_sums.groupBy("point").agg(mean_loglik).collect())
    return np.array([loglik_by_point.get(point, 0.0) for point in range(len(points))])


def _build_stencil(n_params: int) -> np.ndarray:
    """Build finite-difference offsets: centre, forward and backward per axis, then each axis pair."""
    axes = np.eye(n_params)
    return FINITE_DIFFERENCE_STEP * np.vstack(
        [np.zeros(n_params), axes, -axes, *map(sum, combinations(axes, 2))]
    )


def _compute_newton_steps(values: np.ndarray, n_params: int) -> np.ndarray:
    """Compute one damped Newton ascent step per entry of :data:`STEP_SIZES` from stencil values."""
    (centre,), forward, backward, mixed = np.split(
        values, [1, 1 + n_params, 1 + 2 * n_params]
    )
    i, j = np.triu_indices(n_params, 1)
    hessian = np.diag(forward + backward - 2 * centre)
    hessian[j, i] = mixed - forward[i] - forward[j] + centre
    eigenvalues, eigenvectors = np.linalg.eigh(hessian / FINITE_DIFFERENCE_STEP**2)
    gradient = (forward - backward) / (2 * FINITE_DIFFERENCE_STEP) @ eigenvectors
    damped_curvature = np.maximum(
        abs(eigenvalues), abs(gradient) / np.array(STEP_SIZES)[:, None]
    )
    return gradient / np.maximum(damped_curvature, 1e-9) @ eigenvectors.T


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
