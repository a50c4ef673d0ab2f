"""Warnings for model fits that fail to converge."""

import warnings


class ConvergenceWarning(UserWarning):
    """A fit reached its iteration limit before meeting its convergence tolerance."""


def warn_unconverged(model: str, n_iterations: int) -> None:
    """Emit a :class:`ConvergenceWarning` for a model that did not converge."""
    message = (
        f"{model} did not converge in {n_iterations} iterations; raise max_iterations"
    )
    warnings.warn(message, ConvergenceWarning, stacklevel=3)
