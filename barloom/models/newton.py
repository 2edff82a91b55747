"""Newton's method for L2-regularised logistic regression.

The objective is half the sum of the squared weights plus ``c`` times the summed log loss. The
intercept is the last coefficient and is not penalised. Features are not standardised.
"""

import logging
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

# The inverse regularisation strength used in the study.
DEFAULT_C = 1.0

_MAX_EVALUATIONS = 500
_TOLERANCE = 1e-18
# Ignore increases in the objective that are within floating-point summation error.
_ROUNDOFF_FACTOR = 1 + 1e-13


class LossExpansion(NamedTuple):
    """The summed log loss and its derivatives at given coefficients. Additive across disjoint sets of rows.

    ``pull`` is the sum of the absolute per-row gradient terms, used to scale the gradient tolerance.
    """

    loss: float
    gradient: np.ndarray
    pull: np.ndarray
    hessian: np.ndarray


class Search(NamedTuple):
    """Solver state: the best ``coefficients`` so far, their ``objective``, and the ``trial`` point to evaluate next.

    ``move`` is the Newton step from the coefficients. ``unsettled`` holds the sign of each gradient component
    still above tolerance, and ``stretch`` is the step multiplier the trial applies to those components.
    """

    coefficients: np.ndarray
    objective: float
    trial: np.ndarray
    move: np.ndarray
    unsettled: np.ndarray
    stretch: float = 0.0
    converged: bool = False

    @classmethod
    def starting_at(cls, start: np.ndarray) -> "Search":
        """Create the initial state, with ``start`` as the first trial point."""
        return cls(start, np.inf, start, np.zeros_like(start), np.zeros_like(start))

    @property
    def failed(self) -> bool:
        """Whether the trial point is non-finite, as happens when features above 1e150 overflow a double."""
        return not np.isfinite(self.trial).all()

    def advance(self, expansion: LossExpansion, c: float, tolerance: float) -> "Search":
        """Accept the trial point and compute the next step, or backtrack if it overshot.

        Convergence requires an expected decrease of at most ``tolerance`` times the objective *and* a small
        gradient. The first is not sufficient: one extreme feature value can make the curvature so high that
        steps barely reduce the loss until that row is far from the decision boundary. In that case the step
        multiplier doubles on each iteration until it overshoots the minimum.
        """
        penalty_gradient = np.append(self.trial[:-1], 0.0)
        trial_objective = objective(self.trial, expansion.loss, c)
        gradient = c * expansion.gradient + penalty_gradient
        is_worse = not trial_objective <= self.objective * _ROUNDOFF_FACTOR
        if self.stretch > 1 and (is_worse or (gradient * self.unsettled < 0).any()):
            return self._replace(trial=self.coefficients - self.move, stretch=0.0)
        if is_worse:
            return self._replace(trial=(self.trial + self.coefficients) / 2)

        step = _solve_newton_step(c * expansion.hessian, gradient)
        gradient_tolerance = (
            10 * tolerance**0.5 * (c * expansion.pull + np.abs(penalty_gradient))
        )
        unconverged_signs = np.sign(gradient) * (np.abs(gradient) > gradient_tolerance)
        decrease_is_negligible = gradient @ step / 2 <= tolerance * trial_objective
        converged = bool(decrease_is_negligible and not unconverged_signs.any())
        step_multiplier = max(2 * self.stretch, 1.0) if decrease_is_negligible else 0.0
        next_trial = (
            self.trial
            - np.where(unconverged_signs, max(step_multiplier, 1.0), 1.0) * step
        )
        return Search(
            self.trial,
            trial_objective,
            next_trial,
            step,
            unconverged_signs,
            step_multiplier,
            converged,
        )


def compute_margins(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return the log odds of a rise for each row."""
    return features @ coefficients[:-1] + coefficients[-1]


def compute_loss_expansion(
    features: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> LossExpansion:
    """Compute the summed log loss, gradient and Hessian for the given rows."""
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    signed_labels = 2.0 * labels - 1.0
    with np.errstate(over="ignore", invalid="ignore"):
        losses = np.logaddexp(0.0, -signed_labels * (design_matrix @ coefficients))
        errors = -np.expm1(-losses)
        hessian = (design_matrix.T * (errors * (1.0 - errors))) @ design_matrix
        return LossExpansion(
            losses.sum(),
            design_matrix.T @ (-signed_labels * errors),
            np.abs(design_matrix).T @ errors,
            hessian,
        )


def objective(coefficients: np.ndarray, loss: float, c: float) -> float:
    """Return the L2 penalty plus ``c`` times the loss."""
    return 0.5 * coefficients[:-1] @ coefficients[:-1] + c * loss


def minimise(
    features: np.ndarray,
    labels: np.ndarray,
    c: float = DEFAULT_C,
    start: np.ndarray | None = None,
) -> tuple[np.ndarray, float]:
    """Return the coefficients and objective at the minimum, which is unique if both classes are present.

    If the solver does not converge, log a warning and return NaN for all values.
    """
    can_warm_start = start is not None and np.isfinite(start).all()
    state = Search.starting_at(
        start if can_warm_start else np.zeros(features.shape[1] + 1)
    )
    for _ in range(_MAX_EVALUATIONS):
        state = state.advance(
            compute_loss_expansion(features, labels, state.trial), c, _TOLERANCE
        )
        if state.converged:
            return state.trial, state.objective
        if state.failed:
            break
    log.warning("A logistic fit on %d rows did not converge.", len(labels))
    return np.full(len(state.trial), np.nan), np.nan


def _solve_newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve for the Newton step with diagonal preconditioning, since feature scales span many orders of magnitude."""
    if not np.isfinite(hessian).all():
        return np.full(len(gradient), np.nan)
    # Diagonal jitter keeps the system non-singular if all probabilities saturate or one row dominates two features.
    regularised_hessian = hessian + np.diag(
        np.append(np.ones(len(gradient) - 1), 1e-12)
    )
    scales = np.sqrt(np.diag(regularised_hessian))
    return (
        np.linalg.solve(
            regularised_hessian / np.outer(scales, scales)
            + 1e-15 * np.eye(len(scales)),
            gradient / scales,
        )
        / scales
    )
