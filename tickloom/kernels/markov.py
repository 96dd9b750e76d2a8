"""A three-state Gaussian hidden Markov model for one series, fitted by Baum-Welch.

A long series is split into slices. Each slice computes its expected counts for every pair of entry and exit states.
The weighted sum of those counts across slices is exactly the expected counts of the full series.

Time is the last axis of every array, so that NumPy's inner loops run along it.
"""

from itertools import product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

NUM_STATES = 3
MAX_ITERATIONS = 200
TOLERANCE = 5e-3

# Priors on a standardized series, which regularize the fit when there are few observations:
# the state means, the shared variance, the self-transition probability, and the prior weight in pseudo-observations.
PRIOR_MEANS = np.array([-1.0, 0.0, 1.0])
PRIOR_VARIANCE = 0.5
PRIOR_SELF_TRANSITION = 0.9
PRIOR_WEIGHT = 10.0

# Standardized values are clipped to this magnitude, so that a few bad ticks cannot dominate a state.
OUTLIER_LIMIT = 2.5

PRIOR_TRANSITIONS = np.where(
    np.eye(NUM_STATES),
    PRIOR_SELF_TRANSITION,
    (1 - PRIOR_SELF_TRANSITION) / (NUM_STATES - 1),
)
UNIFORM_WEIGHTS = np.ones(NUM_STATES)


def _normalize(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)


def _normalized_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _normalize(np.einsum("ijt,jkt->ikt", left, right, order="C"), (0, 1))


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute the cumulative matrix products, each up to a scale factor, in O(log n) vectorized steps."""
    products = matrices.copy()
    if matrices.shape[-1] > 1:
        products[..., 1::2] = _prefix_products(
            _normalized_matmul(matrices[..., :-1:2], matrices[..., 1::2])
        )
        products[..., 2::2] = _normalized_matmul(
            products[..., 1:-1:2], matrices[..., 2::2]
        )
    return products


def forward_backward(
    likelihoods: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior state probabilities given the full series, and the expected transition counts."""
    step_matrices = transitions[:, :, None] * likelihoods[:, 1:]
    forward = likelihoods.copy()
    backward = np.ones_like(likelihoods)
    forward[:, 1:] = np.einsum(
        "i,ijt->jt", likelihoods[:, 0], _prefix_products(step_matrices)
    )
    backward[:, :-1] = _prefix_products(step_matrices[..., ::-1].swapaxes(0, 1)).sum(
        axis=0
    )[:, ::-1]
    transition_probs = _normalize(
        forward[:, None, :-1] * step_matrices * backward[:, 1:], (0, 1)
    )
    return _normalize(forward * backward, 0), transition_probs.sum(axis=2)


class HiddenMarkovModel(NamedTuple):
    """A Gaussian HMM over standardized observations, where NaN marks a missing value.

    `forward_msg` weights the state preceding the first observation. `backward_msg` weights the state of the last
    observation by the likelihood of all later data.
    """

    means: np.ndarray = PRIOR_MEANS
    variance: float = PRIOR_VARIANCE
    transitions: np.ndarray = PRIOR_TRANSITIONS

    @classmethod
    def unpack(cls, params: list[float]) -> Self:
        return cls(
            np.array(params[:NUM_STATES]),
            params[NUM_STATES],
            np.reshape(params[NUM_STATES + 1 :], (NUM_STATES, NUM_STATES)),
        )

    def pack(self) -> list[float]:
        return np.concatenate([np.ravel(param) for param in self]).tolist()

    def likelihoods(self, observations: np.ndarray) -> np.ndarray:
        exponents = np.maximum(
            -((observations - self.means[:, None]) ** 2) / (2 * self.variance), -50
        )
        return np.exp(np.nan_to_num(exponents))

    def posterior(
        self,
        observations: np.ndarray,
        forward_msg: np.ndarray,
        backward_msg: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state probabilities for each observation, and the expected transition counts."""
        likelihoods = np.column_stack([forward_msg, self.likelihoods(observations)])
        likelihoods[:, -1] *= backward_msg
        probabilities, transition_counts = forward_backward(
            likelihoods, self.transitions
        )
        return probabilities[:, 1:], transition_counts

    def counts(
        self,
        observations: np.ndarray,
        forward_msg: np.ndarray,
        backward_msg: np.ndarray,
    ) -> np.ndarray:
        """Return one row of expected statistics per state: count, sum, sum of squares, transition counts (E-step)."""
        probabilities, transition_counts = self.posterior(
            observations, forward_msg, backward_msg
        )
        is_observed = ~np.isnan(observations)
        return np.hstack(
            [
                probabilities[:, is_observed]
                @ np.vander(observations[is_observed], 3, increasing=True),
                transition_counts,
            ]
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Estimate the maximum a posteriori model from the expected counts and the priors (M-step)."""
        state_counts, sums, sum_squares = counts.T[:3]
        means = (sums + PRIOR_WEIGHT * PRIOR_MEANS) / (state_counts + PRIOR_WEIGHT)
        squared_error = (sum_squares - 2 * means * sums + means**2 * state_counts).sum()
        variance = (squared_error + PRIOR_WEIGHT * PRIOR_VARIANCE) / (
            state_counts.sum() + PRIOR_WEIGHT
        )
        return cls(
            means,
            variance,
            _normalize(counts[:, 3:] + PRIOR_WEIGHT * PRIOR_TRANSITIONS, 1),
        )

    def improved(self, counts: np.ndarray) -> tuple[Self, bool]:
        """Return the updated model and a convergence flag. On convergence, the current model is returned unchanged."""
        updated = self.from_counts(counts)
        converged = bool(np.abs(updated.means - self.means).max() < TOLERANCE)
        return self if converged else updated, converged


def fit(observations: np.ndarray) -> tuple[HiddenMarkovModel, bool]:
    """Fit a single-slice series, and return the model and whether it converged."""
    model = HiddenMarkovModel()
    for _ in range(MAX_ITERATIONS):
        model, converged = model.improved(
            model.counts(observations, UNIFORM_WEIGHTS, UNIFORM_WEIGHTS)
        )
        if converged:
            break
    return model, converged


def _standardize_observations(rows: pa.Table, plan: dict) -> np.ndarray:
    return np.clip(
        (rows["observed"].to_numpy() - plan["centre"]) / plan["scale"],
        -OUTLIER_LIMIT,
        OUTLIER_LIMIT,
    )


def _with_columns(plans: pa.Table, **columns: list) -> pa.Table:
    return pa.table(plans.to_pydict() | columns, schema=plans.schema)


def summarize(rows: pa.Table, plans: pa.Table) -> pa.Table:
    """Populate a slice's plan, if any, with its transfer matrix (`passage`) and `counts` per entry/exit state pair."""
    if not plans:
        return plans
    (plan,) = plans.to_pylist()
    model = HiddenMarkovModel.unpack(plan["model"])
    observations = _standardize_observations(rows.sort_by("ts"), plan)
    transfer_matrix = _prefix_products(
        model.transitions[:, :, None] * model.likelihoods(observations)
    )[..., -1]
    counts = [
        model.counts(observations, entry_state, exit_state)
        for entry_state, exit_state in product(np.eye(NUM_STATES), repeat=2)
    ]
    return _with_columns(
        plans, passage=[transfer_matrix.ravel()], counts=[np.ravel(counts)]
    )


def combine(order: str, plans: pa.Table) -> pa.Table:
    """Run one EM iteration from a series' slice summaries, updating the model and each slice's boundary messages."""
    plans = plans.sort_by(order)
    transfer_matrices = np.reshape(
        plans["passage"].to_pylist(), (-1, NUM_STATES, NUM_STATES)
    )
    forward_msgs = [UNIFORM_WEIGHTS]
    backward_msgs = [UNIFORM_WEIGHTS]
    for forward_matrix, backward_matrix in zip(
        transfer_matrices[:-1], transfer_matrices[:0:-1], strict=True
    ):
        forward_msgs.append(_normalize(forward_msgs[-1] @ forward_matrix, 0))
        backward_msgs.append(_normalize(backward_matrix @ backward_msgs[-1], 0))
    backward_msgs.reverse()
    weights = _normalize(
        np.einsum("si,sij,sj->sij", forward_msgs, transfer_matrices, backward_msgs),
        (1, 2),
    )
    counts = np.tensordot(
        weights.ravel(),
        np.reshape(plans["counts"].to_pylist(), (weights.size, NUM_STATES, -1)),
        1,
    )
    model, converged = HiddenMarkovModel.unpack(plans["model"][0].as_py()).improved(
        counts
    )
    num_slices = len(plans)
    return _with_columns(
        plans,
        model=[model.pack()] * num_slices,
        converged=[converged] * num_slices,
        before=forward_msgs,
        after=backward_msgs,
    )


def label(rows: pa.Table, plans: pa.Table) -> pa.Table:
    """Add each row's most likely `state` (numbered by ascending mean), its `probability` and `mean`, and `converged`."""
    rows, (plan,) = rows.sort_by("ts"), plans.to_pylist()
    observations = _standardize_observations(rows, plan)
    model, converged = (
        fit(observations)
        if plan["alone"]
        else (HiddenMarkovModel.unpack(plan["model"]), plan["converged"])
    )
    state_order = np.argsort(model.means)
    probabilities = model.posterior(observations, plan["before"], plan["after"])[0][
        state_order
    ]
    # Break ties in favour of the middle state.
    states = (probabilities + 1e-9 * (PRIOR_MEANS == 0)[:, None]).argmax(axis=0)
    new_columns = {
        "state": states,
        "probability": np.maximum(probabilities.max(axis=0), 1 / NUM_STATES),
        "mean": plan["centre"] + plan["scale"] * model.means[state_order][states],
        "converged": np.full(len(rows), converged),
    }
    for name, values in new_columns.items():
        rows = rows.append_column(name, pa.array(values, from_pandas=True))
    return rows
