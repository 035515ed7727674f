"""Aggregate the votes of noisy labeling functions without ground-truth labels.

See Dawid and Skene, "Maximum likelihood estimation of observer error-rates using the EM
algorithm", 1979. Documents with the same votes are indistinguishable to the model, so Spark counts
the documents per vote pattern once, and EM runs on at most 3^n counts for n labeling functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr, get, lit, when

BAD, ABSTAIN, GOOD = range(3)
MAX_LABELING_FUNCTIONS = 12

# Vote pseudocounts (bad, abstain, good) for bad and good documents. They assume labeling functions
# are better than chance, which breaks the symmetry between classes and dominates on sparse data.
_PRIOR_VOTES = np.array([[1.0, 1.0, 1.0], [0.02, 1.0, 2.0]])
_PRIOR_DOCS = np.array([1.0, 4.0])
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100_000


@dataclass(frozen=True)
class LabelingFunction:
    """A labeling heuristic defined by two SQL predicates. It abstains when neither is true."""

    name: str
    bad_when: str
    good_when: str

    def vote(self) -> Column:
        is_bad = expr(self.bad_when)
        is_good = expr(self.good_when)
        return when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


@dataclass(frozen=True)
class LabelModel:
    """Fitted class priors `shares` (bad, good) and vote probabilities `rates[function, class, vote]`."""

    labellers: tuple[LabelingFunction, ...]
    shares: np.ndarray
    rates: np.ndarray

    def posterior(self) -> Column:
        """Return the posterior probability that a row is good, given all its votes."""
        log_likelihood_ratios = np.log(self.rates[:, 1] / self.rates[:, 0]).tolist()
        log_odds = lit(float(np.log(self.shares[1] / self.shares[0])))
        for lf, ratios_by_vote in zip(self.labellers, log_likelihood_ratios):
            log_odds += get(lit(ratios_by_vote), lf.vote())
        return 1 / (1 + exp(-log_odds))

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each labeling function, excluding abstentions."""
        joint_probs = self.shares[:, None] * self.rates
        p_correct = joint_probs[:, 0, BAD] + joint_probs[:, 1, GOOD]
        p_incorrect = joint_probs[:, 0, GOOD] + joint_probs[:, 1, BAD]
        names = (lf.name for lf in self.labellers)
        return dict(zip(names, (p_correct / (p_correct + p_incorrect)).tolist()))


def fit_label_model(
    df: DataFrame, labeling_functions: Sequence[LabelingFunction]
) -> LabelModel:
    """Fit the class priors and each labeling function's vote probabilities to `df` using EM."""
    if not 0 < len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"Give from 1 to {MAX_LABELING_FUNCTIONS} labellers")
    votes = (lf.vote().alias(f"vote_{i}") for i, lf in enumerate(labeling_functions))
    *vote_columns, pattern_counts = (
        column.to_numpy() for column in df.groupBy(*votes).count().toArrow()
    )
    one_hot_votes = np.eye(3)[np.column_stack(vote_columns)]

    has_bad_vote = one_hot_votes[:, :, BAD].any(axis=1)
    posteriors = np.column_stack([has_bad_vote, ~has_bad_vote]).astype(float)
    for _ in range(_MAX_ITERATIONS):
        weights = posteriors * pattern_counts[:, None]
        class_priors = _normalize(weights.sum(axis=0) + _PRIOR_DOCS)
        vote_probs = _normalize(
            np.einsum("pc,plv->lcv", weights, one_hot_votes) + _PRIOR_VOTES
        )
        likelihood = np.exp(np.einsum("plv,lcv->pc", one_hot_votes, np.log(vote_probs)))
        prev_posteriors = posteriors
        posteriors = _normalize(likelihood * class_priors)
        if np.abs(posteriors - prev_posteriors).max(initial=0) < _TOLERANCE:
            return LabelModel(tuple(labeling_functions), class_priors, vote_probs)
    raise RuntimeError(f"The label model did not converge in {_MAX_ITERATIONS} steps")


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
