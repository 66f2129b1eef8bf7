"""A factorization machine for sets of terms (Rendle, 2010).

The log odds of a set are a bias, plus a weight for each of its terms, plus the dot product of the
factors of each *pair* of its terms. Pairwise interactions are computed in linear time by
multiplying each term's factors by the sum of all the other terms' factors.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Prior probability of the positive class, predicted when there is no training data.
_PRIOR_POSITIVE_RATE = 0.05

# Interactions are screened among this many of the most frequent terms. The score threshold is high
# enough that any of the roughly 500,000 pairs rarely reaches it by chance.
_MAX_INTERACTION_TERMS = 1024
_MIN_PAIR_SCORE = 5.5
_TERM_SET_BATCH_SIZE = 2048


class TermSets(NamedTuple):
    """Sets of term ids, stored as a flattened ``terms`` array and the size of each set."""

    terms: np.ndarray
    sizes: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the index of the set that each term belongs to."""
        return np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)

    def within(self, vocabulary: np.ndarray) -> "TermSets":
        """Map terms to their indices in ``vocabulary``, dropping out-of-vocabulary terms."""
        term_to_index = np.full(
            max(self.terms.max(initial=0), vocabulary.max(initial=0)) + 1, -1, "i4"
        )
        term_to_index[vocabulary] = np.arange(len(vocabulary))
        terms = term_to_index[self.terms]
        return TermSets(terms, self.sizes).keeping(terms >= 0)

    def keeping(self, mask: np.ndarray) -> "TermSets":
        """Filter the sets with a boolean ``mask`` over ``terms``."""
        return TermSets(
            self.terms[mask], np.bincount(self.rows()[mask], minlength=len(self.sizes))
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a factorization machine.

    A text has hundreds of irrelevant terms, enough to overfit any sample. Feature selection keeps
    only terms significantly associated with the label: up to ``max_terms`` with a main effect of at
    least ``min_term_score`` standard deviations, plus those with a pairwise interaction. Penalties
    are L1 coefficients, in units of a single example's loss.

    Predictive terms tend to co-occur, so a few of them could explain the whole sample. To prevent
    co-adaptation, each step randomly drops a ``dropout`` fraction of every set's terms.
    """

    n_factors: int = 8
    max_terms: int = 2**15
    min_term_score: float = 3.3
    weight_penalty: float = 0.2
    factor_penalty: float = 0.8
    dropout: float = 0.4
    steps: int = 300
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model where ``weights[i]`` and ``factors[:, i]`` correspond to term ``vocabulary[i]``."""

    vocabulary: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, term_sets: TermSets) -> np.ndarray:
        """Predict the probability of label 1 for each set."""
        return self.forward(term_sets.within(self.vocabulary))[0]

    def forward(self, features: TermSets) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each set's probability and per-factor sums. Terms must be vocabulary indices."""
        row_indices = features.rows()
        n_sets = len(features.sizes)
        factor_sums = [
            np.bincount(row_indices, factor[features.terms], n_sets)
            for factor in self.factors
        ]
        adjusted_weights = self.weights - (self.factors**2).sum(axis=0) / 2
        log_odds = self.bias + np.bincount(
            row_indices, adjusted_weights[features.terms], n_sets
        )
        log_odds += sum(factor_sum**2 for factor_sum in factor_sums) / 2
        return np.exp(-np.logaddexp(0, -log_odds)), factor_sums


def fit(
    term_sets: TermSets, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Fit a model by minimizing L1-regularized logistic loss with Adam. Labels are in [0, 1]."""
    positive_rate = (labels.sum() + _PRIOR_POSITIVE_RATE) / (len(labels) + 1)
    vocabulary = np.union1d(
        _select_main_effect_terms(term_sets, labels, positive_rate, config),
        _select_interaction_terms(term_sets, labels - positive_rate),
    )
    rng = np.random.default_rng(config.seed)
    model = FactorizationMachine(
        vocabulary,
        bias=np.array([np.log(positive_rate / (1 - positive_rate))]),
        weights=np.zeros(len(vocabulary)),
        factors=rng.normal(scale=0.01, size=(config.n_factors, len(vocabulary))),
    )
    features = term_sets.within(vocabulary)

    def sum_by_term(active_features: TermSets, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            active_features.terms,
            np.repeat(values, active_features.sizes),
            len(vocabulary),
        )

    bias_optimizer, weight_optimizer, *factor_optimizers = map(
        _Adam, (model.bias, model.weights, *model.factors)
    )
    for step in range(config.steps):
        learning_rate = config.learning_rate * (1 - step / config.steps)
        active_features = features.keeping(
            rng.random(len(features.terms), np.float32) >= config.dropout
        )
        probabilities, factor_sums = model.forward(active_features)
        errors = probabilities - labels
        term_errors = sum_by_term(active_features, errors)
        bias_optimizer.step(errors.sum(), learning_rate, penalty=0)
        weight_optimizer.step(term_errors, learning_rate, config.weight_penalty)
        for optimizer, factor, factor_sum in zip(
            factor_optimizers, model.factors, factor_sums
        ):
            gradient = (
                sum_by_term(active_features, errors * factor_sum) - term_errors * factor
            )
            # A factor update affects every pair involving that term, so use a lower learning rate.
            optimizer.step(gradient, learning_rate / 4, config.factor_penalty)
    return model


def _select_main_effect_terms(
    term_sets: TermSets,
    labels: np.ndarray,
    positive_rate: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Select terms whose positive rate differs from the overall rate, by likelihood-ratio test."""
    term_counts = np.bincount(term_sets.terms)
    terms = np.flatnonzero(term_counts)
    term_positive_rates = (
        np.bincount(term_sets.terms, np.repeat(labels, term_sets.sizes))[terms]
        / term_counts[terms]
    )
    class_rates = (
        (term_positive_rates, positive_rate),
        (1 - term_positive_rates, 1 - positive_rate),
    )
    g_statistics = (
        2
        * term_counts[terms]
        * sum(p * np.log(p.clip(1e-12) / q) for p, q in class_rates)
    )
    top_indices = np.argsort(-g_statistics, kind="stable")[: config.max_terms]
    return terms[top_indices[g_statistics[top_indices] >= config.min_term_score**2]]


def _select_interaction_terms(term_sets: TermSets, residuals: np.ndarray) -> np.ndarray:
    """Select frequent terms with a significant pairwise interaction, even without a main effect."""
    term_counts = np.bincount(term_sets.terms)
    frequent_terms = np.argsort(-term_counts, kind="stable")[:_MAX_INTERACTION_TERMS]
    features = term_sets.within(frequent_terms)
    row_indices = features.rows()
    effects, variances = np.zeros(
        (2, len(frequent_terms), len(frequent_terms)), np.float32
    )
    for start in range(0, len(residuals), _TERM_SET_BATCH_SIZE):
        batch_residuals = residuals[start : start + _TERM_SET_BATCH_SIZE, None].astype(
            np.float32
        )
        centered = np.tile(
            -term_counts[frequent_terms] / len(residuals), (len(batch_residuals), 1)
        ).astype(np.float32)
        batch_slice = slice(
            *np.searchsorted(row_indices, [start, start + len(batch_residuals)])
        )
        centered[row_indices[batch_slice] - start, features.terms[batch_slice]] += 1
        effects += (batch_residuals * centered).T @ centered
        variances += ((batch_residuals * centered) ** 2).T @ centered**2
    np.fill_diagonal(effects, 0)
    return frequent_terms[(effects**2 > _MIN_PAIR_SCORE**2 * variances).any(axis=1)]


class _Adam:
    """Adam optimizer that updates one parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: np.ndarray):
        self._parameters, self._steps = parameters, 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, learning_rate: float, penalty: float) -> None:
        gradient = gradient + penalty * np.sign(self._parameters)
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.05 * (gradient**2 - self._square)
        bias_correction = (1 - 0.95**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._parameters -= (
            learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-8)
        )
