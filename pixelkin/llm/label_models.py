"""Generative label models that aggregate noisy labeller votes into probabilities of a latent binary class.

Both models are fitted by expectation-maximisation (EM) on a table of vote patterns and their document counts.
Spark aggregates that table over the whole corpus; its size depends only on the number of labellers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pixelkin.llm.arrays import sigmoid

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-7

# Prior pseudo-count per class, for documents on which the labellers behave as intended. It prevents label
# switching and keeps the estimates reasonable when one class is absent from the corpus.
_PRIOR_DOCUMENTS = 10.0


@dataclass(frozen=True)
class AccuracyModel:
    """Label model with labellers that are conditionally independent given the class (Dawid and Skene, 1979).

    Votes are +1 (positive), -1 (negative) or 0 (abstain). ``accuracies[y, j]`` is the probability that
    labeller j is correct when it votes on a document of class y.
    """

    prevalence: float
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, prior: AccuracyModel
    ) -> AccuracyModel:
        """Fit the model by EM, using ``prior`` as both the initial estimate and the prior mean."""
        model = prior
        for _ in range(_MAX_ITERATIONS):
            posterior = model.posterior(votes)
            neg_weights = (1 - posterior) * counts
            pos_weights = posterior * counts
            correct_votes = (
                np.array([neg_weights @ (votes < 0), pos_weights @ (votes > 0)])
                + _PRIOR_DOCUMENTS * prior.accuracies
            )
            total_votes = (
                np.array([neg_weights, pos_weights]) @ (votes != 0) + _PRIOR_DOCUMENTS
            )
            prevalence = (pos_weights.sum() + _PRIOR_DOCUMENTS * prior.prevalence) / (
                counts.sum() + _PRIOR_DOCUMENTS
            )
            model, previous = cls(prevalence, correct_votes / total_votes), model
            if (
                np.abs(model.accuracies - previous.accuracies).max()
                < _CONVERGENCE_TOLERANCE
            ):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        specificity, sensitivity = self.accuracies
        log_likelihood_ratio = (votes > 0) @ np.log(sensitivity / (1 - specificity)) + (
            votes < 0
        ) @ np.log((1 - sensitivity) / specificity)
        return sigmoid(
            np.log(self.prevalence / (1 - self.prevalence)) + log_likelihood_ratio
        )


def _maximum_spanning_forest(
    weights: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """Return the edges of a maximum spanning forest, considering only edges with weight above ``threshold``."""
    component_ids, edges = np.arange(len(weights)), []
    pairs = np.argwhere(np.triu(weights > threshold, 1)).tolist()
    for i, j in sorted(pairs, key=lambda pair: -weights[*pair]):
        if component_ids[i] != component_ids[j]:
            component_ids[component_ids == component_ids[j]] = component_ids[i]
            edges.append((i, j))
    return edges


@dataclass(frozen=True)
class DependencyModel:
    """Label model for labellers that fire (vote positive) or abstain, with forest-structured conditional dependencies.

    The forest connects the labellers with the highest mutual information (Chow and Liu, 1968), so that correlated
    labellers are not double-counted. ``joint[y, i, j, a, b]`` is the probability in class y that labeller i
    outputs a and labeller j outputs b, and ``rates[y, j]`` is the probability that labeller j fires.
    """

    prevalence: float
    rates: np.ndarray
    joint: np.ndarray
    edges: list[tuple[int, int]]

    @classmethod
    def fit(
        cls,
        fired: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        prior_rates: tuple[float, float] = (0.001, 0.3),
    ) -> DependencyModel:
        """Fit the model by EM. ``labels`` holds each pattern's human-labelled class, or NaN if it is unlabelled.

        Labellers that always fire together may be detecting true positives or making correlated errors, and the votes
        alone cannot distinguish the two. The forest is therefore fitted twice: unconstrained, and to the posteriors
        of an independent model. The second fit, which treats agreement as positive evidence, is returned unless the
        first has a clearly higher likelihood.
        """
        is_unlabelled = np.isnan(labels)

        def run_m_step(posterior: np.ndarray, dependent: bool) -> DependencyModel:
            return cls._most_likely(
                fired,
                np.array([1 - posterior, posterior]) * counts,
                np.array(prior_rates),
                dependent,
            )

        def estimate_posterior(dependent: bool) -> np.ndarray:
            posterior = np.where(is_unlabelled, 1 - 0.1 ** fired.sum(axis=1), labels)
            for _ in range(_MAX_ITERATIONS):
                posterior, previous = (
                    np.where(
                        is_unlabelled,
                        run_m_step(posterior, dependent).posterior(fired),
                        labels,
                    ),
                    posterior,
                )
                if np.abs(posterior - previous).max(initial=0) < _CONVERGENCE_TOLERANCE:
                    break
            return posterior

        def log_likelihood(model: DependencyModel) -> float:
            log_neg, log_pos = model._log_joint(fired)
            return counts @ np.where(
                is_unlabelled,
                np.logaddexp(log_neg, log_pos),
                (1 - labels) * log_neg + labels * log_pos,
            )

        unconstrained, baseline = (
            run_m_step(estimate_posterior(dependent), dependent=True)
            for dependent in (True, False)
        )
        # The prior alone can shift the log-likelihood by about one bit per pseudo-document per labeller.
        margin = _PRIOR_DOCUMENTS * fired.shape[1] * np.log(2)
        return (
            unconstrained
            if log_likelihood(unconstrained) > log_likelihood(baseline) + margin
            else baseline
        )

    @classmethod
    def _most_likely(
        cls,
        fired: np.ndarray,
        weights: np.ndarray,
        prior_rates: np.ndarray,
        dependent: bool,
    ) -> DependencyModel:
        class_sizes = weights.sum(axis=1) + _PRIOR_DOCUMENTS
        states = np.stack([~fired, fired], axis=-1).astype(float)
        prior = np.stack([1 - prior_rates, prior_rates], axis=-1)
        joint = np.einsum("yp,pia,pjb->yijab", weights, states, states, optimize=True)
        joint += _PRIOR_DOCUMENTS * np.einsum("ya,yb->yab", prior, prior)[:, None, None]
        joint /= class_sizes[:, None, None, None, None]
        marginals = joint[:, :, 0].sum(axis=-1)
        independent_joint = np.einsum("yia,yjb->yijab", marginals, marginals)
        mutual_information = np.einsum(
            "y,yijab->ij", class_sizes, joint * np.log(joint / independent_joint)
        )
        # An edge adds two parameters, so the Bayesian information criterion requires a gain of log(document count).
        edges = (
            _maximum_spanning_forest(mutual_information, np.log(class_sizes.sum()))
            if dependent
            else []
        )
        return cls(class_sizes[1] / class_sizes.sum(), marginals[..., 1], joint, edges)

    def _log_joint(self, fired: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each class (rows) and vote pattern (columns)."""
        states = fired.astype(np.intp)
        log_marginals = np.log(
            np.where(fired, self.rates[:, None], 1 - self.rates[:, None])
        )
        log_likelihood = log_marginals.sum(axis=-1)
        for i, j in self.edges:
            log_likelihood += (
                np.log(self.joint[:, i, j, states[:, i], states[:, j]])
                - log_marginals[..., i]
                - log_marginals[..., j]
            )
        return log_likelihood + np.log([[1 - self.prevalence], [self.prevalence]])

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        log_neg, log_pos = self._log_joint(fired)
        return sigmoid(log_pos - log_neg)

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each labeller: the probability that it is correct when it fires."""
        false_positives, true_positives = self.rates * np.array(
            [[1 - self.prevalence], [self.prevalence]]
        )
        return true_positives / (true_positives + false_positives)

    @property
    def correlations(self) -> dict[tuple[int, int], np.ndarray]:
        """The correlation between each edge's two labellers, within the negative and the positive class."""
        std = np.sqrt(self.rates * (1 - self.rates))
        covariance = (
            self.joint[..., 1, 1] - self.rates[:, :, None] * self.rates[:, None, :]
        )
        return {
            (i, j): covariance[:, i, j] / (std[:, i] * std[:, j]) for i, j in self.edges
        }
