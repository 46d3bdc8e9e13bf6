"""Weak supervision: estimate each labelling rule's accuracy from the rules' agreement alone.

Implements the Dawid-Skene model (1979). Each document has a latent class, good or bad. Given
the class, each rule votes for, votes against or abstains with its own probabilities. Expectation-
maximisation needs only the document count for each vote pattern. Spark aggregates those counts
over the whole corpus, and there are at most ``3 ** rules`` patterns.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AGAINST, ABSTAIN, FOR = -1, 0, 1
MAX_RULES = 12
# Pseudo-counts of AGAINST, ABSTAIN and FOR votes, for bad and for good documents. They prevent
# overconfident estimates for rules that rarely vote.
PRIOR_VOTES = np.array([[3.0, 4.0, 3.0], [1.0, 4.0, 5.0]])


class LabelModel(NamedTuple):
    """``vote_rates[rule, is_good, vote + 1]`` is the probability of a vote given the true class."""

    rules: list[str]
    good_share: float
    vote_rates: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = (
            self.vote_rates * np.array([1 - self.good_share, self.good_share])[:, None]
        )
        correct = joint[:, 0, AGAINST + 1] + joint[:, 1, FOR + 1]
        incorrect = joint[:, 1, AGAINST + 1] + joint[:, 0, FOR + 1]
        return dict(zip(self.rules, (correct / (correct + incorrect)).tolist()))

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log-odds of 'good' and the log-likelihood ratio per rule and vote."""
        weights = np.log(self.vote_rates[:, 1] / self.vote_rates[:, 0])
        return float(np.log(self.good_share / (1 - self.good_share))), weights

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given a struct of its votes."""
        prior, weights = self.log_odds()
        terms = (
            F.lit(rule_weights)[votes[rule] + 1]
            for rule, rule_weights in zip(self.rules, weights.tolist())
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(prior))))


def vote(
    negative_condition: Column, positive_condition: Column | None = None
) -> Column:
    """Build a rule's vote column. The rule abstains when both conditions are false or null."""
    vote_expr = F.when(negative_condition, AGAINST)
    if positive_condition is not None:
        vote_expr = vote_expr.when(positive_condition, FOR)
    return vote_expr.otherwise(ABSTAIN)


def _run_m_step(
    rules: Sequence[str],
    one_hot_votes: np.ndarray,
    counts: np.ndarray,
    p_good: np.ndarray,
) -> LabelModel:
    weights = np.stack([1 - p_good, p_good]) * counts
    vote_counts = np.einsum("cp,prv->rcv", weights, one_hot_votes) + PRIOR_VOTES
    class_prior = float((weights[1].sum() + 1) / (counts.sum() + 2))
    return LabelModel(
        list(rules), class_prior, vote_counts / vote_counts.sum(axis=2, keepdims=True)
    )


def fit_label_model(
    votes_df: DataFrame, max_iter: int = 500, tolerance: float = 1e-7
) -> LabelModel:
    """Estimate the rules' accuracies from the struct column ``votes`` of all rows.

    Documents with no negative votes are treated as good during fitting. This prevents label
    switching, and keeps a clean corpus from being split into two classes on an irrelevant feature.
    """
    rules = votes_df.schema["votes"].dataType.names
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can vote")
    pattern_counts = sorted(
        votes_df.select("votes.*").groupBy(*rules).count().collect()
    )
    table = np.array(pattern_counts, np.int64).reshape(-1, len(rules) + 1)
    patterns, counts = table[:, :-1], table[:, -1]
    one_hot_votes = patterns[:, :, None] == np.array([AGAINST, ABSTAIN, FOR])
    no_negative_votes = (patterns != AGAINST).all(axis=1)

    p_good = no_negative_votes.astype(float)
    for _ in range(max_iter):
        prior, weights = _run_m_step(rules, one_hot_votes, counts, p_good).log_odds()
        logits = prior + np.einsum("prv,rv->p", one_hot_votes, weights)
        p_good, prev_p_good = (
            np.where(no_negative_votes, 1.0, 1 / (1 + np.exp(-logits))),
            p_good,
        )
        if np.abs(p_good - prev_p_good).max(initial=0) < tolerance:
            break
    return _run_m_step(rules, one_hot_votes, counts, p_good)
