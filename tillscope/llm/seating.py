"""Gibbs sampling for the Chinese restaurant representation of a Pitman-Yor process (Teh, 2006).

The table count of each dish is a sufficient statistic for a seating arrangement. With ``T`` tables
in total, its probability includes the ``T``-term factor ``strength (strength + discount) ...``,
which couples the dishes of a restaurant. That factor is a moment of a Gamma distribution. Given an
auxiliary variable drawn from it (``draw_urge``), the dishes are conditionally independent, so their
table counts can be resampled in parallel across executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

from tillscope.llm.arrays import find_run_offsets

# Table counts are sampled exactly for dishes with at most this many customers.
MAX_EXACT_CUSTOMERS = 128


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor parameters shared by all restaurants at one level of a hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def seated_mass(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the unnormalised probability of joining an existing table that serves a dish."""
        return customers - self.discount * tables

    def free_mass(self, tables: np.ndarray | float) -> np.ndarray | float:
        """Return the unnormalised probability of a new table, given ``tables`` existing ones."""
        return self.strength + self.discount * tables

    def draw_urge(
        self, tables: np.ndarray | float, rng: np.random.Generator
    ) -> np.ndarray | float:
        return rng.gamma(self.free_mass(tables) / self.discount, self.discount)

    def draw_tables(
        self, customers: np.ndarray, table_weight: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count of each dish.

        ``table_weight`` is the auxiliary variable times the parent's probability of the dish. The
        probability of ``t`` tables is proportional to ``table_weight ** t`` times a generalised
        Stirling number. Above ``MAX_EXACT_CUSTOMERS``, this distribution is approximated by a
        binomial with matching mean and variance.
        """
        tables = np.minimum(customers, 1)
        exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
        exact_idx = exact_idx[
            np.argsort(customers[exact_idx].astype(np.uint16), kind="stable")
        ]
        for start, stop in pairwise(find_run_offsets(customers[exact_idx])):
            dishes = exact_idx[start:stop]
            count = customers[exact_idx[start]]
            log_powers = np.arange(1, count + 1)[:, None] * np.log(table_weight[dishes])
            log_weights = (
                _log_stirling(self.discount)[count, 1 : count + 1, None] + log_powers
            )
            cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            tables[dishes] = 1 + (
                cum_weights < rng.random(len(dishes)) * cum_weights[-1]
            ).sum(axis=0)

        approx_mask = customers > MAX_EXACT_CUSTOMERS
        if approx_mask.any():
            extra_customers = customers[approx_mask] - 1
            mean, success_prob = self._further_tables(
                extra_customers, table_weight[approx_mask]
            )
            trials = np.clip(np.ceil(mean / success_prob), 1, extra_customers).astype(
                np.int64
            )
            tables[approx_mask] += rng.binomial(trials, np.minimum(mean / trials, 1))
        return tables

    def _further_tables(
        self, extra_customers: np.ndarray, table_weight: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the mean and ``1 - variance / mean`` of the number of tables beyond the first.

        Both follow from the saddle point ``z`` of the Stirling numbers' generating function, where
        ``table_weight * z * (1 - z) ** (discount - 1)`` equals ``extra_customers``. Its log-odds
        are the root of a concave function with a slope of at least ``1 - discount``, which suits
        Newton's method.
        """
        log_odds = target = np.log(extra_customers / table_weight)
        for _ in range(12):
            softplus = np.logaddexp(0, log_odds)
            slope = 1 - self.discount * np.exp(log_odds - softplus)
            log_odds = log_odds - (log_odds - self.discount * softplus - target) / slope
        mean = (
            -table_weight
            / self.discount
            * np.expm1(-self.discount * np.logaddexp(0, log_odds))
        )
        dispersion = 1 + (1 - self.discount) * np.exp(np.minimum(log_odds, 300))
        return mean, np.minimum(extra_customers / (mean * dispersion), 1)


@cache
def _log_stirling(discount: float) -> np.ndarray:
    """Return the log generalised Stirling numbers, indexed by ``[customers, tables]``."""
    log_weights = np.full((MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf)
    log_weights[1, 1] = 0
    for customers in range(1, MAX_EXACT_CUSTOMERS):
        tables = np.arange(1, customers + 1)
        log_existing = log_weights[customers, tables] + np.log(
            customers - discount * tables
        )
        log_weights[customers + 1, tables] = np.logaddexp(
            log_existing, log_weights[customers, tables - 1]
        )
        log_weights[customers + 1, customers + 1] = 0
    return log_weights
