"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the number of tables serving each dish, so
only those counts are sampled (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006).
Their unnormalised joint probability in one restaurant is

    Gamma(strength / discount + total tables) * product over dishes of
        S(customers, tables) * (discount * parent probability) ** tables

with generalised Stirling numbers ``S``. Writing the first factor as an integral over an auxiliary
variable (``openness`` in the code) makes the dishes conditionally independent. Each sweep samples
that variable, then resamples all table counts in parallel, however the dishes are partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Dishes with more customers are sampled from a saddle-point approximation of the distribution.
MAX_TABULATED_CUSTOMERS = 256


@dataclass(frozen=True)
class PitmanYorParams:
    """The parameters of a Pitman-Yor process."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0"
            )

    def predict(
        self, customers, tables, total_customers, total_tables, parent_prob
    ) -> np.ndarray:
        """Return a dish's predictive probability, given its probability in the parent."""
        backoff_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + backoff_mass) / (
            self.strength + total_customers
        )

    def first_tables(self, customers: np.ndarray) -> np.ndarray:
        """Return initial table counts that follow the process's asymptotic power law."""
        return np.floor(customers**self.discount).astype(np.int64)

    def draw_openness(
        self, total_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary variable, given its total table count."""
        return rng.gamma(self.strength / self.discount + total_tables, self.discount)

    def draw_tables(
        self, customers: np.ndarray, table_weight: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Resample the table count of each dish.

        ``table_weight`` is the auxiliary variable times the dish's probability in the parent.
        """
        tables = np.ones_like(customers)
        order = np.flatnonzero(customers > 1)
        order = order[np.argsort(customers[order], kind="stable")]
        offsets = customers[order].searchsorted(np.arange(MAX_TABULATED_CUSTOMERS + 2))
        log_stirling = np.zeros(1)
        for count in range(
            2, min(customers.max(initial=0), MAX_TABULATED_CUSTOMERS) + 1
        ):
            log_existing_table = log_stirling + np.log(
                count - 1 - self.discount * np.arange(1, count)
            )
            log_new_table = np.append(-np.inf, log_stirling)
            log_stirling = np.logaddexp(
                np.append(log_existing_table, -np.inf), log_new_table
            )
            dishes = order[offsets[count] : offsets[count + 1]]
            if len(dishes):
                log_weights = log_stirling[:, None] + np.outer(
                    np.arange(count), np.log(table_weight[dishes])
                )
                cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(
                    axis=0
                )
                tables[dishes] += (
                    cum_weights < cum_weights[-1] * rng.random(len(dishes))
                ).sum(axis=0)
        frequent = order[offsets[-1] :]
        tables[frequent] += self._further_tables(
            customers[frequent] - 1, table_weight[frequent], rng
        )
        return tables

    def _further_tables(
        self,
        extra_customers: np.ndarray,
        table_weight: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample the number of tables beyond the first from a binomial with the limiting moments.

        The weights have the generating function ``exp(table_weight * (1 - (1 - z) ** d) / d)``.
        Newton's method finds the log-odds of its saddle point, where
        ``table_weight * z * (1 - z) ** (d - 1)`` equals ``extra_customers``.
        """
        d = self.discount
        log_odds = log_target = np.log(extra_customers / table_weight)
        for _ in range(12):
            log_z = -np.logaddexp(0, -log_odds)
            log_one_minus_z = -np.logaddexp(0, log_odds)
            slope = 1 - d * np.exp(log_z)
            log_odds = (
                log_odds - (log_z + (d - 1) * log_one_minus_z - log_target) / slope
            )
        mean = -np.expm1(d * log_one_minus_z) * table_weight / d
        mean_minus_variance = np.maximum(
            extra_customers * np.exp(log_one_minus_z) / slope, mean * 1e-6
        )
        trials = np.ceil(np.maximum(mean**2 / mean_minus_variance, mean))
        return np.minimum(
            rng.binomial(trials.astype(np.int64), mean / trials), extra_customers
        )
