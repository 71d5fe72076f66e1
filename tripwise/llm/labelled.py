"""Bounded samples of labelled texts, and a logistic calibration of scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.operators.tables import smallest_by_hash
from tripwise.session import ship_by_value

ship_by_value(__name__)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int, usable: Column | None = None, seed: int = 1) -> DataFrame:
    """Up to ``per_class`` texts (doc_id, text, label) of either class 0 and 1, chosen by a hash of doc_id.

    The chosen ids are few, so they are sent to the documents, which need no
    shuffle.  ``usable`` restricts the labels; null labels and null texts are
    left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    known = known if usable is None else known.where(usable)
    chosen = smallest_by_hash(known.where("label = 0"), "doc_id", per_class, seed).unionByName(smallest_by_hash(known.where("label = 1"), "doc_id", per_class, seed))
    return documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")


class Calibration:
    """Logistic regression on standardised features, their squares and products."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, weights: np.ndarray, quadratic: bool = True, ridge: float = 0.1):
        self.quadratic = quadratic
        self.mean = features.mean(0)
        self.spread = features.std(0) + 1e-9
        x = self._terms(features)
        self.factors = np.zeros(x.shape[1])
        for _ in range(50):
            p = self._logistic(x @ self.factors)
            slope = x.T @ (weights * (labels - p)) - ridge * self.factors
            curve = (x * (weights * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(slope))
            step = np.linalg.solve(curve, slope)
            self.factors += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
            if np.abs(step).max() < 1e-8:
                break

    @staticmethod
    def _logistic(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    def _terms(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.spread, -6, 6)
        n = z.shape[1]
        products = [z[:, i] * z[:, j] for i in range(n) for j in range(i, n)] if self.quadratic else []
        return np.stack([np.ones(len(z)), *z.T, *products], 1)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        """Probabilities of class 1."""
        return self._logistic(self._terms(features) @ self.factors)
