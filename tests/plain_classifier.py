"""Brute-force reference classifier: dense TF-IDF in plain Python, fitted by accelerated gradient descent."""

import re
from collections import Counter

import numpy as np

LOSS_WEIGHT = 5
MIN_DOC_FREQUENCY = {"word": 2, "char": 3}


def prepare_message(message: str | None) -> str:
    return (message or "").replace("\\n", "\n").replace("\n", " ").strip()[:600]


def count_terms(text: str) -> Counter:
    words = re.findall(r"\w\w+", text.lower())
    padded_tokens = [f" {token} " for token in text.lower().split()]
    return Counter(
        [
            ("word", term)
            for term in words + [" ".join(bigram) for bigram in zip(words, words[1:])]
        ]
        + [
            ("char", token[i : i + n])
            for token in padded_tokens
            for n in (3, 4, 5)
            for i in range(len(token) - n + 1)
        ]
    )


class ReferenceClassifier:
    def __init__(self, texts: list[str], labels: list[str]):
        doc_freq = Counter(term for text in texts for term in count_terms(text))
        frequent_terms = sorted(
            term for term in doc_freq if doc_freq[term] >= MIN_DOC_FREQUENCY[term[0]]
        )
        self.terms = [
            term
            for block in MIN_DOC_FREQUENCY
            for term in frequent_terms
            if term[0] == block
        ]
        self.idf = (
            np.log(
                (1 + len(texts))
                / (1 + np.array([doc_freq[term] for term in self.terms]))
            )
            + 1
        )
        self.labels = sorted(set(labels))
        self.matrix = self.features(texts)
        self.truth = np.equal.outer(labels, self.labels)
        self.coefficients, self.intercepts = self._fit()

    def features(self, texts: list[str]) -> np.ndarray:
        term_index = {term: i for i, term in enumerate(self.terms)}
        matrix = np.zeros((len(texts), len(self.terms)))
        for row, text in zip(matrix, texts):
            for term, tf in count_terms(text).items():
                if term in term_index:
                    row[term_index[term]] = (1 + np.log(tf)) * self.idf[
                        term_index[term]
                    ]
        for block in np.hsplit(matrix, [sum(term[0] == "word" for term in self.terms)]):
            block /= np.maximum(np.linalg.norm(block, axis=1, keepdims=True), 1e-300)
        return matrix

    def predict(self, texts: list[str]) -> list[str]:
        scores = self.features(texts) @ self.coefficients + self.intercepts
        return [self.labels[label_index] for label_index in scores.argmax(axis=1)]

    def objective(self, coefficients: np.ndarray, intercepts: np.ndarray) -> float:
        scores = self.matrix @ coefficients + intercepts
        cross_entropy = np.logaddexp.reduce(scores, axis=1) - scores[self.truth]
        return LOSS_WEIGHT * cross_entropy.sum() + (coefficients**2).sum() / 2

    def _fit(self) -> tuple[np.ndarray, np.ndarray]:
        """Run gradient descent to convergence in the span of the centred training rows, which contains the optimum."""
        mean = self.matrix.mean(axis=0)
        centred = self.matrix - mean
        eigenvalues, left_vectors = np.linalg.eigh(centred @ centred.T)
        left_vectors = left_vectors[:, eigenvalues > 1e-9]
        singular_values = np.sqrt(eigenvalues[eigenvalues > 1e-9])
        reduced = np.column_stack(
            [left_vectors * singular_values, np.ones(len(left_vectors))]
        )
        penalty_mask = np.append(np.ones(len(singular_values)), 0)[:, None]
        step_size = 1 / (
            LOSS_WEIGHT / 2 * (reduced**2).sum(axis=0)[:, None] + penalty_mask
        )
        weights = lookahead = np.zeros((reduced.shape[1], len(self.labels)))
        while True:
            exp_scores = np.exp(reduced @ lookahead)
            residuals = exp_scores / exp_scores.sum(axis=1, keepdims=True) - self.truth
            gradient = LOSS_WEIGHT * reduced.T @ residuals + penalty_mask * lookahead
            if np.abs(gradient).max() < 1e-6:
                coefficients = centred.T @ (
                    left_vectors / singular_values @ lookahead[:-1]
                )
                return coefficients, lookahead[-1] - mean @ coefficients
            weights, previous_weights = lookahead - step_size * gradient, weights
            lookahead = weights + 0.85 * (weights - previous_weights)
