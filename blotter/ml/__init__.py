"""Tuning, training, persistence, evaluation and inference for the boosted-tree daily count model."""
