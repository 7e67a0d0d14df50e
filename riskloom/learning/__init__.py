"""Iterative machine learning: clustering, classifier training and tuning, and model persistence."""
