"""Regression models: preprocessing, fitting, tuning, evaluation, explanation and persistence."""
