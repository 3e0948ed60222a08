"""Utilities that keep jobs balanced and restartable on skewed data."""
