"""Operators that clean, score and pack text corpora for training language models."""
