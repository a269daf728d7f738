"""Operators that clean, measure and pack text for language-model training."""
