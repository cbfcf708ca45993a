"""Classifiers on top of the rule-based score, trained and applied with Spark ML."""
