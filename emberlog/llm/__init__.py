"""Preparing training data for language models: whole-corpus Spark jobs."""
