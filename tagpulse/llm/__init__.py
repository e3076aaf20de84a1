"""Preparation of text for training language models, as Spark jobs."""
