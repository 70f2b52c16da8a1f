"""Pipelines that compose the operators into the feature tables."""
