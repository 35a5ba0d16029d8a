"""Incremental versions of the review jobs that keep results current as records arrive."""
