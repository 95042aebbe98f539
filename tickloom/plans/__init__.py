"""Batch jobs that combine operators and models and write their output to a warehouse."""
