"""Batch jobs that take DataFrames and options and commit their output to a store."""
