"""Finding and redacting personal data by weak supervision, in SQL functions only.

``finders`` proposes candidate spans, ``labelers`` lets patterns, word lists and context vote on
them, ``learning`` turns the votes of a whole corpus into a classifier, and ``spans`` applies it.
"""
