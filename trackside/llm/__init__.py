"""Preparing text for language-model training: cleaning, deduplicating, scoring and mixing documents.

Every module holds one operator over DataFrames; :mod:`trackside.llm.queries`
applies them to a data folder. Nothing outside this package imports it.
"""
