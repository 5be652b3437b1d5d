"""Preparing text corpora for language-model training: tokenizing, filtering,
de-duplicating, searching and mixing documents at cluster scale.

Each module holds one operator on DataFrames; :mod:`docshift.llm.jobs` applies them to
the tables of a folder.
"""
