"""Preparation of text corpora for training language models.

Each module holds one operator: a function from DataFrame to DataFrame with its
parameters as arguments.  ``queries`` applies them to the tables ``documents``,
``benchmark``, ``labels`` and ``conversations``.
"""
