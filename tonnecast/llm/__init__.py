"""Preparation of text corpora for training language models.

Each module holds one operator (a function from DataFrames to a DataFrame with
its real outputs) and a thin job ``job(spark, data_dir)`` that applies it to the
whole ``documents``, ``pages`` or ``conversations`` table and reports one row
per input row. Nothing outside this subpackage depends on it.
"""
