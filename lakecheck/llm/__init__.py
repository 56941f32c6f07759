"""Operators for preparing language-model training data.

Each module holds one operator that takes DataFrames and returns a DataFrame (or a
column expression); :mod:`lakecheck.llm.jobs` applies them to a folder of tables.
"""
