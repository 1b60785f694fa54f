"""Preparation of text and vector tables for language-model training, on Spark.

Each module holds one operator that takes and returns DataFrames; `queries`
applies them to whole stored tables.
"""
