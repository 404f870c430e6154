"""Preparation of language-model training data: filters, de-duplication, search, tokens, packing.

Each module holds one operator as functions over DataFrames, followed by a thin job
``job(spark, folder)`` that applies it to a stored table.
"""
