"""Operators for preparing language-model training text with Spark.

Each module holds one operator with a general interface and the query that
applies it to a whole input table. Nothing outside this package imports it.
"""
