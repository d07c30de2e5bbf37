"""Operators that turn a crawled corpus into training data for language models.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of input tables.
"""
