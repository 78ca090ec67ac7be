"""Preparing text for language-model training: cleaning, deduplication, scoring and packing.

Each module holds one operation as functions over DataFrames; ``queries``
applies them to the tables of a data folder.
"""
