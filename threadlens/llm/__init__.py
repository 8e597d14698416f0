"""Operators that prepare text corpora for language-model training.

Every operator takes and returns Spark DataFrames; ``queries`` applies each of them to the corpus
tables with production parameters. Nothing else in the library imports this package.
"""
