"""Preparation of text corpora for language-model training.

Every module holds one operator over DataFrames of documents or web pages and
the job that applies it to the stored tables. Nothing else in the package
imports this subpackage.
"""
