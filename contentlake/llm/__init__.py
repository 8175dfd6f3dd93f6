"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames and, at its end, the job that
applies it to the tables of a folder. Operators read only the columns they
name, so further columns of any name do no harm.
"""
