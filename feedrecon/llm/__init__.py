"""Operations on text corpora for training data.

Each module holds one operation on DataFrames, and a job that applies it to the
tables of a folder. Nothing else in the library imports this package.
"""
