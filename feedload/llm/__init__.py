"""Operations on text corpora for language-model training data.

Every operator takes and returns DataFrames.  ``jobs`` holds the runnable
queries over a folder of Parquet tables.
"""
