"""Operators for preparing language-model training data, as Spark jobs over a ``documents`` table.

Every operator takes DataFrames and returns a DataFrame; ``queries`` holds the named jobs that
apply them to the tables of a folder."""
