"""Generic relational operators: DataFrames in, DataFrames out."""
