"""Set-based table operators. Every function takes DataFrames (and column names) and returns a DataFrame."""
