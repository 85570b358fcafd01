"""DataFrame operators of the study, each a function from DataFrames to a DataFrame."""
