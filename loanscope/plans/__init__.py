"""The risk reports, grouped by subject; each is a function of DataFrames."""
