"""The staging views and the star schema, as pure functions from DataFrames to DataFrames."""
