"""Flow-metric operators: each a function from event (or metric) DataFrames to a DataFrame."""
