"""Logical plans: the star-schema transforms, dashboard reports, audits and activity
analytics, each a function from DataFrames to a DataFrame."""
