"""Predefined queries: each takes a SparkSession and a raw table directory and returns a DataFrame.

Each query builds only the models it needs from the raw tables and shares no state with other calls.
Queries that write tables or files accept `output_dir`, which defaults to scratch space.
Date-dependent queries accept `as_of`.
"""
