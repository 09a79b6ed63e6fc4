"""DataFrame operators of the trade pipeline.

Each operator is a plain function from DataFrames to a DataFrame, built from
Spark's relational operators, so it serves batch jobs and micro-batches alike.
"""
