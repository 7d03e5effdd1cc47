"""End-to-end pipelines that take DataFrames and write their results to an output folder."""
