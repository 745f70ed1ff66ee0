"""Naive row-by-row reference implementations, written without Spark, used to verify the Spark jobs."""
