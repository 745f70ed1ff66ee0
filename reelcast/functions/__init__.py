"""Row-level expressions: each function maps Spark columns to a column and runs in the JVM."""
