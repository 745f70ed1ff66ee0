"""Brute-force DuckDB SQL reference implementations of some corpus jobs, used to document and validate them."""

from importlib.resources import files


def load_sql(job: str) -> str:
    return files(__name__).joinpath(f"{job}.sql").read_text("utf-8")
