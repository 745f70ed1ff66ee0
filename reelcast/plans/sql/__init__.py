"""DuckDB SQL reference implementations of some jobs over the input tables, used to document and verify them."""

from importlib.resources import files


def build_statement(job: str) -> str:
    """Return the full SQL statement for a job: the shared steps followed by the job's query."""
    return "\n".join(
        files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
        for name in ("shared_steps", job)
    )
