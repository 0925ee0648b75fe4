"""DataFrame -> DataFrame operators: match reports, checks and goal analytics."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the operator `name` returns, kept beside its code.

    The text reads the tables by their names (match_results, goal_archive, ...)
    and serves as an independent check of the Spark plan in the tests.
    """
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
