"""DuckDB reference queries that compute the plans' results from the input tables, independently of Spark."""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the query in ``sql/<name>.sql`` and expand its placeholders."""
    return expand_sql(
        files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named query as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)
