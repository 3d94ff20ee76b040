"""Reference DuckDB SQL for the exact corpus queries. It compares all pairs, so use it on small tables only."""

from importlib.resources import files


def get_statement(name: str) -> str:
    """Return the SQL statement for the named query."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
