"""Reference implementations of the queries in plain DuckDB SQL, used to test the Spark plans.

The statements favour readability over scalability. They expect each table to be registered as a
view of the same name, and share the macros in ``_terms.sql``.
"""

from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    filenames = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in filenames
        if name.endswith(".sql") and not name.startswith("_")
    )


def load_query_sql(name: str) -> str:
    """Return a query's SQL with the shared macros prepended."""
    return "\n".join(
        files(__name__).joinpath(f"{stem}.sql").read_text("utf-8")
        for stem in ("_terms", name)
    )
