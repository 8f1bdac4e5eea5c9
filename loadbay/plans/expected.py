"""Independent DuckDB reference queries that compute the plans' expected results from the dataset's tables.

``sql/<plan>.sql`` is the query for one plan. It may reference the CTEs in ``sql/shared``, which are prepended to it.
"""

import re
from importlib.resources import files

SQL_FOLDER = files(__package__) / "sql"

# In dependency order: each CTE may reference those before it.
SHARED_CTES = (
    "jobs",
    "candidates",
    "layout_rows",
    "usable_layouts",
    "cut_records",
    "roster_records",
    "roster_members",
    "billing_records",
    "billing_accounts",
    "split_lines",
    "headers",
    "text_records",
    "typed_records",
    "sales_file_rows",
    "backlog_rows",
    "base_rows",
    "staging_rows",
    "logs",
    "entries",
)


def with_shared_ctes(query: str) -> str:
    """Make a query self-contained by prepending the shared CTEs it depends on."""
    ctes: list[str] = []
    for name in reversed(SHARED_CTES):
        if any(re.search(rf"(FROM|JOIN) {name}\b", sql) for sql in (query, *ctes)):
            ctes.insert(
                0,
                f"{name} AS (\n{(SQL_FOLDER / 'shared' / f'{name}.sql').read_text()})",
            )
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})" if ctes else query
    )


def expected_sql() -> dict[str, str]:
    """Return the complete reference query for every plan expressible in SQL, keyed by plan name."""
    paths = sorted(
        (path for path in SQL_FOLDER.iterdir() if path.name.endswith(".sql")),
        key=lambda path: path.name,
    )
    return {
        path.name.removesuffix(".sql"): with_shared_ctes(path.read_text())
        for path in paths
    }
