"""Reference DuckDB SQL for the queries, loaded from the adjacent `sql` directory.

The SQL favours readability over performance. Tests validate each query's results against it.
In a SQL file, `${name}` expands to another query's SQL or to a shared fragment in `sql/parts`.
"""

from pathlib import Path
from string import Template

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("sql/*/*.sql")}


def get_query_sql(name: str) -> str:
    """Return a query's fully expanded SQL, which expects views named after the input tables."""
    template = Template(SQL_FILES[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: get_query_sql(ref) for ref in template.get_identifiers()}
    )
