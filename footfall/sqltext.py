"""Reference SQL that defines the expected result of each query.

Each package stores its statements in its ``sql`` directory. They are written for DuckDB and favor
clarity over scalability. The tests compare the Spark jobs' output against their results.
"""

import re
from importlib import resources

_INCLUDE = re.compile(r"\$\{([\w/]+)\}")


def read_sql(name: str) -> str:
    """Read the statement ``package/name``, such as ``marts/dim_users``, and expand its includes."""
    package, statement = name.split("/")
    file = resources.files(f"footfall.{package}") / "sql" / f"{statement}.sql"
    return expand_sql(file.read_text(encoding="utf-8").strip())


def expand_sql(sql: str) -> str:
    """Replace each ``${package/name}`` placeholder in ``sql`` with the referenced statement."""
    return _INCLUDE.sub(lambda match: read_sql(match[1]), sql)
