"""Load the reference DuckDB SQL that defines each query's expected result.

The files are in the ``sql`` folder of each query's package, and tests compare the queries against
them. A ``-- include: <package>/<name>`` directive inlines another SQL file.
"""

import re
from importlib.resources import files


def load_sql(package: str, name: str) -> str:
    """Read ``<package>/sql/<name>.sql`` and expand its includes."""
    return expand_includes(
        files("ordermill").joinpath(package, "sql", f"{name}.sql").read_text()
    )


def expand_includes(sql: str) -> str:
    """Replace each include directive with the contents of the referenced file."""
    return re.sub(
        r"-- include: (\w+)/(\w+)", lambda match: load_sql(*match.groups()), sql
    )
