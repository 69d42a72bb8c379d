"""Complete jobs: each reads a folder of Parquet tables and returns a DataFrame.

Beside the job modules lie ``<name>.sql`` files: plain SQL (DuckDB dialect)
stating what a job returns over the same tables, used by the test suite to
check the Spark plans.  ``@other@`` inside a file stands for the text of
``other.sql``, so shared steps are written once.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"@([a-z0-9_]+)@")


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` with its includes expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), body).strip()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
