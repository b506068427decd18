"""Reference SQL defining each job's expected output, in DuckDB's dialect and not tuned for scale.

Each definition is a file in the ``sql`` directory next to the job's code. Jobs never run it; tests
compare job output against it. ``${name}`` includes another definition as a subquery or expression.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def is_defined(name: str) -> bool:
    """Return whether ``name`` has a SQL definition; estimates and ML models have none."""
    return name in _FILES


def expand_includes(sql: str) -> str:
    """Recursively replace each ``${name}`` placeholder with its SQL definition."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{sql_definition(match[1])})", sql)


def sql_definition(name: str) -> str:
    """Return the named definition as a self-contained statement over the raw sources."""
    return expand_includes(_FILES[name].read_text(encoding="utf-8"))
