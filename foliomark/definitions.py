"""Reference SQL definitions for the built-in queries.

Each package stores its definitions in its ``sql`` directory. They use the DuckDB dialect, read the input
tables and assume default settings. They favour simplicity over scalability, and the tests validate the
Spark implementations against them. A ``{{name}}`` placeholder expands to the named definition as a subquery.
"""

import re
from pathlib import Path


def load_sql_definitions() -> dict[str, str]:
    """Return all SQL definitions by name, with placeholders expanded."""
    templates = {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in templates}
