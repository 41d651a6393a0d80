"""Reference SQL definitions of job results.

Most jobs have a DuckDB query in the ``sql`` directory next to their code. It defines the expected
output without optimising for scale, and the tests compare the job against it. In a definition,
``${name}`` expands to another definition as a subquery, and source tables are referenced by name.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def load_definition(name: str) -> str:
    """Load the named query, recursively inlining the definitions it references."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_definition(match[1])})",
        path.read_text(encoding="utf-8"),
    )
