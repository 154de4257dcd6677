"""Reference implementations of the jobs in plain DuckDB SQL, used by tests to verify results.

Each file is named after its job and reads the dataset's tables as views with the same names. The
SQL favours readability over scalability. A `{{name}}` placeholder expands to the statement in
`name.sql`.
"""

import re
from pathlib import Path


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load the SQL in this package and `extra_dirs`, keyed by name, with placeholders expanded."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    }

    def render(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"({render(match[1])})", templates[name]
        )

    return {name: render(name) for name in templates}
