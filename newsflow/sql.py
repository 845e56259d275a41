"""Independent DuckDB reference SQL for validating query results.

Each statement is a `.sql` file next to its query's code. A `${name}` placeholder expands to the
statement of that name as a subquery, so shared definitions are written once.
"""

from pathlib import Path
from string import Template

PACKAGE_FOLDER = Path(__file__).parent


def load_statement(name: str, *extra_folders: Path) -> str:
    """Load statement `name` with placeholders expanded, ready to run on the input tables."""
    for folder in (*extra_folders, PACKAGE_FOLDER):
        for path in folder.rglob(f"{name}.sql"):
            template = Template(path.read_text(encoding="utf-8"))
            subqueries = {
                identifier: f"(\n{load_statement(identifier, *extra_folders)})"
                for identifier in template.get_identifiers()
            }
            return template.safe_substitute(subqueries)
    raise LookupError(f"no SQL statement is named {name!r}")


def list_statement_names(*extra_folders: Path) -> set[str]:
    """Return the names of all statements, including shared definitions."""
    folders = (*extra_folders, PACKAGE_FOLDER)
    return {path.stem for folder in folders for path in folder.rglob("*.sql")}
