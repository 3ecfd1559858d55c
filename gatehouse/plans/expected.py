"""What each plan should return, stated a second time in plain SQL for DuckDB. The tests compare the two.

There is one file for each plan in ``sql``, and shared steps lie in ``sql/steps``. A statement that
reads from another by its file name gets it prepended as a common table expression.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_RELATION = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def build_standalone_sql(statement: str) -> str:
    """Make a statement run over the input tables alone, by prepending all that it reads from."""
    files = {file.stem: file for file in SQL_FOLDER.rglob("*.sql")}
    steps: dict[str, str] = {}

    def include(text: str) -> None:
        for name in _RELATION.findall(text):
            if name in files and name not in steps:
                step = files[name].read_text(encoding="utf-8")
                include(step)
                steps[name] = step

    include(statement)
    definitions = ",\n".join(
        f"{name} AS (\n{text}\n)"
        for name, text in {**steps, "expected": statement}.items()
    )
    return f"WITH {definitions}\nSELECT * FROM expected"


def load_expected_sql(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """The standalone statement of each file in a folder, by name."""
    return {
        file.stem: build_standalone_sql(file.read_text(encoding="utf-8"))
        for file in sorted(folder.glob("*.sql"))
    }
