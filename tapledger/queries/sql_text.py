"""Load the DuckDB SQL files stored alongside the query modules."""

from __future__ import annotations

import re
from pathlib import Path

LIBRARY_SQL_DIR = Path(__file__).parent

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


class SqlFiles:
    """Registry of the ``.sql`` files in the given folders' immediate subdirectories, keyed by file stem.

    A ``-- uses: a, b`` line declares other statements as CTE dependencies. A ``{{a}}`` placeholder
    inlines another statement, whose table references then resolve in the enclosing scope.
    """

    def __init__(self, *folders: Path):
        paths = (path for folder in folders for path in folder.glob("*/*.sql"))
        self._texts = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build the full SQL statement with its dependencies as CTEs. It expects views named after the input tables."""
        ctes = (
            f"{cte_name} AS MATERIALIZED (\n{self._body(cte_name)})"
            for cte_name in (*self._prerequisites(name), name)
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    def _body(self, name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: self._body(match[1]), self._texts[name]
        )

    def _prerequisites(self, name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(self._texts[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                cte_name
                for dep in direct_deps
                for cte_name in (*self._prerequisites(dep), dep)
            )
        )
