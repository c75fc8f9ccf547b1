"""Column names for intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_names(docs: DataFrame, *wanted: str) -> list[str]:
    """The ``wanted`` names, with underscores in front where ``docs`` has a column of that name."""
    taken = {name.lower() for name in docs.columns}
    found = []
    for name in wanted:
        while name.lower() in taken:
            name = "_" + name
        found.append(name)
    return found
