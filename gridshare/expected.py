"""DuckDB SQL that states what a query returns, kept beside the query's code.

Each ``<name>.sql`` file reads the input tables registered as views under
their own names.  Tests run it next to the Spark job and compare results.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("gridshare.plans", "gridshare.streaming")


def _files():
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                yield entry.name[:-4], entry


def expected_sql(name: str) -> str:
    for found, entry in _files():
        if found == name:
            return entry.read_text()
    raise KeyError(name)


def expected_sql_names() -> list[str]:
    return sorted(name for name, _ in _files())
