"""DuckDB reference SQL for the reports whose result SQL can state exactly.

Each ``<query>.sql`` file beside the query code (in ``plans`` and
``streaming``) computes, over the input tables registered as views under
their own names, what the Spark query of the same name returns. The tests run
both and compare the results.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("quillspark.plans", "quillspark.streaming")


def _files():
    for pkg in PACKAGES:
        for p in resources.files(pkg).iterdir():
            if p.name.endswith(".sql"):
                yield p


def reference_sql(name: str) -> str:
    for p in _files():
        if p.name == f"{name}.sql":
            return p.read_text()
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    return sorted(p.name[: -len(".sql")] for p in _files())
