"""Discovery of jobs and their reference SQL queries."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from venueloom import plans, streaming

Job = Callable[..., DataFrame]

# A `{{ name }}` placeholder expands to the query in `name.sql`, inlined as a subquery.
_SQL_REF_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


def all_jobs() -> dict[str, Job]:
    """Find the functions in `plans` and `streaming` that take `spark` and `source_dir` first."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "source_dir",
                ]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def get_reference_sql(name: str) -> str:
    """Return a self-contained DuckDB query over the input tables, written for clarity, not speed."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return _SQL_REF_PATTERN.sub(
        lambda match: f"(\n{get_reference_sql(match[1])})", template
    )


def get_reference_sql_by_job() -> dict[str, str]:
    """Return the reference query for each job whose full result can be expressed in SQL."""
    return {
        name: get_reference_sql(name)
        for name in sorted(all_jobs().keys() & _find_sql_files().keys())
    }
