"""Reference implementations of the queries in DuckDB SQL, used to compute expected results.

Each file in kinfold/queries/sql is one SELECT over raw tables and other files, referenced by name
as tables. `@name(argument)` expands to macros/name.sql with the argument substituted for `$x`.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib import resources

_SQL_DIR = resources.files("kinfold.queries") / "sql"
_MACRO_CALL_PATTERN = re.compile(r"@(\w+)\(")


@cache
def names() -> frozenset[str]:
    """Return the names of all reference queries."""
    return frozenset(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def sql(name: str) -> str:
    """Build a self-contained query over the raw tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{select(cte_name)})"
        for cte_name in resolve_lineage(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def select(name: str) -> str:
    """Return a query's SELECT with macros expanded. Running it requires its dependencies to exist."""
    return _expand_macros((_SQL_DIR / f"{name}.sql").read_text("utf-8"))


def resolve_lineage(name: str) -> list[str]:
    """Return a query's dependencies in topological order, followed by the query itself."""
    dependencies, pending = {}, [name]
    while pending:
        query = pending.pop()
        if query not in dependencies:
            dependencies[query] = sorted(
                names() & set(re.findall(r"(?:FROM|JOIN) (\w+)", select(query)))
            )
            pending += dependencies[query]
    return list(TopologicalSorter(dependencies).static_order())


def _expand_macros(text: str) -> str:
    while call := _MACRO_CALL_PATTERN.search(text):
        end, depth = call.end(), 1
        while depth:
            depth += {"(": 1, ")": -1}.get(text[end], 0)
            end += 1
        body = (_SQL_DIR / "macros" / f"{call[1]}.sql").read_text("utf-8").strip()
        argument = text[call.end() : end - 1]
        text = (
            f"{text[: call.start()]}({body.replace('$x', f'({argument})')}){text[end:]}"
        )
    return text
