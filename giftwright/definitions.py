"""Reference SQL definitions of the models and reports, for DuckDB.

Each ``sql/<name>.sql`` file defines one result, favoring clarity over scalability. The tests
validate the Spark jobs against them. A file may select from the raw tables and from other files by
name, and may use these macros:

* ``READ_TIME(x)``, ``READ_INTEGER(x)`` and ``READ_FLAG(x)`` parse the exports' string columns.
* ``REBUILD(name)`` inlines that definition using the enclosing ``run_date`` and ``counted_gifts``.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path

SQL_PARSE_MACROS = {
    "TIME": r"""CASE WHEN trim({x}, ' ') >= '0001' AND regexp_full_match(trim({x}, ' '),
            '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?'
            || '(Z| UTC|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?')
        THEN try_cast(regexp_replace(trim({x}, ' '), '(Z| UTC|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - to_minutes(CASE WHEN regexp_matches({x}, '[+-]\d\d:\d\d *$')
                THEN if(trim({x}, ' ')[-6] = '-', -1, 1)
                    * (60 * trim({x}, ' ')[-5:-4]::INT + trim({x}, ' ')[-2:]::INT)
                ELSE 0 END)
        END""",
    "INTEGER": r"""CASE WHEN regexp_full_match({x}, ' *[+-]?\d+ *')
        THEN try_cast(trim({x}, ' ') AS BIGINT) END""",
    "FLAG": "CASE lower(trim({x}, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END",
}
_CALLER_PROVIDED_TABLES = ("run_date", "counted_gifts")


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_find_sql_files())


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the raw tables for the named definition."""
    return prepend_dependencies(f"SELECT * FROM {name}")


def prepend_dependencies(statement: str, provided: Collection[str] = ()) -> str:
    """Prepend a statement's dependencies as CTEs, skipping those in ``provided``."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        table_names = re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)
        for name in [
            *table_names,
            *(_CALLER_PROVIDED_TABLES if "REBUILD(" in sql else ()),
        ]:
            if name in _find_sql_files() and name not in ctes and name not in provided:
                body = _find_sql_files()[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = _expand_macros(body)

    collect_dependencies(statement)
    if not ctes:
        return _expand_macros(statement)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{_expand_macros(statement)}\n)"


def _expand_macros(sql: str) -> str:
    sql = re.sub(
        r"READ_(\w+)\((\w+)\)", lambda m: SQL_PARSE_MACROS[m[1]].format(x=m[2]), sql
    )
    return re.sub(
        r"REBUILD\((\w+)\)",
        lambda m: f"({prepend_dependencies(f'SELECT * FROM {m[1]}', _CALLER_PROVIDED_TABLES)})",
        sql,
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
