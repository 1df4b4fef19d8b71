"""Reports, grouped by business area; each returns a lazy DataFrame.

Beside the report modules lie ``<report>.sql`` files: reference SQL over the
raw tables, written from each report's rules independently of the Spark
code.  The test suite runs them in DuckDB and compares results.  Shared
definitions are ``-- include: <name>`` fragments.
"""

from __future__ import annotations

from importlib import resources

from fleetwise.functions.times import DEFAULT_AS_OF


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str, as_of: str = DEFAULT_AS_OF) -> str:
    """The reference SQL of report ``name`` with its shared definitions inlined."""
    includes: list[str] = []
    body: list[str] = []
    for line in _text(name).splitlines():
        if line.startswith("-- include: "):
            fragment = _text(line[len("-- include: "):].strip())
            includes.append("\n".join(x for x in fragment.splitlines() if not x.startswith("--")))
        else:
            body.append(line)
    sql = "\n".join(body)
    if includes:
        # A report that begins with a comma adds definitions of its own.
        sql = "WITH " + ",\n".join(includes) + "\n" + sql
    return sql.replace("{as_of_date}", as_of[:10]).replace("{as_of}", as_of)


def has_reference_sql(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
