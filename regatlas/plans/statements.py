"""DuckDB SQL reference implementations used to verify the Spark queries. They are not designed to scale.

Each file in `sql` contains one SELECT. A first line such as `-- uses: forward_fill, array_specs` declares
the other files it reads as tables. The `$address(x)` and `$reset(x)` macros parse a cell as a number.
"""

import re
from importlib.resources import files

_DIGITS_TO_NUMBER = """list_reduce(
    list_transform(string_split(lower({digits}), ''), lambda d: CAST(strpos('0123456789abcdef', d) - 1 AS HUGEINT)),
    lambda total, d: least(total * {base} + d, {limit}))"""


def build_query_sql(name: str) -> str:
    """Build self-contained SQL for a query, with dependencies as CTEs. Store tables are referenced by name."""
    cte_bodies: dict[str, str] = {}
    _collect_sql_bodies(name, cte_bodies)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})"
        for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_sql_bodies(name: str, cte_bodies: dict[str, str]) -> None:
    if name in cte_bodies:
        return
    sql = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    if uses_match := re.match(r"-- uses: (.*)", sql):
        for dependency in uses_match[1].split(", "):
            _collect_sql_bodies(dependency, cte_bodies)
    sql = re.sub(
        r"\$address\(([\w.]+)\)",
        lambda match: _parse_number_sql(match[1], "0[xX]", 2**63),
        sql,
    )
    cte_bodies[name] = re.sub(
        r"\$reset\(([\w.]+)\)",
        lambda match: _parse_number_sql(match[1], "0[xX]|[0-9]*''[hH]", 2**64),
        sql,
    )


def _parse_number_sql(column: str, hex_prefix: str, limit: int) -> str:
    cleaned = f"trim(replace({column}, '_', ''), ' ')"
    parse_exprs = (
        _DIGITS_TO_NUMBER.format(
            digits=f"nullif(regexp_extract({cleaned}, '^{pattern}$', 1), '')",
            base=base,
            limit=limit,
        )
        for pattern, base in (("([0-9]+)", 10), (f"(?:{hex_prefix})([0-9a-fA-F]+)", 16))
    )
    return f"nullif(coalesce({', '.join(parse_exprs)}), {limit})"
