"""Reference SQL for the expected query results, written independently of the DataFrame code.

Each package's ``sql`` directory holds one DuckDB ``SELECT`` per file over the raw tables, and the
tests compare query output against them. Three directives avoid duplication between files:

* a ``-- uses: a, b`` line exposes the results of other files as tables;
* ``{rerun: a with b=c}`` expands to statement ``a`` with its input ``b`` replaced by table ``c``;
* ``{ratio: x / y}`` and ``{percent: x / y}`` expand to the exact quotient rounded to two decimals.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_RERUN_PATTERN = re.compile(r"\{rerun: (\w+)\s+with ([^}]+)\}")
_QUOTIENT_PATTERN = re.compile(r"\{(ratio|percent): (.+?) / (.+?)\}")


@cache
def sql_files() -> dict[str, Path]:
    """Map each result name to its SQL file."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_expected_sql(name: str, **input_overrides: str) -> str:
    """Build a self-contained statement for the named result, with its dependencies as CTEs."""
    statements, dependencies = {}, {}
    pending = [name]
    while pending:
        cte_name = pending.pop()
        if cte_name in input_overrides:
            statements[cte_name], dependencies[cte_name] = (
                f"SELECT * FROM {input_overrides[cte_name]}",
                [],
            )
        elif cte_name not in statements:
            statements[cte_name] = sql_files()[cte_name].read_text(encoding="utf-8")
            dependencies[cte_name] = [
                dep
                for line in _USES_PATTERN.findall(statements[cte_name])
                for dep in line.split(", ")
            ]
            pending.extend(dependencies[cte_name])
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return _RERUN_PATTERN.sub(
        _expand_rerun,
        _QUOTIENT_PATTERN.sub(_expand_quotient, f"WITH {ctes}\nSELECT * FROM {name}"),
    )


def _expand_rerun(match: re.Match) -> str:
    name, inputs = match.groups()
    input_overrides = dict(re.findall(r"(\w+)=(\w+)", inputs))
    return f"({build_expected_sql(name, **input_overrides)})"


def _expand_quotient(match: re.Match) -> str:
    kind, numerator, denominator = match.groups()
    dividend = f"(({numerator}) * {10_000 if kind == 'percent' else 100})::HUGEINT"
    divisor = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    hundredths = f"(200 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    return f"(sign({dividend}) * sign({divisor}) * ({hundredths}))::DOUBLE / 100"
