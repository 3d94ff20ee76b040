"""Reference DuckDB SQL for each exact job. The tests compare job output against these statements.

The statements compare every pair of games and are only suitable for small tables. A file's ``-- uses:`` line lists
the statements it depends on as CTEs, and a ``$name`` placeholder expands to a complete statement.
"""

import re
from importlib.resources import files
from string import Template

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return the names of all statements, including helpers used only by other statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        template = Template(
            files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        )
        for dependency in (
            dependency
            for line in _USES_PATTERN.findall(template.template)
            for dependency in line.split(", ")
        ):
            add_cte(dependency)
        ctes.setdefault(
            cte_name,
            template.safe_substitute(
                {
                    placeholder: build_statement(placeholder)
                    for placeholder in template.get_identifiers()
                }
            ),
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
