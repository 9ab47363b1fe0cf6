"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)``.

Queries never modify their input. Load and merge queries run their job against a copy in the
checkpoint directory and return the stored result. Queries expressible in plain SQL have a
DuckDB equivalent of the same name in their package, and the tests compare the two.
"""

import re
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from daybook.session import eager_shuffle_cleanup
from daybook.sources.scratch import create_scratch_folder
from daybook.sources.tables import read_table

# Default as-of date for queries.
TODAY = date(2020, 3, 16)

# Holdout cutoff: models are trained on activities before this date and applied to the rest.
HELD_OUT_FROM = date(2020, 1, 1)


def sql_versions() -> dict[str, str]:
    """Return the available DuckDB statements by query name. They read views named after the tables.

    A SQL file may select from another by name. Files prefixed with ``_`` are only used as CTEs.
    """
    sql_texts = {
        file.stem: file.read_text("utf-8")
        for file in Path(__file__).parent.glob("*/*.sql")
    }

    def resolve_ctes(name: str) -> list[str]:
        sources = re.findall(r"(?:FROM|JOIN) (\w+)", sql_texts[name])
        return [
            cte
            for source in sources
            if source in sql_texts
            for cte in resolve_ctes(source)
        ] + [name]

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_texts[cte]})"
            for cte in dict.fromkeys(resolve_ctes(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {
        name: build_statement(name)
        for name in sorted(sql_texts)
        if not name.startswith("_")
    }
