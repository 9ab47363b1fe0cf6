"""Small synthetic corpora with edge-case rows that commonly break operators."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from daybook.llm.tables import SCHEMAS
from tests.support import assert_same_rows, make_df

DOC_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_DOCS = [
    (101, None),
    (102, ""),
    (103, " \t\r\n\n"),
    (104, "Word"),
    (None, "A text without an id."),
    (None, "Another text without an id."),
    (None, None),
    (105, "This row is there twice."),
    (105, "This row is there twice."),
    (106, "One id with two texts."),
    (106, "Two texts with one id."),
    (-7, "Ünïcödé İ ẞ 漢字 🙂 e\u0301 \u00a0 ▁ \x00 end"),
    (2**62, "12345 !!! ..."),
]

# Column names that operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = "doc _doc _found _fields _copy_no _digest _place _score row start key count a.b".split()


def random_text(seed, num_words):
    """Generate ``num_words`` words of random lowercase letters."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_documents_df(spark, rows):
    return make_df(spark, rows, DOC_SCHEMA)


def with_colliding_columns(df):
    """Add the ``COLLIDING_COLUMNS``, each with its own name as its value."""
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(rows):
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not any(
        node in get_physical_plan(df) for node in ("EvalPython", "InPandas", "InArrow")
    )


def write_corpus(spark, corpus_dir, **tables):
    for name, rows in tables.items():
        make_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def assert_matches_sql(result_df, sql, corpus_dir):
    """Assert that column names, types and rows match a DuckDB query over ``corpus_dir``."""
    with duckdb.connect() as conn:
        for path in Path(corpus_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        expected = conn.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
