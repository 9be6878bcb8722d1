"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankloom.llm.tables import SCHEMAS
from rankloom.session import create_local_df
from rankloom.sources.tables import table_path

TEXT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r ",
    "a",
    "Two words",
    "one two three",
    "1234 5678 ... !!!",
    "  leading, trailing and   inner blanks \n\n",
    "It's ÉCOLE, İstanbul and ΟΔΟΣ; they'LL say so.",
    "e\u0301 \u0301alone no\u00a0 break\u2003 wide\u3000  line\u2028 next\u0085 end\x1c\x00.",
    "中文文本 没有 空格。日本語 🙂🙂 👩‍👩‍👧",
    "<|endoftext|>before <|startoftext|> <|ENDOFTEXT|> after<|endoftext|",
    "same line\nsame line\r\nsame line\n \n \nother\nsame line",
    "a a a a a a b a a a",
    "aaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!! ########",
    "x" * 5000,
]
# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "id row digest guess rank words windows lines kept failures n_words n_tokens n_rows fingerprint"
    " component_id root host path key suspects rule verdict posterior rate draw sketch score part"
    " origin body col _hot _route _rest _blocks a.b"
).split()


def random_text(seed, n_words, letters="etaoinshrdlu"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return edge-case and very long texts, plus a duplicate row, a duplicate ID and a null ID."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(1, 70_000),
                random_text(2, 80),
                random_text(2, 80),
            ]
        )
    )
    return [*rows, rows[-1], (4, random_text(3, 60)), (None, random_text(4, 60))]


def make_text_df(spark, rows):
    return create_local_df(spark, rows, TEXT_SCHEMA)


def with_conflicting_columns(df):
    extra_cols = (
        F.create_map(F.lit(name), F.lit(1)).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
    )
    return df.select("*", *extra_cols)


def sort_nulls_first(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_corpus(folder, **tables):
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(folder), name)
        )
    return str(folder)


def run_corpus_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
