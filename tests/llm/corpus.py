"""Builders for small corpora. All texts are made up for the tests."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from claimstar.jobs import get_reference_sql
from claimstar.operators.frames import create_local_dataframe
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "word",
    "Two words",
    "  leading and  trailing \n\n",
    "12 345 -- 6.7",
    "ΟΔΟΣ İstanbul Straße café café ́ ﬁn",
    "no break em　wide\u0085next\x1cfile   x",
    "汉字没有空格。😀👩‍👩‍👧 \U00020000",
    "nul\x00inside ▁marker▁ <s> <0x41>",
    "It's <|endoftext|>a<|startoftext|> <|ENDOFTEXT|> don't.'s ..,x",
]


def make_df(spark, rows, schema):
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def make_docs(spark, texts, ids=None, langs=None, sources=None):
    """Build a DataFrame with one document per text, numbered from 0 unless ``ids`` are given."""
    nulls = [None] * len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    rows = zip(
        ids or range(len(texts)), texts, langs or nulls, sources or nulls, lengths
    )
    return make_df(spark, list(rows), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df, *names):
    """Add columns whose names may collide with those an operator uses."""
    return df.withColumns({name: lit("theirs") for name in names})


def generate_words(count, seed, syllables="ba de ki lo mu na pe ri so tu va ze"):
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(count, seed, **word_options):
    """Generate ``count`` words of text, with ten words per sentence and four sentences per line."""
    words = generate_words(count, seed, **word_options)
    sentences = [
        " ".join(words[n : n + 10]).capitalize() + "." for n in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[n : n + 4]) for n in range(0, len(sentences), 4)
    )


def read_sample_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_job_matches_its_sql(spark, job, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(get_reference_sql(job))
    actual = job(spark, data_dir)
    assert actual.columns == expected.columns
    assert collect_sorted_rows(actual) == sorted(expected.fetchall())


def write_data_dir(data_dir, **tables):
    """Write each DataFrame to ``data_dir`` as Parquet and return the directory path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)
