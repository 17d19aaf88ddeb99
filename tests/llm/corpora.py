"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql.functions import expr, lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block doc_key draw edits first host ids key length path position range rank row score set_id"
    " shard size slot start template term tile tokens tree word"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 !!!",
    "Élan ÉLAN élan İ \u212a ß",
    "a\x00b\u00a0c\u2028 d\u3000 e\u0085\n\nf",
    "漢字だけの文 😀😀 👩\u200d🔬",
    "it's  they'll 'd <|endoftext|>\n <|endoftext|>x",
    "z" * 5000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed, n_words, syllables="ba ke li mo nu pra sti tor ven wu".split()):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def reference_tokenize(text):
    return re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(text))


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text, ...) rows, adding columns to expose name collisions."""
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, list(rows)))


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def with_invalid_bytes(df, column):
    """Deliberately corrupt a column by replacing each U+FFFD with an invalid UTF-8 byte."""
    return df.withColumn(column, expr(f"replace({column}, '�', string(x'FF'))"))
