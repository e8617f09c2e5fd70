"""Test helpers for building small synthetic corpora."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir

# Temporary column names used by the operators, which may collide with a caller's input columns.
CLASHING_COLUMNS = (
    "_fields _result _group _found _earlier _spans _revealing _parsed _turns _FIELDS_ "
    "text_hash block bucket count salt label term entities fingerprint length start id tile"
).split()

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n\t \r\n",
    "one",
    "  Leading and trailing  ",
    "It's 1234, I'LL say: ΟΔΟΣ İstanbul Straße e\u0301 ﬁ 😀👍🏽",
    "wide\u00a0 \u2003spaces\u3000 and\u0085 more \u2028 \x1c\x1f \u180e \u200b \ufeff end",
    "日本語の文には空白がない。",
    "null\x00byte and\x0bvertical\x0ctab",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|ENDOFTEXT|>",
]


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a two-partition DataFrame from ``(doc_id, text)`` tuples."""
    ids, texts = ([row[index] for row in rows] for index in (0, 1))
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    ).repartition(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in :data:`CLASHING_COLUMNS`, with its own name as a literal value."""
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Collect the rows, assert that the clashing columns are unchanged, and drop those columns."""
    rows = df.toArrow().to_pylist()
    assert all(row.pop(name) == name for row in rows for name in CLASHING_COLUMNS)
    return rows


def prose(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``n_words`` random synthetic words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def load_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    """Read a sample table at the given scale factor as a list of dicts."""
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the text, as reported by the queries."""
    return hashlib.sha256(text.encode()).hexdigest()


def sort_rows(rows) -> list:
    """Sort rows for comparison, using ``repr`` as a null-safe sort key."""
    return sorted(rows, key=repr)
