"""Small test corpora. All text in this module is synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from starmart.session import create_local_dataframe

CLASHING_COLUMNS = """
    row document variant label rank score found fingerprint component_id spans kept start end size shard
    slot ids word word_no is_suspect stays longest_overlap range is_copy metadata token_ids a.b
""".split()


def words(count: int, seed: int) -> list[str]:
    """Generate random words that are unlikely to repeat across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


EDGE_CASE_ROWS = [
    (1000, None),
    (1001, ""),
    (1002, " \t\r\n\x0b\x0c"),
    (1003, "12345 ... 678"),
    (1004, "x"),
    (
        1005,
        "ÀÉ İstanbul ΟΔΟΣ 漢字かな 🙂  \x85\x1c é ́\x00 \x01 a\x01 it's I'LL <|endoftext|>  \n\n end ",
    ),
    (1006, generate_text(50_000, 1)),
    (1007, "a" * 20_000),
    (1008, generate_text(100, 2)),
    (1008, generate_text(100, 2)),
    (1009, generate_text(90, 3)),
    (1009, generate_text(90, 4)),
    (None, generate_text(80, 5)),
    (None, None),
    (-(2**63), generate_text(70, 6)),
    (2**63 - 1, generate_text(70, 6)),
]


def write_data_dir(source_dir: str, target_dir: Path, is_empty: bool = False) -> str:
    """Copy the corpus tables to ``target_dir``, adding edge-case rows and columns with colliding names."""
    extra_rows = {
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_ROWS
        ],
        "labels": [
            {"doc_id": None, "quality": 1, "toxic": 1},
            {"doc_id": 1004},
            {"doc_id": 1000, "quality": 0},
        ]
        * 2,
        "benchmark": [
            {"item_id": 900, "text": None},
            {"item_id": None, "text": ""},
            {"item_id": 901, "text": "x"},
        ],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        for column in CLASHING_COLUMNS:
            table = table.append_column(column, pa.repeat("extra", len(table)))
        pq.write_table(table[:0] if is_empty else table, target_dir / f"{name}.parquet")
    return str(target_dir)


def read_document_texts(data_dir: str) -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` for every document in ``data_dir``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def create_documents_df(spark, rows) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
