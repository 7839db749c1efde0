"""Small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df, collect_rows

SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc text_key row kept repeat name size score first entry label start stop bits copies "
    "source_key quality _salt"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu né pa ri so tü ve wa".split()

    def generate_word() -> str:
        letters = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        return letters + rng.choices(["", ",", "."], [18, 1, 2])[0]

    return " ".join(generate_word() for _ in range(num_words))


def replace_words(text: str, *positions: int) -> str:
    """Return the text with the words at `positions` replaced."""
    words = text.split()
    for position in positions:
        words[position] = f"changed{position}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build exact and near duplicates, shared passages, nulls, repeated rows/ids and a long text."""
    base = generate_text(1, 400)
    passage = generate_text(2, 70)
    long_text = generate_text(3, 45_000)
    rows = [
        (5, base),
        (3, base),
        (3, base),
        (4, base.replace(" ", " \t\n")),
        (6, " " + base),
        (7, base.upper()),
        (8, replace_words(base, 200)),
        (9, replace_words(base, 10, 390)),
        (None, base),
        (None, generate_text(4, 90)),
        (None, None),
        (10, None),
        (11, ""),
        (12, " \n\x0b"),
        (13, "one"),
        (14, "ONE two"),
        (15, "one two \U0001f600"),
        (16, generate_text(5, 80)),
        (16, generate_text(5, 80) + " and more"),
        (17, "la " * 300),
        (18, "la " * 120 + "end"),
        (19, long_text),
        (20, long_text[100_000:101_000]),
        (21, "x" * 5000),
        (-2, passage + " " + passage),
    ]
    rows += [
        (
            30 + i,
            f"{generate_text(10 + i, 3 * i)} {passage} {generate_text(50 + i, 40)}",
        )
        for i in range(12)
    ]
    sources = ["web", "books", None, "web", "Web", ""]
    return [(doc_id, text, sources[(doc_id or 0) % 6]) for doc_id, text in rows]


def make_edge_case_pages() -> list[tuple]:
    """Build duplicate payloads around the 100-byte threshold, nulls, repeated rows and a long page."""
    page = f"<article><p>{generate_text(1, 40)}</p></article>"
    payloads = [
        page,
        page,
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        None,
        "",
        "\0\r\n\r\nWARC/1.1\r\n",
    ]
    rows = [
        (20 - i, f"https://example.org/{i}", html) for i, html in enumerate(payloads)
    ]
    rows += [(1, "line\r\nbreak", page), (1, "line\r\nbreak", page), (None, None, page)]
    return [*rows, (2, "", f"<p>{generate_text(2, 50)}" * 3000)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows for all four tables, keyed by table name."""
    labels = [
        (3, 1),
        (3, 1),
        (8, 1),
        (17, 0),
        (18, 0),
        (9, 0),
        (9, 1),
        (30, None),
        (None, 0),
    ]
    benchmark = [
        (1, generate_text(2, 30)),
        (1, generate_text(2, 30)),
        (None, generate_text(4, 20)),
        (2, None),
        (3, "one"),
    ]
    return {
        "documents": make_edge_case_documents(),
        "pages": make_edge_case_pages(),
        "labels": [*labels, *[(doc_id, 1) for doc_id in range(31, 60)]],
        "benchmark": benchmark,
    }


def read_table_rows(data_dir: str, table: str) -> list[tuple]:
    """Read the rows of a Parquet table, selecting only the columns in `SCHEMAS`."""
    names = [column.split()[0] for column in SCHEMAS[table].split(", ")]
    return collect_rows(pq.read_table(f"{data_dir}/{table}.parquet", columns=names))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with internal names."""
    padded = [(*row, "web")[:3] for row in rows]
    docs = create_df(spark, padded, SCHEMAS["documents"]).repartition(3)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def rank(doc_id: int | None) -> float:
    """Return the sort key for an id, with nulls last."""
    return float("inf") if doc_id is None else doc_id
