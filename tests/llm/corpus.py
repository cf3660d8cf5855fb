"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinfold.operators.frames import create_local_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ka lo mi ren tu sha vel or pi dun é ßa".split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def generate_text(
    seed: object, num_words: int = 80, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate seeded random text with ten words per sentence and two sentences per line."""
    rng = random.Random(str(seed))
    parts = []
    for position in range(1, num_words + 1):
        parts.append("".join(rng.choices(syllables, k=rng.randint(2, 4))))
        parts.append(
            ".\n" if position % 20 == 0 else ". " if position % 10 == 0 else " "
        )
    return "".join(parts[:-1]) + "."


LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "  Two\twords\n",
    "ÀÉÎ İstanbul ΟΔΟΣ no\xa0break\u2003space\x85next\x1cfile",
    "😀 汉字 e\u0301 \u0301 \x00 it's 3.14 <|endoftext|>a",
    "a a a a a a a a a",
    LONG_TEXT,
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return create_documents_df(
        spark, [(doc_id, text, "xx", "web") for doc_id, text in enumerate(texts)]
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples."""
    return create_local_dataframe(
        spark, [(*row, row[1] and len(row[1]) or None) for row in rows], DOCUMENT_SCHEMA
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus an all-null row, a null ID and a duplicate pair."""
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate = (50, generate_text("twice"), "xx", "web")
    return [
        *rows,
        (None, None, None, None),
        (None, generate_text("no id"), "xx", "web"),
        duplicate,
        duplicate,
    ]


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns with the given names, plus one whose name requires quoting."""
    return docs.withColumns({name: lit("mine") for name in (*names, "odd.name")})
