"""Small test corpora. All languages, prose and junk text are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

SYLLABLES = {
    "north": "ka ri to mun sel vek dor ai".split(),
    "south": "la bé qui zo pa ñe gu oir".split(),
    "east": "да не ко ри шу мо тв ля".split(),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    id key size score keep predicted lang_pred language digest node group row count pattern leaks contaminated
    item_id epoch n_words taken tokens words paragraph document capture sha1 copy entry vector rank _piece _range
    runs collapsed start length anchor copies first_id n_removed kept_text weight position digit block text_hash
""".split()


def generate_text(seed, num_words: int = 80, language: str = "north") -> str:
    rng = random.Random(f"{language}{seed}")
    sentences = []
    for start in range(0, num_words, 9):
        words = [
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
            for _ in range(min(9, num_words - start))
        ]
        sentences.append(f"{' '.join(words).capitalize()}.")
    return " ".join(sentences)


def mutate_text(text: str, num_edits: int, seed) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randint(len(words) < 2, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must tolerate without reading them."""
    extra_columns = {
        name: create_map(lit(1), lit(2))
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    }
    return df.withColumns(extra_columns)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    return with_conflicting_columns(
        make_df(
            spark,
            rows,
            f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}",
        )
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()
