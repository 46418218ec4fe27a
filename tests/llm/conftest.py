"""Table and edge-case fixtures for the corpus operators. All text written in these tests is synthetic."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import get_tables_root

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "id version fingerprint identity position spans document start end shard found matches length vector band floor "
    "score label grade features statistics node component host path rule digest size record tag source a.b"
).split()


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return f"{get_tables_root()}/sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[tuple[int, str]]:
    """Return the ID and text of every document."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def cluttered(frame):
    """Return a DataFrame factory that adds any ``CONFLICTING_COLUMNS`` missing from the schema."""

    def make_df(schema: str, rows):
        df = frame(schema, rows)
        return df.withColumns(
            {
                name: lit("mine")
                for name in CONFLICTING_COLUMNS
                if name not in df.columns
            }
        )

    return make_df


@pytest.fixture
def docs(cluttered):
    """Return a factory that builds a documents DataFrame from ``(doc_id, text)`` rows."""
    return lambda rows: cluttered("doc_id long, text string", rows)


@pytest.fixture
def prose():
    """Return a factory that generates random text with a given word count."""
    rng = random.Random(5)
    syllables = ["ka", "lo", "mi", "ne", "su", "tür", "va", "zo", "ré", "ban"]
    return lambda num_words: " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
