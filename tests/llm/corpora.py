"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "doc row member tile rank key record kept score spans start _block a.b".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n",
    "One",
    "one TWO",
    "ÄÖÜ straße İstanbul Σίσυφος 😀 no break \x00 zero",
    "!!! ??? ...",
    "x" * 70_000,
    " ".join(f"w{number}" for number in range(200_000)),
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a corpus in three partitions, with extra columns to expose name collisions."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(3)
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Create a DataFrame of document labels."""
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by `doc_id`."""
    return {row.doc_id: row for row in df.collect()}


def fold(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_ASCII_LOWER_TABLE)


def words_of(text: str | None) -> list[str]:
    """Tokenize text into runs of lowercased ASCII letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Sample `count` random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int, vocabulary: int = 5000
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(
            rng, rng.randrange(2), vocabulary
        )
    return words


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
