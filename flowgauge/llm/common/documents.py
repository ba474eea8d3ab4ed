"""Document identity and edge case handling shared by the corpus operators.

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A document is identified by its `doc_id` and text. Rows that match on both are duplicates, and
  rows that share only the id are different documents.
- Documents are ordered by id, nulls last. A hash of the text breaks ties.
- Operators read only `doc_id` and `text`, so other columns never collide with internal ones.
- Empty input produces an empty result.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"


def document_key() -> Column:
    """Build the key that identifies and orders documents, named `doc` in results."""
    # Without this cast, joins with stored results would add an implicit one and lose partitioning.
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(_text_or_empty()).alias("text_hash"),
    ).cast(DOC_TYPE)


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the `doc` key and `text`, neither of which is ever null."""
    return docs.select(document_key().alias("doc"), _text_or_empty().alias("text"))


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full row per document whose key is in the `doc` column of `selected_keys`."""
    keyed_docs = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    # Unlike a semi join, this inner join leaves the rows partitioned as `dropDuplicates` requires.
    matched_docs = keyed_docs.join(selected_keys.select("doc").distinct(), "doc")
    return matched_docs.dropDuplicates(["doc"]).select("row.*")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one `label` per `doc_id`, dropping nulls, values other than 0 or 1, and conflicts."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("lowest"), F.max("label").cast("int").alias("label"))
        .where(F.col("lowest") == F.col("label"))
        .select("doc_id", "label")
    )


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))
