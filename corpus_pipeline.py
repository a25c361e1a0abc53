"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All
stages except the last preserve their input columns, including any extra ones. Every stage returns
an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from gaugeworks.llm.contamination import drop_contaminated
from gaugeworks.llm.language import fit_language_model, keep_known_languages
from gaugeworks.llm.packing import pack_documents
from gaugeworks.llm.personal_data import mask_personal_data
from gaugeworks.llm.queries import VOCABULARY_AS_RANKS
from gaugeworks.llm.simhash import drop_near_duplicates
from gaugeworks.llm.tokens import count_tokens, tokenizer_path
from gaugeworks.session import build_session
from gaugeworks.sources.tables import read_table
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.workspace import materialize, scratch_name, temporary_results


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language is among the corpus's language labels.

    Null texts and texts with no letters are dropped. Unlabelled rows are classified like any other.
    """
    return keep_known_languages(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster (nulls last).

    Repeated rows count as duplicates, as do all texts that are null or have no words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text reproduces a benchmark item; null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def scrub_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and update ``n_chars``. Rows with no PII or with null text are unchanged."""
    original_text_col = scratch_name("text")
    masked_df = mask_personal_data(docs.withColumn(original_text_col, col("text")))
    n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
        col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).drop(original_text_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences, skipping null and empty texts."""
    return pack_documents(count_tokens(docs, tokenizer_path(VOCABULARY_AS_RANKS)))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", scrub_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def write_stages(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but write each stage's result to ``<output>/<stage>``.

    Completed stages are skipped, so an interrupted run can be resumed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = VersionedTable(spark, f"{output}/{name}")
        if not table.exists():
            with temporary_results(spark):
                table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare documents for training.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    options = parser.parse_args()
    write_stages(build_session("corpus"), options.tables, options.output)
