"""From raw documents to token ids: filter, deduplicate, decontaminate, mask and encode.

Each stage takes the output of the previous stage and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns. Null text passes through unchanged and is encoded as an empty string.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import byte_bpe
from tallymill.llm.decontamination import Benchmark, remove_leaks
from tallymill.llm.jaccard_join import drop_near_duplicates
from tallymill.llm.queries import BYTE_RANKS_FILE, train_toxicity_model_with_holdout
from tallymill.llm.secret_scan import mask_secrets
from tallymill.llm.token_ids import resolve_vocabulary_path
from tallymill.llm.toxicity import drop_toxic
from tallymill.session import build_session
from tallymill.sources.tables import read_table
from tallymill.storage import join_path, create_scratch_folder, scratch_released


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity_model_with_holdout(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages matching benchmark items and drop documents that are mostly contaminated."""
    return _recompute_char_counts(
        remove_leaks(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))
    )


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens."""
    return _recompute_char_counts(mask_secrets(docs))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with byte-level BPE, replacing ``text`` with ``n_tokens`` and ``token_ids``."""
    return byte_bpe.encode(docs, resolve_vocabulary_path(BYTE_RANKS_FILE))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("secrets", without_secrets),
    ("byte_bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor
    only recomputes part of one stage. Each checkpoint is deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint_dir = None
    for name, stage in STAGES:
        checkpoint_dir = create_scratch_folder(spark)
        with scratch_released():
            stage(spark, docs, sf_dir).write.parquet(
                join_path(checkpoint_dir.path, name)
            )
        if previous_checkpoint_dir:
            previous_checkpoint_dir.remove()
        docs = spark.read.parquet(join_path(checkpoint_dir.path, name))
        previous_checkpoint_dir = checkpoint_dir
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, keeping the existing value for null text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
