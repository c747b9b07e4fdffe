"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output, and the directory of the corpus tables. All but the last
return a subset of their input rows, unchanged. Null text is treated as empty, duplicate rows are dropped by exact
deduplication, extra columns pass through, and empty input produces empty output.

Usage: ``python corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from dealhouse.llm.exact_dedup import drop_exact_duplicates
from dealhouse.llm.jaccard_join import drop_near_duplicates
from dealhouse.llm.packing import assemble_sequences
from dealhouse.llm.queries import (
    BALANCED_MIXTURE,
    fit_quality_classifier,
    pack_documents,
    read_documents,
)
from dealhouse.llm.workspace import workspace
from dealhouse.session import create_session
from dealhouse.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``."""
    return fit_quality_classifier(spark, sf_dir).keep_good(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% Jaccard similarity of five-word shingles and keep the smallest id per cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample without replacement to match the balanced mixture of sources, languages and topics."""
    return BALANCED_MIXTURE.sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence of at most 4,096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark, "pipeline") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "sequences")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the sequences, one row of token ids each"
    )
    arguments = parser.parse_args()
    assemble_sequences(
        run(create_session("corpus-pipeline"), arguments.tables)
    ).write.parquet(arguments.output)
