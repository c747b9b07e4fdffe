"""Predefined corpus jobs over a directory containing ``documents.parquet`` and, for quality, ``labels.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions
from dealhouse.llm.documents import is_held_out
from dealhouse.llm.exact_dedup import find_exact_duplicates
from dealhouse.llm.jaccard_join import jaccard_components
from dealhouse.llm.language import train_language_model
from dealhouse.llm.line_dedup import deduplicate_units
from dealhouse.llm.mixing import Mixture, MixtureTarget, keyword_topic
from dealhouse.llm.packing import pack_pieces
from dealhouse.llm.quality import QualityClassifier, train_quality_classifier
from dealhouse.llm.sharding import assign_shards, write_shards
from dealhouse.llm.spot_signatures import spot_classes
from dealhouse.llm.suffix_dedup import deduplicate_substrings
from dealhouse.llm.tokens import tokenize_and_chunk, tokenizer_path
from dealhouse.operators.skew import repartition_for_parallelism
from dealhouse.sources.scratch import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

SHARD_BYTES = 16 * 2**20

# Sample 60% of the words, downweighting large sources and languages and weighting topics uniformly.
BALANCED_MIXTURE = Mixture(
    targets=(
        MixtureTarget("source", exponent=0.5),
        MixtureTarget("lang", exponent=0.7),
        MixtureTarget(keyword_topic(8), exponent=0.0),
    ),
    share=0.6,
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labelled documents in ``data_dir``, excluding the held-out set."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out())
    return train_quality_classifier(read_documents(spark, data_dir), labels)


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return one row per document piece with its token ``ids``, their checksum, and its position in a sequence."""
    return pack_pieces(
        _tokenize_with_checksums(documents, tokenizer_dir), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it was held out from training."""
    scored = fit_quality_classifier(spark, data_dir).score(
        _read_repartitioned_documents(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def language_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    documents = _read_repartitioned_documents(spark, data_dir)
    predictions = train_language_model(documents.filter(~is_held_out())).predict(
        documents
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first in its connected component, at 80% Jaccard similarity of five-word shingles."""
    return jaccard_components(_read_repartitioned_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first in its connected component, at 80% similarity of spot signatures."""
    return spot_classes(_read_repartitioned_documents(spark, data_dir))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier 100-byte substring, with a digest of the remainder."""
    return deduplicate_substrings(
        _read_repartitioned_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        *alias_expressions(
            n_removed="n_bytes - length(kept)",
            n_spans="bigint(size(removed))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages within lines, returning each document's remaining text and removed spans."""
    removed_chars = (
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return deduplicate_units(_read_repartitioned_documents(spark, data_dir)).select(
        "doc_id",
        *alias_expressions(
            n_removed_spans="bigint(size(removed))", n_removed_chars=removed_chars
        ),
        "removed",
        "text",
    )


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability in the balanced mixture and whether it was selected."""
    draws = BALANCED_MIXTURE.draw(_read_repartitioned_documents(spark, data_dir))
    result_columns = alias_expressions(
        topic="CAST(cell[2] AS int)",
        n_tokens="n_tokens",
        probability="rate",
        selected="copies > 0",
    )
    return draws.select("doc_id", "source", "lang", *result_columns)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens, returning one row per piece with a token id checksum."""
    return pack_pieces(
        _tokenize_with_checksums(_read_repartitioned_documents(spark, data_dir)).drop(
            "ids"
        ),
        SEQUENCE_TOKENS,
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards of at most 16 MiB of text to the shared scratch directory and read back each document's shard."""
    assigned = assign_shards(read_documents(spark, data_dir), SHARD_BYTES)
    output_dir = f"{scratch_folder(spark, 'shards')}/documents"
    write_shards(assigned, output_dir)
    return (
        spark.read.schema(assigned.schema)
        .parquet(output_dir)
        .select("doc_id", "shard", "depth", "n_bytes")
    )


def _tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    pieces = tokenize_and_chunk(
        documents,
        tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pieces.select(
        *pieces.drop("ids").columns, F.crc32("ids").alias("ids_crc32"), "ids"
    )


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_documents(spark, data_dir), "doc_id")
