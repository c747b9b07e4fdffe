"""Helpers for identifying, ordering and selecting documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions
from dealhouse.operators.ordering import get_top_n_per_key

# Composite key that identifies and orders documents. Neither column is ever null, so it is also a safe join key.
DOCUMENT_KEY = ["rank", "text_hash"]
RANK = f"coalesce(CAST(doc_id AS bigint), {2**63 - 1})"
TEXT_HASH = "xxhash64(coalesce(text, ''))"

UTF8 = "CAST(coalesce(text, '') AS binary)"


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, the :data:`DOCUMENT_KEY` columns and the text bytes as ``utf8``."""
    return documents.select(
        *alias_expressions(
            doc_id="CAST(doc_id AS bigint)", rank=RANK, text_hash=TEXT_HASH, utf8=UTF8
        )
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias("row")


def unpack_with_results(packed: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the :func:`pack_row` struct and append ``result_cols``, dropping original columns with the same names."""
    original_cols = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in original_cols), *result_cols
    )


def select_documents(documents: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full row for each document whose ``doc_id`` and ``text_hash`` appear in ``selected_keys``."""
    packed = documents.select(
        pack_row(), *alias_expressions(rank=RANK, text_hash=TEXT_HASH)
    )
    deduplicated = get_top_n_per_key(
        packed, DOCUMENT_KEY, [F.to_json(F.col("row").dropFields("text"))], 1
    )
    return unpack_with_results(
        deduplicated.join(
            selected_keys.select(*alias_expressions(rank=RANK), "text_hash"),
            DOCUMENT_KEY,
            "left_semi",
        )
    )


def is_held_out(num_folds: int = 5) -> Column:
    """Flag documents in the holdout fold, which is excluded from training. A null ``doc_id`` is always held out."""
    return F.expr(f"coalesce(crc32(CAST(doc_id AS string)) % {num_folds} = 0, true)")
