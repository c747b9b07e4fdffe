"""Allocate deal amounts across line items."""

from decimal import Decimal
from math import ceil, log

from pyspark.sql import DataFrame

from dealhouse.functions.numbers import MONEY, MONEY_TOTAL
from dealhouse.models.marts import get_latest_list_prices
from dealhouse.operators.ordering import with_sequence_columns
from dealhouse.operators.skew import join_skew_aware, materialize_if_large

LINE_SHARE = Decimal("0.35")
DEFAULT_PRICE = 10_000

_MAX_CENTS = 10**15


def allocate_amounts(
    deals: DataFrame,
    line_items: DataFrame,
    pricebook: DataFrame,
    share: Decimal = LINE_SHARE,
    default_price: int = DEFAULT_PRICE,
) -> DataFrame:
    """Allocate ``share`` of a deal's remaining amount to each line item in ID order, and the remainder to the last.

    Quantity is the allocated amount divided by the list price, rounded down with a minimum of one, so ``total_price``
    may not sum to the deal amount.

    Each allocation is rounded to cents, so the remaining amount has no closed form. It stops changing once an
    allocation rounds to zero, so each row can recompute it independently in a bounded number of iterations,
    regardless of how many line items the deal has.
    """
    if not 0 < share < 1:
        raise ValueError(f"the share must lie between 0 and 1, not {share}")
    max_iterations = ceil(log(_MAX_CENTS) / -log(1 - share)) + 2

    lines = line_items.filter("opportunity_id IS NOT NULL").selectExpr(
        "id AS line_item_id", "opportunity_id", "product2_id AS product_id"
    )
    amounts = deals.filter("amount IS NOT NULL").select("opportunity_id", "amount")
    lines = join_skew_aware(
        lines,
        get_latest_list_prices(pricebook, eligible="unit_price > 0"),
        "product_id",
        "line_item_id",
    )
    lines = join_skew_aware(lines, amounts, "opportunity_id", "line_item_id", "inner")
    remaining_amount = f"""aggregate(array_repeat(0, int(least(position - 1, {max_iterations}))), amount,
                              (rest, step) -> CAST(rest - round(rest * {share}BD, 2) AS {MONEY}))"""
    return (
        with_sequence_columns(
            materialize_if_large(lines, "lines"), "opportunity_id", "line_item_id"
        )
        .selectExpr("*", f"{remaining_amount} AS remaining")
        .selectExpr(
            "line_item_id",
            "opportunity_id",
            "product_id",
            "int(position) AS line_number",
            f"CAST(IF(following IS NULL, remaining, remaining * {share}BD) AS {MONEY}) AS allocated_amount",
            f"coalesce(list_price, {default_price}) AS unit_price",
        )
        .selectExpr("*", "greatest(allocated_amount DIV unit_price, 1) AS quantity")
        .selectExpr("*", f"CAST(quantity * unit_price AS {MONEY_TOTAL}) AS total_price")
    )
