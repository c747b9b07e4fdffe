"""Row-level derived fields for scheduling and matching. Inputs are raw tables."""

from pyspark.sql import DataFrame

from dealhouse.functions.columns import alias_expressions
from dealhouse.functions.dates import (
    add_periods,
    fiscal_year_start,
    period_end,
    period_start,
    count_period_boundaries,
)
from dealhouse.functions.text import digits_to_int, last_characters


def derive_deal_date_fields(deals: DataFrame) -> DataFrame:
    """Derive each deal's period boundary counts from creation to close, period start/end dates, and follow-up dates."""
    periods = ("year", "quarter", "month", "week", "day", "hour")
    return deals.select(
        *alias_expressions(
            opportunity_id="id",
            **{
                f"{period}s_crossed": count_period_boundaries(
                    "created_date", "close_date", period
                )
                for period in periods
            },
            created_week=period_start("created_date", "week"),
            close_quarter_start=period_start("close_date", "quarter"),
            close_month_end=period_end("close_date", "month"),
            close_quarter_end=period_end("close_date", "quarter"),
            follow_up_at=add_periods("created_date", 1, "month"),
            renewal_date=add_periods("close_date", 1, "year").cast("date"),
            fiscal_year_start=fiscal_year_start("close_date"),
        )
    )


def derive_lead_text_fields(leads: DataFrame) -> DataFrame:
    """Derive each lead's email and phone components, a hash to share in place of the email, and type-cast values."""
    normalized_phone = "translate(phone, ' -.', '')"
    return leads.select(
        *alias_expressions(
            lead_id="id",
            description_length="length(description)",
            at_position="position('@', email)",
            email_domain="split_part(email, '@', 2)",
            email_suffix="split_part(email, '.', -1)",
            email_hash="md5(email)",
            phone_compact=normalized_phone,
            phone_ending=last_characters(normalized_phone, 4),
            postal_number=digits_to_int("postal_code"),
            converted_text="string(is_converted)",
        )
    )
