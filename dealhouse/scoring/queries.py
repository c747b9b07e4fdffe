"""Scoring jobs over ``data_dir``. Each prediction job trains on labeled rows before a cutoff and scores the rest.

Models are stored in the warehouse at ``warehouse_dir``, or in a temporary warehouse if it is omitted. With
``retrain=False``, a job skips training and scores with the stored model.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealhouse.models.catalog import read_tables
from dealhouse.scoring import features
from dealhouse.scoring.propensity import Propensity
from dealhouse.scoring.segments import assign_segments, fit_segments
from dealhouse.sources.scratch import checkpoint
from dealhouse.sources.tables import Table
from dealhouse.sources.warehouse import SCORING, Warehouse


def predict_deal_win(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = date(2024, 7, 1),
    retrain: bool = True,
) -> DataFrame:
    """Predict win probability for open and later deals, training on deals closed before ``cutoff``."""
    deals = features.build_deal_features(
        *read_tables(spark, data_dir, "stg_opportunities", "stg_accounts")
    )
    model_table = Warehouse.open(spark, warehouse_dir).table(SCORING, "deal_win")
    return _predict(
        features.DEAL_WIN,
        deals,
        f"close_date < DATE '{cutoff}'",
        model_table,
        retrain,
        "win_probability",
    )


def predict_lead_conversion(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = date(2024, 1, 1),
    retrain: bool = True,
) -> DataFrame:
    """Predict conversion probability for newer leads, training on leads created before ``cutoff``."""
    leads = features.build_lead_features(*read_tables(spark, data_dir, "stg_leads"))
    model_table = Warehouse.open(spark, warehouse_dir).table(SCORING, "lead_conversion")
    cutoff_filter = f"created_date < TIMESTAMP_NTZ '{cutoff}'"
    return _predict(
        features.LEAD_CONVERSION,
        leads,
        cutoff_filter,
        model_table,
        retrain,
        "conversion_probability",
    )


def predict_campaign_response(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = date(2024, 7, 1),
    retrain: bool = True,
) -> DataFrame:
    """Predict response probability for newer campaign members, training on members added before ``cutoff``."""
    members = features.build_member_features(
        *read_tables(spark, data_dir, "stg_campaign_members", "stg_campaigns")
    )
    model_table = Warehouse.open(spark, warehouse_dir).table(
        SCORING, "campaign_response"
    )
    cutoff_filter = f"created_date < TIMESTAMP_NTZ '{cutoff}'"
    return _predict(
        features.CAMPAIGN_RESPONSE,
        members,
        cutoff_filter,
        model_table,
        retrain,
        "response_probability",
    )


def segment_accounts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Cluster accounts into five segments by size and buying activity."""
    tables = read_tables(
        spark, data_dir, "stg_accounts", "stg_opportunities", "stg_contacts"
    )
    accounts = features.build_account_features(*tables)
    model_table = Warehouse.open(spark, warehouse_dir).table(
        SCORING, "account_segments"
    )
    if retrain:
        accounts = checkpoint(accounts)
        fit_segments(accounts, features.ACCOUNT_FEATURES, model_table)
    return assign_segments(accounts, model_table)


def _predict(
    estimator: Propensity,
    df: DataFrame,
    cutoff_filter: str,
    model_table: Table,
    retrain: bool,
    output_col: str,
) -> DataFrame:
    training_filter = f"{cutoff_filter} AND {estimator.outcome} IS NOT NULL"
    if retrain:
        estimator.train(df.filter(training_filter), model_table)
    scored = estimator.score(
        df.filter(f"({training_filter}) IS NOT TRUE"), model_table, output_col
    )
    return scored.select(estimator.key, estimator.outcome, output_col)
