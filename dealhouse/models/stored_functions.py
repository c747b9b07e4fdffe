"""Business formulas registered as SQL UDFs, so that all queries compute them consistently."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from dealhouse.functions.numbers import MONEY, WEIGHTED_MONEY


@dataclass(frozen=True)
class SqlFunction:
    """A typed scalar SQL UDF. Spark inlines its body, so there is no call overhead."""

    name: str
    arguments: Mapping[str, str]
    returns: str
    body: str

    def register(self, spark: SparkSession) -> None:
        """Register the function in this session, replacing any existing definition."""
        signature = ", ".join(
            f"{name} {data_type}" for name, data_type in self.arguments.items()
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}({signature}) RETURNS {self.returns} RETURN {self.body}"
        )


WEIGHTED_REVENUE = SqlFunction(
    "weighted_revenue",
    {"amount": MONEY, "probability": "int"},
    WEIGHTED_MONEY,
    "amount * probability * 0.01BD",
)
