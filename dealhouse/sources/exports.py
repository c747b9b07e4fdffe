"""Export a table as JSON extracts in the CRM's delivery format."""

from math import ceil

from pyspark.sql import DataFrame

from dealhouse.functions.columns import alias_expressions
from dealhouse.sources.objects import TIMESTAMP, CrmObject, field_name

# Rows are hashed into buckets of about this many documents. Only a bucket's last document can be partially filled.
_DOCUMENTS_PER_GROUP = 4


def write_extracts(
    df: DataFrame,
    crm_object: CrmObject,
    output_dir: str,
    page_size: int = 1000,
    fractions: bool = False,
) -> None:
    """Write ``df`` to a new ``<output_dir>/<object>`` directory, one document of up to ``page_size`` records per file.

    Rows are paginated deterministically by id, so task retries write the same documents. Timestamps are truncated to
    seconds to match the CRM. With ``fractions`` they keep their microseconds, and the load must allow them too.
    """
    num_buckets = ceil(df.count() / (page_size * _DOCUMENTS_PER_GROUP))
    fields = ", ".join(
        f"{_spelled(name, data_type, fractions)} AS {field_name(name)}"
        for name, data_type in crm_object.columns.items()
    )
    documents = (
        df.selectExpr(
            "id",
            f"pmod(xxhash64(id), {num_buckets}) AS page_group",
            f"struct({fields}) AS record",
        )
        .selectExpr(
            "*",
            f"(row_number() OVER (PARTITION BY page_group ORDER BY id) - 1) DIV {page_size} AS page",
        )
        .groupBy("page_group", "page")
        .agg(*alias_expressions(records="collect_list(record)"))
        .selectExpr("array_size(records) AS totalSize", "true AS done", "records")
    )
    if not num_buckets:
        # For empty input, Spark would write a zero-byte file, which is not a valid JSON document.
        documents = df.sparkSession.sql(
            "SELECT 0 AS totalSize, true AS done, CAST(array() AS array<int>) AS records"
        )
    documents.write.options(maxRecordsPerFile=1, ignoreNullFields=False).json(
        f"{output_dir}/{crm_object.name}"
    )


def _spelled(column: str, data_type: str, fractions: bool) -> str:
    """Return SQL that formats a timestamp as ISO 8601. Other types are left to the JSON writer.

    With ``fractions``, nonzero fractional seconds are written as six digits.
    """
    if data_type != TIMESTAMP:
        return column
    iso_sql = f"replace(string({column}), ' ', 'T')"
    return f"IF({fractions} AND contains({iso_sql}, '.'), rpad({iso_sql}, 26, '0'), substring_index({iso_sql}, '.', 1))"
