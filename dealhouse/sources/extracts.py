"""Parse and validate JSON extracts.

An extract is one document, ``{"totalSize": n, "done": true, "records": [...]}``, and is rejected if any record is
invalid. Each file is parsed and validated within a single row, so no shuffle is needed and the same code works for
batch and streaming. ``totalSize`` and ``done`` are unreliable and ignored.

Spark's JSON reader parses numbers as floating point, so they are quoted before parsing to preserve the exact source
text of every value.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import sql_literal_list
from dealhouse.functions.numbers import MONEY
from dealhouse.sources.objects import (
    BOOLEAN,
    DATE,
    INT,
    OBJECTS,
    TEXT,
    TIMESTAMP,
    CrmObject,
)

FILE_COLUMNS = ("file_id", "file_name", "object_name", "delivered_at")
FILE_ORDER = "struct(delivered_at, file_name, file_id)"
IS_ACCEPTED = "status = 'accepted'"
IS_REJECTED = "status NOT IN ('accepted', 'empty')"

# Strings treated as null in an extract. Matching is exact: 'NULL' and ' ' are regular values.
NULL_TOKENS = ("", "null")

# Required format for values of each type, quoted or not. Spark's casts alone would also accept ' 1 ' or 'yes'.
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
VALUE_PATTERNS = {
    INT: r"-?\d+",
    MONEY: r"-?\d{1,13}(\.\d+)?",
    BOOLEAN: r"true|false",
    DATE: _DAY,
    TIMESTAMP: _DAY + r"T\d\d:\d\d:\d\d",
}
PATTERNS_WITH_FRACTIONS = VALUE_PATTERNS | {
    TIMESTAMP: VALUE_PATTERNS[TIMESTAMP] + r"(\.\d{6})?"
}

# Record validation errors in priority order. A file's status is the highest-priority error among its records.
RECORD_ERROR_CODES = ("missing_id", "bad_value", "member_rule")

# Captures everything up to the next number outside a string literal, then the number itself.
_NEXT_JSON_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'
)

_IS_NESTED_JSON = "(startswith(text, '{') OR startswith(text, '['))"
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                      'columnNameOfCorruptRecord', 'damage')"""


def inspect_files(
    files: DataFrame,
    objects: Sequence[CrmObject] = OBJECTS,
    keep_source: bool = False,
    fractions: bool = False,
) -> DataFrame:
    """Parse and validate every file, adding ``status``, ``record_count``, ``bad_records`` and ``records``.

    The status is ``unknown_object``, ``unreadable``, ``empty``, one of :data:`RECORD_ERROR_CODES`, or ``accepted``.
    Each record has ``texts``, its string values in column order, and ``raw_data``, its source JSON, which may be null
    unless ``keep_source`` is set. With ``fractions``, timestamps may include six fractional-second digits.
    """
    patterns = PATTERNS_WITH_FRACTIONS if fractions else VALUE_PATTERNS

    def case_by_object_sql(build_sql: Callable[[CrmObject], str]) -> str:
        return f"CASE object_name {' '.join(f'WHEN {sql_literal_list([obj.name])} THEN {build_sql(obj)}' for obj in objects)} END"

    status = f"""
        CASE WHEN object_name NOT IN ({sql_literal_list(obj.name for obj in objects)}) THEN 'unknown_object'
             WHEN faults IS NULL THEN 'unreadable'
             WHEN array_size(faults) = 0 THEN 'empty'
             ELSE coalesce(get(array({sql_literal_list(RECORD_ERROR_CODES)}), array_min(faults)), 'accepted') END"""
    # The source JSON is needed to distinguish a nested object from a string that looks like one.
    needs_source = (
        "true" if keep_source else f"exists(flatten(texts), text -> {_IS_NESTED_JSON})"
    )
    return (
        files.selectExpr("*", f"{case_by_object_sql(_record_values_sql)} AS texts")
        .selectExpr(
            "*",
            f"coalesce(IF({needs_source}, {source_json_sql()}, NULL), array()) AS raw_data",
        )
        # Zip first, or Spark would inline the column used in the lambda and reparse the file for each record.
        .selectExpr(*files.columns, "arrays_zip(texts, raw_data) AS records")
        .selectExpr(
            "*",
            f"{case_by_object_sql(lambda obj: _record_errors_sql(obj, patterns))} AS faults",
        )
        .selectExpr(
            "* EXCEPT (faults)",
            f"{status} AS status",
            "bigint(array_size(faults)) AS record_count",
            "bigint(array_size(array_compact(faults))) AS bad_records",
        )
    )


def explode_records(
    inspected_files: DataFrame, of_files: str = IS_ACCEPTED
) -> DataFrame:
    """Explode files matching the ``of_files`` predicate into one row per record, with its ``position`` in the file.

    Filter with ``of_files`` rather than ``where``: predicate pushdown would make Spark parse the files again.
    """
    return inspected_files.selectExpr(
        *FILE_COLUMNS,
        f"posexplode(IF({of_files}, records, NULL)) AS (position, record)",
    ).selectExpr(*FILE_COLUMNS, "position", "record.*")


def cast_to_raw_schema(
    records: DataFrame, crm_object: CrmObject, load_number: int | None = None
) -> DataFrame:
    """Cast one object's exploded records to its raw table schema."""
    return records.selectExpr(
        *(
            f"try_cast({_normalize_null_sql(f'texts[{index}]')} AS {data_type}) AS {column}"
            for index, (column, data_type) in enumerate(crm_object.columns.items())
        ),
        "delivered_at AS loaded_at",
        "struct(delivered_at, file_name, file_id, position) AS load_order",
        f"int({load_number or 'NULL'}) AS load_number",
        "raw_data",
    )


def parse_accepted_records(
    files: DataFrame, crm_object: CrmObject, keep_source: bool = False
) -> DataFrame:
    """Parse the object's accepted files into raw table rows, without deduplicating."""
    inspected_files = inspect_files(
        filter_files_by_object(files, [crm_object]), [crm_object], keep_source
    )
    return cast_to_raw_schema(explode_records(inspected_files), crm_object)


def filter_files_by_object(files: DataFrame, objects: Sequence[CrmObject]) -> DataFrame:
    return files.filter(
        f"object_name IN ({sql_literal_list(crm_object.name for crm_object in objects)})"
    )


def source_json_sql() -> str:
    """Return SQL for each record's JSON in a readable ``body``, preserving all fields and exact numeric literals."""
    # A body cannot contain its own hash, so the hash safely marks the added quotes that must be removed afterwards.
    records = f"from_json({_quote_numbers_sql('body', 'mark')}, 'records array<string>').records"
    unquoted = """regexp_replace(record, concat('"', mark, '([^"]*)"'), '$1')"""
    return f"transform(array(left(md5(body), 20)), mark -> transform({records}, record -> {unquoted}))[0]"


def extract_source_field(field: str) -> Column:
    """Extract a ``raw_data`` field as a string, even if it is not in the schema. Objects and arrays are kept as JSON."""
    sources = _quote_numbers_sql("raw_data"), "raw_data"
    quoted_value, raw_value = (
        f"from_json({json_sql}, '`{field}` string').`{field}`" for json_sql in sources
    )
    return F.expr(
        f"transform(array({quoted_value}), text -> IF({_IS_NESTED_JSON}, {raw_value}, {_normalize_null_sql('text')}))[0]"
    )


def parse_records_sql(record_type: str) -> str:
    """Return SQL that parses the records in ``body`` into an array of structs or maps, or null if it is unreadable.

    A file is readable if it is one JSON object whose ``records`` is an array of objects, null or absent.
    """
    # Spark ignores content after the first JSON value. Wrapping the body in both an object and an array detects it,
    # since no trailing content is valid in both.
    wrapped = f"""concat('{{"document":', {_quote_numbers_sql("body")}, ',"is_whole":true}}')"""
    schema = f"document struct<records array<{record_type}>>, is_whole boolean, damage string"
    is_readable = """file.is_whole AND file.damage IS NULL AND file.document IS NOT NULL
                  AND json_array_length(concat('[', body, ']')) = 1
                  AND exists(file.document.records, record -> record IS NULL) IS NOT TRUE"""
    return f"""transform(array(from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS})),
                         file -> IF({is_readable}, coalesce(file.document.records, array()), NULL))[0]"""


def _quote_numbers_sql(json_sql: str, marker_sql: str = "''") -> str:
    return f"""regexp_replace({json_sql}, r'{_NEXT_JSON_NUMBER_PATTERN}', concat('$1"', {marker_sql}, '$2"'))"""


def _normalize_null_sql(value_sql: str) -> str:
    return f"IF({value_sql} IN ({sql_literal_list(NULL_TOKENS)}), NULL, {value_sql})"


def _record_type(crm_object: CrmObject) -> str:
    return f"struct<{', '.join(f'{name} string' for name in crm_object.fields)}>"


def _field_array_lambda_sql(crm_object: CrmObject) -> str:
    """Return a SQL lambda that maps a parsed record to its string values in column order."""
    return (
        f"parsed -> array({', '.join(f'parsed.{name}' for name in crm_object.fields)})"
    )


def _record_values_sql(crm_object: CrmObject) -> str:
    return f"transform({parse_records_sql(_record_type(crm_object))}, {_field_array_lambda_sql(crm_object)})"


def _record_errors_sql(crm_object: CrmObject, patterns: Mapping[str, str]) -> str:
    """Return SQL for each record's first error as an index into :data:`RECORD_ERROR_CODES`, or null if it is valid."""
    value_exprs = {
        column: f"record.texts[{index}]"
        for index, column in enumerate(crm_object.columns)
    }
    type_mismatches = [
        _is_invalid_value_sql(value_exprs[name], data_type, patterns[data_type])
        for name, data_type in crm_object.columns.items()
        if data_type != TEXT
    ]
    # Mask leading brackets in strings, so any value that still starts with one is an object or an array.
    masked_json = r"""regexp_replace(record.raw_data, r'"[\[{]', '"_')"""
    masked_values = f"transform(array(from_json({masked_json}, '{_record_type(crm_object)}')), {_field_array_lambda_sql(crm_object)})[0]"
    has_nested_value = f"exists(record.texts, text -> {_IS_NESTED_JSON}) AND exists({masked_values}, text -> {_IS_NESTED_JSON})"
    non_null_flags = [
        f"int({_normalize_null_sql(value_exprs[column])} IS NOT NULL)"
        for column in crm_object.exactly_one_of
    ]
    conditions = {
        "missing_id": f"{_normalize_null_sql(value_exprs['id'])} IS NULL",
        "bad_value": " OR ".join([*type_mismatches, f"({has_nested_value})"]),
        "member_rule": (
            f"{' + '.join(non_null_flags)} != 1" if non_null_flags else "false"
        ),
    }
    branches = " ".join(
        f"WHEN {conditions[error_code]} THEN {index}"
        for index, error_code in enumerate(RECORD_ERROR_CODES)
    )
    return f"transform(records, record -> CASE {branches} END)"


def _is_invalid_value_sql(value_sql: str, data_type: str, pattern: str) -> str:
    is_valid = rf"{value_sql} RLIKE r'\A({pattern})\z' AND try_cast({value_sql} AS {data_type}) IS NOT NULL"
    return (
        f"({value_sql} NOT IN ({sql_literal_list(NULL_TOKENS)}) AND NOT ({is_valid}))"
    )
