"""Business rules as SQL functions. Spark inlines them, so there is no call overhead."""

from __future__ import annotations

from weakref import WeakSet

from pyspark.sql import SparkSession

from tillwise.cleaning.orders import SOLD_STATUSES
from tillwise.functions.dates import TIMESTAMP_PATTERN
from tillwise.functions.money import TO_DECIMAL_SQL, LINE_AMOUNT_SQL

_TIMESTAMP_SQL = "try_cast(text AS TIMESTAMP_NTZ)"
# SQL expression template for each supported strftime directive.
_STRFTIME_DIRECTIVES = {
    "Y": "substr(string({}), 1, 4)",
    "m": "substr(string({}), 6, 2)",
    "d": "substr(string({}), 9, 2)",
    "H": "substr(string({}), 12, 2)",
    "M": "substr(string({}), 15, 2)",
    "S": "substr(string({}), 18, 2)",
    "F": "substr(string({}), 1, 10)",
    "T": "substr(string({}), 12, 8)",
    "f": "date_format({}, 'ss.SSS')",
    "j": "lpad(dayofyear({}), 3, '0')",
    "w": "string(dayofweek({}) - 1)",
    "u": "string(weekday({}) + 1)",
    "W": "lpad((dayofyear({0}) + 6 - weekday({0})) div 7, 2, '0')",
    "U": "lpad((dayofyear({0}) + 7 - dayofweek({0})) div 7, 2, '0')",
    "V": "lpad(weekofyear({}), 2, '0')",
    "s": "string(bigint({} - TIMESTAMP_NTZ '1970-01-01'))",
}


def _build_strftime_sql() -> str:
    """Build the SQL body of strftime. Spark prunes unused directives for a constant pattern."""
    body = "replace(pattern, '%%', chr(1))"
    for directive, template in _STRFTIME_DIRECTIVES.items():
        value_sql = f"if(contains(pattern, '%{directive}'), {template.format(_TIMESTAMP_SQL)}, '')"
        body = f"replace({body}, '%{directive}', {value_sql})"
    return f"""CASE
        WHEN contains(regexp_replace(pattern, '%[%{"".join(_STRFTIME_DIRECTIVES)}]', ''), '%')
        THEN raise_error('strftime does not know a code in ' || pattern)
        WHEN {_TIMESTAMP_SQL} IS NOT NULL THEN replace({body}, chr(1), '%')
    END"""


# Signature -> body.
SQL_FUNCTIONS = {
    "exact(number DOUBLE)": TO_DECIMAL_SQL.format(number="number"),
    "line_revenue(quantity INT, price DOUBLE, discount DOUBLE)": (
        LINE_AMOUNT_SQL.format(price="price", discount="discount")
    ),
    "is_sold(status STRING)": f"status IN {SOLD_STATUSES}",
    "is_valid_time(text STRING)": (
        f"text RLIKE r'{TIMESTAMP_PATTERN}' AND try_cast(text AS TIMESTAMP_NTZ) IS NOT NULL"
    ),
    "strftime(pattern STRING, text STRING)": _build_strftime_sql(),
    "to_hundredths(amount DECIMAL(38, 12))": "cast(round(amount, 2) AS DOUBLE)",
    "percent_of(part DECIMAL(19, 0), whole DECIMAL(19, 0))": (
        "cast(round(try_divide(100 * part, whole), 2) AS DOUBLE)"
    ),
}

_registered_sessions: WeakSet[SparkSession] = WeakSet()


def register_functions(spark: SparkSession) -> None:
    """Register :data:`SQL_FUNCTIONS` as temporary functions, once per session."""
    if spark not in _registered_sessions:
        for signature, body in SQL_FUNCTIONS.items():
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
        _registered_sessions.add(spark)
