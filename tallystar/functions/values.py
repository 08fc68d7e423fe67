"""Parse exported strings into typed values.

A value is *missing* if it is null or a null token, and *unparseable* if it is present but invalid for its type.
Both become null; these parsers never raise. Spark's casts are too lenient for validation: they accept ``2025`` as
a date, ``1d`` as a number and ``y`` as a boolean. The full string is therefore checked against a pattern first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.quoting import identifier, literal
from tallystar.rules import DEFAULT_RULES, NULL_TOKENS, Rules

_ISO_DATE = literal(
    r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_MONTH_FIRST_DATE = literal(r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z")
_DECIMAL = literal(r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z")


def _missing_sql(column: str, rules: Rules) -> str:
    if not rules.null_tokens:
        return f"{column} IS NULL"
    # Most values are longer than any null token, and a length check is far cheaper than a lookup.
    max_token_bytes = max(len(token.encode()) for token in rules.null_tokens)
    tokens = ", ".join(map(literal, rules.null_tokens))
    return f"({column} IS NULL OR octet_length({column}) <= {max_token_bytes} AND {column} IN ({tokens}))"


def _value_sql(name: str, rules: Rules) -> str:
    """Return SQL for the column to parse. Custom null tokens like -999 need masking; standard ones never parse."""
    column = identifier(name)
    if set(rules.null_tokens) <= set(NULL_TOKENS):
        return column
    return f"IF({_missing_sql(column, rules)}, NULL, {column})"


def is_missing(name: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a string column is null or equals a null token."""
    return F.expr(_missing_sql(identifier(name), rules))


def read_text(name: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the string unchanged, or null if it is missing."""
    column = identifier(name)
    return F.expr(f"IF({_missing_sql(column, rules)}, NULL, {column})")


def read_date(name: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Parse a valid date from ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``, ``M/d/yyyy`` or a configured extra format."""
    value = _value_sql(name, rules)
    fallbacks = [
        f"try_to_date({value}, {literal(pattern)})"
        for pattern in rules.extra_date_formats
    ]
    return F.expr(f"""CASE WHEN {value} RLIKE {_ISO_DATE} THEN try_cast({value} AS DATE)
                 WHEN {value} RLIKE {_MONTH_FIRST_DATE}
                     THEN try_cast(regexp_replace({value}, {_MONTH_FIRST_DATE}, '$3-$1-$2') AS DATE)
                 ELSE coalesce({", ".join([*fallbacks, "NULL"])}) END""")


def read_number(name: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Parse a finite double. The sign, decimal point, exponent and surrounding spaces are optional."""
    value = _value_sql(name, rules)
    # Modulo infinity leaves finite values unchanged and turns overflow into NaN, so only one cast is needed.
    finite_sql = f"nanvl(try_cast({value} AS DOUBLE) % double('Infinity'), NULL)"
    return F.expr(f"CASE WHEN {value} RLIKE {_DECIMAL} THEN {finite_sql} END")


def read_flag(name: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Parse exactly ``Yes`` as true and exactly ``No`` as false. Anything else becomes null."""
    return F.expr(
        f"CASE {_value_sql(name, rules)} WHEN 'Yes' THEN true WHEN 'No' THEN false END"
    )
