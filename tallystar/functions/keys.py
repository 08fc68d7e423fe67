"""Deterministic keys. They depend only on the input text, so separate runs and streams agree without coordination."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.dates import iso_date
from tallystar.rules import DEFAULT_RULES, Rules

# Id columns that make up the fact key, in concatenation order.
FACT_KEY_IDS = ("client_id", "project_id", "task_id", "role_id", "person_id")


def surrogate_key(text: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the truncated lowercase SHA-256 hex digest of a UTF-8 string, or null for null input."""
    return F.substring(F.sha2(text, 256), 1, rules.key_width)


def fact_key_text() -> Column:
    """Concatenate a fact's five ids and ISO date without a separator. Return null if any part is null."""
    return F.concat(*FACT_KEY_IDS, iso_date("date"))


def composite_key(rules: Rules = DEFAULT_RULES) -> Column:
    """Build the fact key. It is not unique: entries for the same allocation, task and day share it."""
    return surrogate_key(fact_key_text(), rules)


def fingerprint(*columns: str) -> Column:
    """Hash multiple columns with SHA-256, so long strings can be compared without shuffling them.

    Each value is length-prefixed to distinguish null from the empty string and keep column boundaries unambiguous.
    """
    values = [F.col(name).cast("string") for name in columns]
    prefixed = [
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    ]
    return F.unhex(F.sha2(F.concat(*prefixed), 256))
