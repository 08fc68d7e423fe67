"""Text normalisation and tokenisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_name(name: Column | str) -> Column:
    """Normalise a name to lowercase Unicode NFC, collapsing repeated spaces and trimming both ends.

    Spark has no function for Unicode normalisation, so this calls the ICU library that ships with it.
    """
    nfc_name = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), name, F.lit(False)
    )
    return F.trim(
        F.regexp_replace(F.lower(F.when(F.isnotnull(name), nfc_name)), " +", " ")
    )


def words(text: Column | str) -> Column:
    """Tokenise text in any script into lowercase words. Return an empty array for null input."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]++"), 0)
    return F.coalesce(tokens, F.array())


def bigrams(tokens_col: str) -> Column:
    """Build space-separated bigrams from adjacent words in an array column."""
    count = F.greatest(F.size(tokens_col) - 1, F.lit(0))
    return F.zip_with(
        F.slice(tokens_col, 1, count),
        F.slice(tokens_col, 2, count),
        lambda left, right: F.concat_ws(" ", left, right),
    )
