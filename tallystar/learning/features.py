"""Training cutoff and categorical feature helpers shared by the models."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.dates import utc_midnight

# Models are trained on data before this date. Data on or after it is used for scoring and evaluation.
TRAINING_CUTOFF = datetime.date(2025, 7, 1)


def logged_before(cutoff: datetime.date) -> Column:
    """Return a predicate for entries logged before 00:00 UTC on the cutoff date."""
    return F.col("logged_at") < utc_midnight(F.lit(cutoff))


def feature_terms(**columns: Column | str) -> Column:
    """Build an array of ``name=value`` terms for feature hashing.

    Hashing needs no vocabulary, so model size is independent of cardinality and missing or unseen values
    need no special handling.
    """
    return F.array(
        *[F.concat_ws("=", F.lit(name), column) for name, column in columns.items()]
    )
