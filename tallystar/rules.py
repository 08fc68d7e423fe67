"""Rules for parsing raw export text into typed values and generating keys."""

from dataclasses import dataclass

# Null markers that spreadsheets and data tools write to CSV exports.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# An assignment is one person on one client's project. It is the only join key between entries and allocations.
CLIENT_PROJECT_KEYS = ["client", "project"]
ASSIGNMENT_KEYS = ["client", "project", "person"]

HOURS_PER_DAY = 8.0
HOURS_PER_WEEK = 40.0
# Planned hours are sums of fractions, so a difference below this is floating-point noise.
HOURS_TOLERANCE = 0.000001


@dataclass(frozen=True)
class Rules:
    """Per-deployment settings for parsing exports and generating surrogate keys.

    Attributes:
        null_tokens: Strings treated as null in any column.
        extra_date_formats: Fallback Spark datetime patterns for dates that match no built-in format.
        key_width: Number of SHA-256 hex digits kept in a key. 15 digits hold 60 bits, giving a collision
            probability of 0.4% for 10^8 keys and 35% for 10^9, so a very large star schema needs more.
    """

    null_tokens: tuple[str, ...] = NULL_TOKENS
    extra_date_formats: tuple[str, ...] = ()
    key_width: int = 15

    def __post_init__(self) -> None:
        if not 1 <= self.key_width <= 64:
            raise ValueError(f"key_width must be from 1 to 64, not {self.key_width}")


DEFAULT_RULES = Rules()
