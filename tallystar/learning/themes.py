"""Extract recurring themes from free-text notes.

Notes are only a few words long, too short for topic modelling, but they contain recurring phrases such as
"error handling" or "rework at no charge". Two adjacent words form a *collocation* if they co-occur in many
notes, and far more often than their individual frequencies predict. A *theme* is a maximal sequence of
consecutive collocations.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.keys import fingerprint
from tallystar.functions.measures import billable_hours, sum_logged_hours, share, total
from tallystar.jobs import job
from tallystar.operators.cleaning import deduplicate_valid_entries
from tallystar.operators.combine import join_lookup
from tallystar.runtime import materialize
from tallystar.sources.tables import TIME_ENTRIES

# English articles, conjunctions, prepositions and particles. Allowed inside a theme, but not at its start or end.
STOP_WORDS = (
    "a",
    "an",
    "and",
    "as",
    "at",
    "by",
    "for",
    "from",
    "in",
    "into",
    "of",
    "on",
    "or",
    "out",
    "over",
    "the",
    "then",
    "through",
    "to",
    "up",
    "while",
    "with",
)

_STOP_WORD_PATTERN = rf"(?:{'|'.join(STOP_WORDS)})(?![\p{{L}}\p{{M}}'-])"
_WORD_PATTERN = rf"(?!{_STOP_WORD_PATTERN})\p{{L}}[\p{{L}}\p{{M}}'-]*+"
# Matches each word and captures the bigram it starts, unless punctuation separates the two words.
_BIGRAM_PATTERN = rf"(?<![\p{{L}}\p{{M}}'-])(?=({_WORD_PATTERN} (?:{_STOP_WORD_PATTERN} )*+{_WORD_PATTERN})?){_WORD_PATTERN}"
_MEASURES = ("entry_count", "hours_logged", "billable_hours")


def aggregate_notes(entries: DataFrame) -> DataFrame:
    """Aggregate valid entries by note and task, and tokenise each note into ``words`` and bigrams (``pairs``)."""
    valid_entries = deduplicate_valid_entries(
        entries, "task", "note", "hours_logged", "billable"
    )
    note_totals = valid_entries.groupBy("note", "task").agg(
        F.count("*").alias("entry_count"), sum_logged_hours(), billable_hours()
    )
    words, bigrams = (
        F.regexp_extract_all(F.lower("note"), F.lit(_BIGRAM_PATTERN), group)
        for group in (0, 1)
    )
    note_key = fingerprint("note", "task").alias("note_key")
    return note_totals.select(
        note_key, "task", *_MEASURES, words.alias("words"), bigrams.alias("pairs")
    )


def find_collocations(
    notes: DataFrame, min_support: float, min_npmi: float
) -> DataFrame:
    """Return each frequent bigram (``pair``) with normalised pointwise mutual information of at least ``min_npmi``."""
    (total_entries,) = notes.agg(total("entry_count")).first()
    terms = F.array_remove(F.array_union("words", "pairs"), "")
    term_counts = (
        notes.select(F.explode(terms).alias("term"), "entry_count")
        .groupBy("term")
        .agg(*_sum_columns("entry_count"))
    )
    frequent_terms = term_counts.filter(
        F.col("entry_count") >= max(3, min_support * total_entries)
    )
    surprisal = F.log((total_entries + 1) / F.col("entry_count")).alias("surprise")
    term_surprisals = materialize(frequent_terms.select("term", surprisal), "terms")

    bigrams = term_surprisals.filter(F.col("term").contains(" ")).toDF(
        "pair", "together"
    )
    for side, count in (("left", 1), ("right", -1)):
        keyed_bigrams = bigrams.withColumn(
            "term", F.substring_index("pair", " ", count)
        )
        bigrams = join_lookup(
            keyed_bigrams, term_surprisals.toDF("term", side), ["term"], "inner"
        )
    npmi = (F.col("left") + F.col("right")) / F.col("together") - 1
    return bigrams.filter(npmi >= min_npmi).select("pair")


def extract_note_themes(notes: DataFrame, collocations: DataFrame) -> DataFrame:
    """Merge consecutive collocations into themes, returning one row per distinct ``note_key`` and ``theme``."""
    matched_bigrams = notes.select(
        "note_key", F.posexplode("pairs").alias("place", "pair")
    ).join(collocations, "pair", "left_semi")
    run_id = F.col("place") - F.row_number().over(
        Window.partitionBy("note_key").orderBy("place")
    )
    bigram_runs = (
        matched_bigrams.withColumn("run", run_id)
        .groupBy("note_key", "run")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "pair")))["pair"].alias(
                "pairs"
            )
        )
    )
    first_word = F.substring_index(F.get("pairs", 0), " ", 1)
    suffixes = F.transform(
        "pairs", lambda bigram: F.substr(bigram, F.instr(bigram, " "))
    )
    return bigram_runs.select(
        "note_key", F.concat_ws("", first_word, suffixes).alias("theme")
    ).distinct()


def aggregate_theme_hours(
    entries: DataFrame, min_support: float = 0.001, min_npmi: float = 0.7
) -> DataFrame:
    """Aggregate hours by theme, including the hours logged outside each theme's most frequent task.

    An entry's hours are split evenly among the themes in its note, and entries without one are grouped under a
    null theme, so the hours sum to the total of all valid entries. ``hidden_hours`` are those logged outside the
    ``main_task``: a high ``hidden_share`` indicates work that no single task name captures.

    Args:
        min_support: Minimum fraction of entries whose note must contain a bigram for it to be part of a theme.
            No hours are dropped, since those of rarer phrases go to the null theme.
        min_npmi: Minimum normalised pointwise mutual information between the two words of a bigram.
    """
    notes = materialize(aggregate_notes(entries), "notes")
    themes = extract_note_themes(
        notes, materialize(find_collocations(notes, min_support, min_npmi), "links")
    )
    theme_count = F.count("*").over(Window.partitionBy("note_key"))
    allocated = notes.join(themes, "note_key", "left").withColumns(
        {name: F.col(name) / theme_count for name in ("hours_logged", "billable_hours")}
    )
    totals = (
        allocated.groupBy("theme", "task")
        .agg(*_sum_columns(*_MEASURES))
        .groupBy("theme")
        .agg(
            *_sum_columns(*_MEASURES),
            F.count("*").alias("task_count"),
            F.min(F.struct(-F.col("entry_count"), "task", "hours_logged")).alias(
                "main"
            ),
        )
    )
    hidden_hours = F.col("hours_logged") - F.col("main.hours_logged")
    return totals.select(
        "theme",
        *_MEASURES,
        "task_count",
        F.col("main.task").alias("main_task"),
        hidden_hours.alias("hidden_hours"),
        share(hidden_hours, F.col("hours_logged")).alias("hidden_share"),
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


@job
def note_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours per recurring note theme, to identify work that the task list does not capture."""
    return aggregate_theme_hours(TIME_ENTRIES.read(spark, data_dir))
