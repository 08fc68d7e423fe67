"""Synthetic training data for the PII tagger, for teams with no labelled data of their own.

Real PII is unsafe to share as training data. Instead, synthetic values and hard negatives are inserted into short
corpus excerpts, which give the tagger representative non-PII context.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.batches import map_texts
from tallystar.llm.tables import hash_sample, sanitize_text

SPANS_SCHEMA = "ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# Templates by PII kind. Angle brackets mark the labelled span; braces mark placeholders filled from PLACEHOLDER_SPECS.
PII_TEMPLATES = {
    "email": (
        "<{w}.{w}@{w}.example>",
        "<{w} [at] {w} [dot] com>",
        "<{w}(at){w}.org>",
        "<{w} (at) {w} (dot) net>",
    ),
    "phone": (
        "<({3}) {3}-{4}>",
        "<{3}-{3}-{4}>",
        "<{3}.{3}.{4}>",
        "<+{2} {3} {3} {4}>",
        "Tel: <0{2} {4} {4}>",
    ),
    "secret": (
        'token = "<{h}>"',
        "api_key=<{k}>",
        "TOKEN = '<{H}>'",
        "Bearer <{k}>",
        "password: <{W}{2}{w}>",
        "secret: <{h}>",
        "<sk-{k}>",
        'key = "<{k}>"',
    ),
    "national_id": ("<{3}-{2}-{4}>", "SSN: <{3}-{2}-{4}>"),
    "iban": (
        "<DE{2} {4} {4} {4} {4} {2}>",
        "IBAN <FR{2}{4}{4}{4}{4}{4}{3}>",
        "<ES{2} {4} {4} {4} {4} {4}>",
    ),
    "name": (
        "Mr. <{W} {W}>",
        "Mrs. <{W}>",
        "Dr. <{W} {W}>",
        "Ms. <{W}>",
        "Prof. <{W} {W}>",
    ),
    "address": (
        "<{3} {W} Street>",
        "<{2} {W} Road>",
        "<{4} {W} {W} Avenue>",
        "<{1} {W} Lane>",
    ),
}
# Text that must not be tagged. Shape cannot distinguish cards or IP addresses from other digits; their validators can.
HARD_NEGATIVE_TEMPLATES = (
    "{4}",
    "{2}",
    "{3} {w}",
    "version {1}.{1}.",
    "v{1}.{2}.{1}",
    "{4}-{2}-{2}",
    "{2}/{2}/{4}",
    "{2}:{2}",
    "${3}.{2}",
    "{2}%",
    "{1},{3},{3}",
    "{4}{4}{4}{4}",
    "{4} {4} {4} {4}",
    "{4}-{4}-{4}-{4}",
    "{3}.{3}.{2}.{3}",
    "{3}.{2}.{3}",
    "{W} {W}",
    "{2} {W} {W}",
    "https://{w}.example/{w}/{4}",
    "{w}_{w}",
    "{w} = {2}",
    '{w} = "{w}"',
    "{w}{w}{w}{w}{w}",
    "ISBN {3}-{1}-{3}-{4}{1}-{1}",
    "{4}-{4}",
    "({4})",
    "+{2}",
    "CC BY-NC {1}.{1}.",
    "the key {w}",
    "a secret {W}",
    "the token",
    "password",
    "the road",
    "{W} Street",
    "@{w}",
    "commit {h}",
    "{4}{4}{2}",
    "{W} " * 6,
    "{W} " * 40,
    "{W} {W} {W}. " * 8,
    "{4} " * 20,
    "{2} {3} " * 10,
    "{1}",
    "{3}",
    "{w} {1}.",
    "{W} {W}, {w} {2}.",
    "{1}. {W} {w}",
    "{1} {W}",
    "{3} {W}",
    "{W} {4}",
    "{1} {w}",
)
# Maps each placeholder to (alphabet, minimum length, maximum length).
PLACEHOLDER_SPECS = {
    **{str(length): (string.digits, length, length) for length in range(1, 5)},
    "w": (string.ascii_lowercase, 3, 9),
    "h": ("0123456789abcdef", 24, 64),
    "H": ("0123456789ABCDEF", 24, 64),
    "k": (string.ascii_letters + string.digits, 20, 60),
}
EXCERPT_WORDS = 10
EXAMPLES_PER_EXCERPT = 16


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 4000, text_column: str = "text"
) -> DataFrame:
    """Generate ``num_examples`` rows of ``text`` and ``spans`` from excerpts of a hash-based sample of documents.

    The result depends only on the sampled texts. If there are none, the values are generated without context.
    """
    texts_df = docs.select(sanitize_text(text_column).alias("text"))
    sample_df = hash_sample(
        texts_df, max(1, num_examples // EXAMPLES_PER_EXCERPT), "text"
    )
    excerpts_df = sample_df.agg(
        F.sort_array(
            F.collect_list(map_texts(_extract_excerpts, "string", "text"))
        ).alias("excerpts")
    )
    numbered_df = excerpts_df.withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(num_examples)))
    )
    seeds = F.concat_ws(
        " ", "number", F.get("excerpts", F.try_mod("number", F.size("excerpts")))
    )
    return numbered_df.select(
        map_texts(
            _generate_examples, f"text STRING, spans {SPANS_SCHEMA}", seeds
        ).alias("row")
    ).select("row.*")


def _extract_excerpts(texts: list[str]) -> pa.Array:
    excerpts = []
    for text in texts:
        words = text.split()
        start = random.Random(text).randint(0, max(len(words) - EXCERPT_WORDS, 0))
        excerpt = " ".join(words[start : start + EXCERPT_WORDS])
        # Excerpts are labelled as non-PII, so discard any that could contain real PII.
        excerpts.append("" if re.search(r"[\d@]", excerpt) else excerpt)
    return pa.array(excerpts)


def _generate_examples(seeds: list[str]) -> pa.Array:
    """Generate one example per seed. Each seed is a number followed by the words of an excerpt."""
    rows = []
    for seed in seeds:
        rng, words = random.Random(seed), seed.split()[1:]
        kind = rng.choice([*PII_TEMPLATES, *[None] * 7])
        rendered = re.sub(
            r"\{(.)\}",
            lambda match: _fill_placeholder(match[1], rng),
            rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)),
        )
        prefix, value, suffix = (
            re.split("[<>]", rendered) if kind else (rendered, "", "")
        )
        words = _augment_words(words, rng, beside_value=kind is not None)
        insert_idx = rng.randint(0, len(words))
        before = " ".join([*words[:insert_idx], prefix])
        after = " ".join(
            [suffix + rng.choice(["", "", "", ",", ".", "!"]), *words[insert_idx:]]
        )
        rows.append(
            (
                before + value + after,
                [(kind, len(before), len(before + value))] if kind else [],
            )
        )
    return pa.array(rows, pa.struct({"text": pa.string(), "spans": SPANS_ARROW_TYPE}))


def _augment_words(
    words: list[str], rng: random.Random, beside_value: bool
) -> list[str]:
    """Randomly apply upper case, title case or word repetition, so the tagger learns that these do not indicate PII."""
    variants = [words] * 4 + [[word.upper() for word in words]]
    if words and not beside_value:
        repeated_word = rng.choice(words)
        variants += [
            [word.title() for word in words],
            [repeated_word.title()] * 25,
            [repeated_word.upper()] * 10,
        ]
    return rng.choice(variants)


def _fill_placeholder(placeholder: str, rng: random.Random) -> str:
    if placeholder == "W":
        return _fill_placeholder("w", rng).capitalize()
    alphabet, min_length, max_length = PLACEHOLDER_SPECS[placeholder]
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
