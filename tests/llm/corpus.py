"""Small synthetic text corpora for tests."""

from random import Random

from tests.builders import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names the operators use internally. Their presence in the input must not affect results.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "member",
    "value",
    "score",
    "spans",
    "count",
    "word",
    "row_key",
    "stretch",
)

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé zö".split()


def make_vocabulary(size, seed=0):
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(size)]


def make_random_text(num_words, seed):
    return " ".join(Random(seed).choices(_COMMON_WORDS, k=num_words))


def replace_random_words(text, num_replacements, seed):
    """Replace randomly chosen words with unique, out-of-vocabulary words."""
    words = text.split(" ")
    for index in Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"x{seed}x{index}"
    return " ".join(words)


def table(spark, schema, rows, num_partitions=3):
    """Create a repartitioned DataFrame with extra columns that conflict with internal names."""
    extra_columns = (f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    return (
        make_df(spark, schema, rows)
        .repartition(num_partitions)
        .selectExpr("*", *extra_columns)
    )


def to_sorted_tuples(rows):
    """Convert a DataFrame or an iterable of rows to a sorted list of tuples, nulls first."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


_COMMON_WORDS = make_vocabulary(2000)

EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "One"),
    (9005, "Ünï\u00a0cödé 漢字 🙂\x00 <|endoftext|> it's  \u2003 done\n\n"),
    (None, "a row that has no id at all"),
    (9006, "this whole row comes twice over"),
    (9006, "this whole row comes twice over"),
    (9007, "one id with a first text"),
    (9007, "and the same id with quite another"),
    (9008, make_random_text(60_000, seed=-1)),
]
