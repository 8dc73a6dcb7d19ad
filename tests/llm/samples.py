"""Small test corpora and helpers. All text is synthetic."""

import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from tests.support import sql, table

LONG_TEXT = "\n".join(
    " ".join(f"w{line * 7 + word * 13}" for word in range(40)) for line in range(2_500)
)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (5, "one TWO"),
    (6, "Été à  İstanbul ẞ 梦 🙂\x00 end "),
    (7, "été à  İSTANBUL ẞ 梦 🙂\x00 end "),
    (8, "a repeated row\nof three\nlines"),
    (8, "a repeated row\nof three\nlines"),
    (9, "the first text under a shared id"),
    (9, "quite another sentence, filed beside it"),
    (None, "A Repeated Row\nof three\nlines"),
    (None, "nobody numbered this one"),
    (-10, LONG_TEXT),
    (2**62, LONG_TEXT + " and more"),
]

# Names that collide with the operators' intermediate and output columns.
_CONFLICTING_COLUMNS = """TEXT _0 _1 text_hash kept keep_id content place run score fingerprint component_id shard size serial line
    lines starts bigrams matches ids length offset row token count n_rows host site _salt""".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, rows):
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(None).cast("string").alias(name) for name in _CONFLICTING_COLUMNS)
    )


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_text(seed, n_words, vocab_size=400):
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(vocab_size)}" for _ in range(n_words))


def collect_multiset(df, n_columns=None):
    """Collect the rows as a multiset of tuples, limited to the first ``n_columns`` columns if given."""
    return Counter(tuple(row)[:n_columns] for row in df.collect())


def run_corpus_sql(data_dir, statement):
    return sql(data_dir, statement).fetchall()
