"""Synthetic corpus generators and pure-Python reference implementations of the operators."""

import random
import re
from fractions import Fraction
from itertools import combinations

from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally, plus some that need escaping.
CONFLICTING_COLUMN_NAMES = "id row group hash digest count score kept size shard slot ids root text_key key _word a.b c`d".split()


def generate_words(seed, count, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def prose(seed, count, vocabulary=5000):
    return " ".join(generate_words(seed, count, vocabulary))


def insulting(seed, count):
    """Generate synthetic toxic text, using a few invented words as placeholders for insults."""
    rng = random.Random(seed)
    words = generate_words(seed, count)
    for position in rng.sample(range(count), 2 + count // 60):
        words[position] = rng.choice(
            ["Grubnik", "snorfle,", f"zänk{rng.choice('aeiou')}{rng.randrange(50)}"]
        )
    return " ".join(words)


def replace_random_words(text, seed, num_replacements):
    """Replace `num_replacements` randomly chosen words in `text` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def with_conflicting_columns(df):
    extra_columns = (
        lit("clash").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def documents(spark, rows):
    """Create a multi-partition (doc_id, text) DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def jaccard(left, right):
    return Fraction(len(left & right), len(left | right)) if left and right else 0


def shingles(text, shingle_size):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(1, len(words) - shingle_size + 1))
    } - {()}


def compute_expected_components(rows, shingle_size, threshold):
    """Map each id to the smallest id in its connected component of similar texts. Rows are (unique id, text)."""
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id in combinations(shingle_sets, 2):
        low, high = sorted((component_ids[left_id], component_ids[right_id]))
        if low != high and jaccard(
            shingle_sets[left_id], shingle_sets[right_id]
        ) >= Fraction(str(threshold)):
            component_ids = {
                doc_id: low if component_id == high else component_id
                for doc_id, component_id in component_ids.items()
            }
    return component_ids
