"""Small synthetic corpora for tests."""

from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra sé ti vö zu".split()
WORDS = [
    "".join(parts) for length in (2, 3) for parts in product(_SYLLABLES, repeat=length)
]

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = """
    id text_hash row count start end length spans kept score node bucket words window position
    n_bytes n_tokens n_words toxic item_id group index chunks digest partition ids matches
""".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random sentences. Texts from different seeds share no long passages."""
    random = Random(seed)
    words = random.choices(WORDS, k=num_words)
    return " ".join(word + "." * (random.random() < 0.1) for word in words)


def create_corpus_df(spark: SparkSession, texts) -> DataFrame:
    """Create a corpus DataFrame from `(doc_id, text)` pairs, or from texts numbered from 0."""
    rows = [
        item if isinstance(item, tuple) else (n, item) for n, item in enumerate(texts)
    ]
    docs = create_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.withColumns(
        dict.fromkeys(CLASHING_COLUMNS, lit("not for the operator"))
    )


def collect_by_doc_id(result: DataFrame) -> dict:
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = result.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


REPEATED = generate_prose(901, 80)
TIED = generate_prose(902, 80)
NAMELESS = generate_prose(903, 80)
LONG = generate_prose(904, 60_000)

# Covers nulls in each column; empty, blank and very long texts; a duplicate row; and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, REPEATED),
    (4, REPEATED),
    (4, TIED),
    (None, NAMELESS),
    (None, None),
    (-5, LONG),
    (2**62, "😀\0é"),
]
