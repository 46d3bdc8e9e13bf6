"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.brute_force import Corpus
from tests.support import table

SYLLABLES = {
    "north": "sk or ne vik hal den bjo rg fj el stad ul".split(),
    "south": "ma ri lo ca zi one pe tto gli a cci no".split(),
    "east": "до ма ни ков ра сто ле ви ць ба".split(),
}
# Column names that the operators also use internally.
CLASHING_COLUMNS = (
    "key doc score spans node row names votes quality _word _bits _salt".split()
)


def generate_prose(seed: int, n_words: int, lang: str = "north") -> str:
    """Generate deterministic sentences in a synthetic language."""
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


EDGE_CASE_ROWS: Corpus = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\x0b\x0c "),
    (903, "12 + 34 = ?"),
    (904, "\0 a\0b   é İstanbul ΟΔΟΣ 😀😀 日本語のテキスト"),
    (905, generate_prose(905, 30_000)),
    (906, "a" * 40_000),
    (-(2**63), generate_prose(907, 40)),
    (2**63 - 1, generate_prose(907, 40)),
]
# A duplicate row, one id with two different texts, and rows with null ids.
NON_UNIQUE_ID_ROWS: Corpus = [
    (950, generate_prose(950, 60)),
    (950, generate_prose(950, 60)),
    (951, generate_prose(951, 60)),
    (951, generate_prose(952, 60)),
    (None, generate_prose(953, 60)),
    (None, None),
]


def documents(spark: SparkSession, corpus: Corpus) -> DataFrame:
    """Build a DataFrame from the corpus, with extra columns to expose name collisions."""
    df = table(spark, corpus, "doc_id long, text string")
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def collect_corpus(docs: DataFrame) -> list[tuple]:
    """Collect sorted (doc_id, text) pairs, asserting that the other columns are unchanged."""
    assert docs.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    rows = docs.collect()
    assert all(list(row[2:]) == CLASHING_COLUMNS for row in rows)
    return sort_rows(row[:2] for row in rows)


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
