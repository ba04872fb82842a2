"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "one",
    "\x00",
    "a\x1cb\u00a0c\u2003d",
    "İstanbul ΟΔΟΣ 中文 🙂",
    "x" * 70_000,
]
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class TextGenerator:
    """Generate random text with Zipf-like word frequencies, as in natural language."""

    def __init__(
        self, seed: int, alphabet: str = string.ascii_lowercase, n_words: int = 3000
    ):
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(self.random.choices(alphabet, k=self.random.randint(2, 11)))
            for _ in range(n_words)
        ]
        self._weights = [1 / (rank + 5) for rank in range(n_words)]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, self._weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for i in self.random.sample(range(len(words)), n_edits):
            words[i] = self.random.choice(self.vocabulary)
        return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    ).coalesce(3)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is not None, row[key]))


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_deduplicate_passages(
    texts: Sequence[str | None], ngram_size: int
) -> list[list[str]]:
    docs = [reference_split_words(text) for text in texts]
    ngrams_by_doc = [
        [
            " ".join(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        for words in docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduplicated_docs = []
    for words, ngrams in zip(docs, ngrams_by_doc):
        duplicate_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(ngram_size)
        }
        deduplicated_docs.append(
            [word for i, word in enumerate(words) if i not in duplicate_indices]
        )
    return deduplicated_docs


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = reference_split_words((text or "").translate(ASCII_LOWER))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def jaccard_components(texts: Sequence[str | None]) -> list[int]:
    shingles = [shingle_set(text) for text in texts]

    def is_similar(left: set, right: set) -> bool:
        return bool(left) and 7 * len(left & right) >= 3 * (len(left) + len(right))

    pairs = combinations(range(len(shingles)), 2)
    return reference_connected_components(
        len(shingles),
        [
            (left, right)
            for left, right in pairs
            if is_similar(shingles[left], shingles[right])
        ],
    )
