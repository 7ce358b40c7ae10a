"""Language identification by prediction with partial matching.

For each language a context tree counts which byte follows each context of up to four bytes
within a word.  A byte's code length under a language is that of its longest known context; each
context that has not seen the byte costs an escape (method C: as likely as the number of different
bytes seen there) and the next shorter one is asked.  The statistics are frozen after training, so a text's
exact code length is a sum over its bytes, and the language with the shortest one is predicted.
Contexts do not reach back beyond the start of a word.

A text that is null or has no letter gives ``und`` with score 0.  Repeated rows are predicted each.  Ties go to the language that
sorts first.  Without any training text every text gives ``und``.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.llm.text_quality import held_out
from featurelake.sources.tables import read_table

ORDER = 4
# For each language: training documents, about; and the contexts with their next byte that its model keeps, the most frequent first.
TRAINING_DOCUMENTS, MODEL_SIZE = 4_000, 100_000
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
REMEMBERED_WORDS = 400_000


class ContextTrees:
    """Frozen context trees of all languages, as code lengths in bits."""

    def __init__(self, languages: list[str], counts: dict[bytes, dict[int, int]]):
        """``counts``: for each context followed by a byte, how often each language (by index) has it."""
        self.languages = languages
        self.seen: list[dict[bytes, int]] = [{} for _ in languages]
        self.total: list[Counter] = [Counter() for _ in languages]
        self.kinds: list[Counter] = [Counter() for _ in languages]
        for gram, by_language in counts.items():
            for k, n in by_language.items():
                self.seen[k][gram] = n
                self.total[k][gram[:-1]] += n
                self.kinds[k][gram[:-1]] += 1
        self.lengths: dict[bytes, int] = {}
        self.table = np.zeros((1024, len(languages)))
        self.words: dict[bytes, int] = {}
        self.word_table = np.zeros((1024, len(languages)))

    def code_length(self, k: int, gram: bytes) -> float:
        """Bits for the last byte of ``gram`` after the bytes before it, in language ``k``."""
        likely = 1.0
        for start in range(len(gram)):
            context = gram[start:-1]
            total, kinds = self.total[k][context], self.kinds[k][context]
            if not total:
                continue
            if n := self.seen[k].get(gram[start:]):
                return -float(np.log2(likely * n / (total + kinds)))
            likely *= kinds / (total + kinds)
        return -float(np.log2(likely / 256))

    def _of_gram(self, gram: bytes) -> int:
        i = self.lengths[gram] = len(self.lengths)
        if i == len(self.table):
            self.table = np.vstack([self.table, np.zeros_like(self.table)])
        self.table[i] = [self.code_length(k, gram) for k in range(len(self.languages))]
        return i

    def _learn_words(self, words: list[bytes]) -> None:
        """Code lengths of words not met before, a trailing space included."""
        at, ends = [], [0]
        lengths = self.lengths
        for word in words:
            word += b" "
            for i in range(len(word)):
                gram = word[max(0, i - ORDER) : i + 1]
                n = lengths.get(gram)
                at.append(self._of_gram(gram) if n is None else n)
            ends.append(len(at))
        sums = np.add.reduceat(self.table[at], ends[:-1], axis=0)
        first = len(self.words)
        self.words.update(zip(words, range(first, first + len(words)), strict=True))
        while len(self.word_table) < len(self.words):
            self.word_table = np.vstack([self.word_table, np.zeros_like(self.word_table)])
        self.word_table[first : len(self.words)] = sums

    def measure(self, text: str) -> np.ndarray:
        """The text's code length in bits under each language."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        if len(self.lengths) > 4 * REMEMBERED_WORDS:
            self.lengths.clear()
        total = np.zeros(len(self.languages))
        words = text.lower().encode("utf-8", "replace").split()
        for start in range(0, len(words), 100_000):
            part = words[start : start + 100_000]
            at = list(map(self.words.get, part))
            if None in at:
                self._learn_words(list(dict.fromkeys(w for w, i in zip(part, at, strict=True) if i is None)))
                at = list(map(self.words.get, part))
            total += self.word_table[at].sum(0)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of the shortest code, and its share of the probability that all languages give the text."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        bits = self.measure(text)
        best = int(np.argmin(bits))
        return self.languages[best], float(1 / np.exp2(np.maximum(bits.min() - bits, -1000)).sum())


def fit_languages(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS, size: int = MODEL_SIZE) -> ContextTrees:
    """Count context trees over documents (doc_id, text, lang) whose lang is not null.

    Of a language with more than ``per_language`` documents, a pseudo-random share of the ids is used.  Each language keeps its own
    ``size`` most frequent contexts, so a rare one is described as fully as a common one.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    shares = {r.lang: min(1.0, per_language / r.n) for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(shares)
    if not languages:
        return ContextTrees([], {})
    limits = F.create_map(*[F.lit(x) for lang in languages for x in (lang, int(shares[lang] * 1_000_000))])
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limits[F.col("lang")])

    def grams(batches):
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts.setdefault(lang, Counter()).update(text.lower().encode("utf-8", "replace").split())
        for lang, words in counts.items():
            found: Counter = Counter()
            for word, n in words.items():
                word += b" "
                for i in range(len(word)):
                    for start in range(max(0, i - ORDER), i + 1):
                        found[word[start : i + 1]] += n
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "gram": list(found), "n": list(found.values())})

    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (
        drawn.select("lang", "text")
        .mapInArrow(grams, "lang string, gram binary, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= size)
        .collect()
    )
    counts: dict[bytes, dict[int, int]] = {}
    for r in top:
        counts.setdefault(bytes(r.gram), {})[languages.index(r.lang)] = r.n
    return ContextTrees(languages, counts)


def predict_languages(docs: DataFrame, model: ContextTrees) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of ``docs`` (doc_id, text)."""

    def run(batches):
        for batch in batches:
            found = [model.predict(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is kept from training for tests."""
    docs = read_table(spark, folder, "documents")
    kept = held_out(F.col("doc_id"), 5, 0)
    predicted = predict_languages(docs, fit_languages(docs.where(~kept)))
    return predicted.select("doc_id", kept.alias("held_out"), "lang_pred", "score")
