"""Language identification: known words first, then ever shorter character n-grams.

Each word a language model knows adds its log frequency in every language. An
unknown word is scored by its 5-character n-grams, if any are known, else by
those of 4 characters, and so on. Words are runs of letters, in lower case.

The model is fitted on at most ``sample_docs`` labelled rows of each language,
those with the smallest hash of their id, and keeps at most ``max_words``
words of each language. Everything else covers whole texts of all rows.

A text that is NULL or has no letter is ``und`` with score 0, and so is every
text if there is nothing to learn from. Rows without an id or language are
never learned from. Equal languages resolve to the first by name.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tallyflow.llm.texts import text_slices

SAMPLE_DOCS = 1000
MAX_WORDS = 20_000
UNKNOWN = "und"
_LONGEST = 5
_WORD = re.compile(r"[^\W\d_]+")
_REMEMBERED = 200_000  # unknown words whose scores a task keeps


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


class _Table:
    """Smoothed log frequencies of some strings in each language, one row each."""

    def __init__(self, names: list[str], langs: np.ndarray, counts: np.ndarray, n_langs: int):
        self.rows = {name: i for i, name in enumerate(dict.fromkeys(names))}
        total = np.zeros((len(self.rows), n_langs), np.float32)
        np.add.at(total, (np.fromiter(map(self.rows.__getitem__, names), np.int64, len(names)), langs), counts)
        self.scores = np.log((total + 0.5) / (total.sum(axis=0) + 0.5 * (len(total) + 1))).astype(np.float32)


class LanguageModel:
    """Log frequencies of words and n-grams in each language."""

    def __init__(self, counts: Iterable[tuple[str, str, int]]):
        counts = list(counts)
        self.langs = sorted({lang for lang, _, _ in counts})
        index = {lang: i for i, lang in enumerate(self.langs)}
        langs = np.array([index[lang] for lang, _, _ in counts], np.int64)
        seen = np.array([count for *_, count in counts], np.float32)
        self.words = _Table([word for _, word, _ in counts], langs, seen, len(index))
        self.grams = {}
        for n in range(1, _LONGEST + 1):
            own = [_grams(word, n) for _, word, _ in counts]
            sizes = np.fromiter(map(len, own), np.int64, len(own))
            self.grams[n] = _Table([g for grams in own for g in grams], np.repeat(langs, sizes), np.repeat(seen, sizes), len(index))

    def word_score(self, word: str) -> np.ndarray:
        row = self.words.rows.get(word)
        if row is not None:
            return self.words.scores[row]
        for n in range(_LONGEST, 0, -1):
            table = self.grams[n]
            rows = [row for g in _grams(word, n) if (row := table.rows.get(g)) is not None]
            if rows:
                return table.scores[rows].mean(axis=0)
        return np.zeros(len(self.langs), np.float32)


class _Scorer(dict):
    """Row numbers of words in a growing table of scores."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.table = model, np.zeros((1024, len(model.langs)))

    def __missing__(self, word: str) -> int:
        n = len(self)
        if n == len(self.table):
            self.table = np.concatenate((self.table, np.zeros_like(self.table)))
        self.table[n] = self.model.word_score(word)
        self[word] = n
        return n

    def predict(self, text: str | None) -> tuple[str, float]:
        text = (text or "").lower()
        if not self.model.langs or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        if len(self) > _REMEMBERED:
            self.clear()
        rows = [self[w] for w in _WORD.findall(text)]
        total = self.table[rows].sum(axis=0)
        best = int(total.argmax())
        return self.model.langs[best], float(1 / np.exp(total - total[best]).sum())


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, max_words: int = MAX_WORDS) -> LanguageModel:
    """A model of the languages in ``labelled (doc_id, text, lang)``."""
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.where("doc_id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
              .withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= sample_docs)
              .select("doc_id", "lang").distinct())
    # ``sample_docs`` bounds the broadcast, and so the texts stay where they are
    words = (labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
             .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
             .groupBy("lang", "word").count())
    frequent = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = words.withColumn("n", F.row_number().over(frequent)).where(F.col("n") <= max_words)
    return LanguageModel((r.lang, r.word, r["count"]) for r in top.select("lang", "word", "count").toLocalIterator())


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select(*kept)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by ``max_words``

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in text_slices(batches):
            found = [scorer.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array([x[0] for x in found], pa.string()),
                                   pa.array([x[1] for x in found], pa.float64())],
                                  names=[*batch.schema.names, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(run, StructType(docs.schema.fields + added))


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of all ids, kept from learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each of the ``documents``, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit(docs.where(~held_out()))
    return (predict_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
