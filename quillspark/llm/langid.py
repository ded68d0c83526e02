"""Language identification with one Bloom filter for all languages.

Every slot of the filter holds one bit per language. An n-gram of letters is
looked up in several slots, and the AND of what they hold is the set of all
languages that contain it. A text's score for a language is the share of its
n-grams that the language contains, less the share that would seem to by
chance (the filter's false positives).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .storage import written

GRAM = 3
UNKNOWN = "und"
_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    return _letters


def letter_grams(text: str | None) -> np.ndarray:
    """All runs of three characters in the text's lower-cased words, each word
    with one blank before and after it; packed into one number each."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(_letter_table()[codes], codes, 32)
    codes = np.concatenate([[32], codes, [32]]).astype(np.int64)
    codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
    grams = codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
    return grams[codes[1:-1] != 32]


@dataclass(frozen=True)
class LanguageFilter:
    """``slots`` has a row per slot and a 64-bit word per 64 languages."""

    languages: tuple[str, ...]
    slots: np.ndarray
    hashes: int = 3

    def _places(self, grams: np.ndarray):
        mixed = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for _ in range(self.hashes):
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            yield (mixed >> np.uint64(20)) % np.uint64(len(self.slots))

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], n_slots: int = 1 << 18) -> LanguageFilter:
        languages = tuple(sorted(grams))
        made = cls(languages, np.zeros((n_slots, (len(languages) + 63) // 64 or 1), dtype=np.uint64))
        for n, language in enumerate(languages):
            for places in made._places(grams[language]):
                made.slots[places, n // 64] |= np.uint64(1 << n % 64)
        return made

    def chance(self) -> np.ndarray:
        """Per language, how often an n-gram it lacks seems to be in it."""
        return np.array([np.mean(self.slots[:, n // 64] >> np.uint64(n % 64) & np.uint64(1)) ** self.hashes
                         for n in range(len(self.languages))])

    def predict(self, text: str | None, chance: np.ndarray) -> tuple[str, float]:
        """The best language (the first by name among equals) and its score."""
        grams = letter_grams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        found = np.bitwise_and.reduce([self.slots[p] for p in self._places(grams)])
        hits = np.array([np.count_nonzero(found[:, n // 64] & np.uint64(1 << n % 64)) for n in range(len(self.languages))])
        share = np.clip((hits / len(grams) - chance) / (1 - chance), 0, 1)
        best = int(np.argmax(share))
        return self.languages[best], float(share[best])


def _count_grams(batches):
    for batch in batches:
        languages, grams, counts = [], [], []
        texts: dict[str, list[np.ndarray]] = {}
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts.setdefault(language, []).append(letter_grams(text))
        for language, found in texts.items():
            values, n = np.unique(np.concatenate(found), return_counts=True)
            languages += [language] * len(values)
            grams.append(values)
            counts.append(n)
        yield pa.record_batch([pa.array(languages, pa.string()), pa.array(np.concatenate(grams) if grams else [], pa.int64()),
                               pa.array(np.concatenate(counts) if counts else [], pa.int64())], names=["lang", "gram", "n"])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", docs_per_language: int = 2000,
          grams_per_language: int = 4000) -> LanguageFilter:
    """Learn the languages of ``labelled``.

    ``docs_per_language`` different texts of each language are read (all, if there
    are fewer), those with the smallest hashes. The ``grams_per_language`` most
    frequent n-grams are kept of those that are not far more common in another
    language. Rows with a null text or language are ignored, and copies of a text
    count once.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna().withColumn("text_hash", F.xxhash64("text"))
    place = F.row_number().over(W.partitionBy("lang").orderBy("text_hash"))
    # Written, so that Spark knows how small it is before it plans the join.
    chosen = written(rows.select("lang", "text_hash").distinct().withColumn("place", place).filter(F.col("place") <= docs_per_language).drop("place"), "language-texts")
    texts = rows.join(chosen, ["lang", "text_hash"], "left_semi").groupBy("lang", "text_hash").agg(F.first("text").alias("text"))
    counts = texts.select("lang", "text").mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # An n-gram belongs to a language only where it is about as common as anywhere.
    rates = counts.withColumn("rate", F.col("n") / F.sum("n").over(W.partitionBy("lang")))
    typical = rates.withColumn("highest", F.max("rate").over(W.partitionBy("gram"))).filter("rate >= 0.3 * highest")
    order = W.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = typical.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= grams_per_language)
    grams: dict[str, list[int]] = {}
    for row in top.select("lang", "gram").collect():
        grams.setdefault(row.lang, []).append(row.gram)
    return LanguageFilter.build({k: np.array(v, dtype=np.int64) for k, v in grams.items()})


def identify(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score)`` for every row, from its whole text.

    Texts that are null or hold no letter get ``und`` and the score 0, and so do
    all texts when the model has learned no language. Other columns are ignored.
    """
    chance = model.chance()

    def run(batches):
        for batch in batches:
            found = [model.predict(t, chance) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())], names=[id_col, "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"{id_col} {kind}, lang_pred string, score double")


def keep_known(docs: DataFrame, model: LanguageFilter, min_score: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language, columns unchanged.

    Texts without a letter and texts that score below ``min_score`` go.
    """
    chance, place = model.chance(), docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            found = (model.predict(t, chance) for t in batch.column(place).to_pylist())
            yield batch.filter(pa.array([name != UNKNOWN and score >= min_score for name, score in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of all ids that training leaves out."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2
