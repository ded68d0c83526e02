"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton reports every vocabulary piece in a word. Dynamic
programming over the ends of these pieces keeps two numbers for each position:
the best score up to it, and how many pieces that takes. Among equal scores the
longest last piece wins, as in the tokenizers library.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 500_000
_counters: dict[str, PieceCounter] = {}


class PieceCounter(dict):
    """Pieces per word; the first words met, which are mostly common ones, are remembered."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.letters = {piece for piece in scores if len(piece) == 1}
        self.pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()

    def __missing__(self, word: str) -> int:
        value = self.best(BLANK + word)
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value

    def best(self, text: str) -> int:
        """Pieces on the best path; an unknown character counts as its UTF-8 bytes."""
        score, count = [0.0] + [float("-inf")] * len(text), [0] * (len(text) + 1)
        strange = set(text) - self.letters
        for start, stop, part in _parts(text, strange):
            if part in strange:
                score[stop], count[stop] = score[start] + self.unknown, count[start] + len(part.encode("utf-8"))
                continue
            for end, (size, gain) in self.pieces.iter(part):
                end += start + 1
                total = score[end - size] + gain
                if total > score[end]:
                    score[end], count[end] = total, count[end - size] + 1
        return count[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a text; null and empty texts have none. Every blank starts a word."""
        words = (text or "").replace(BLANK, " ").split(" ")
        return sum(map(self.__getitem__, words[1:] if not words[0] else words))


def _parts(text: str, strange: set[str]):
    """``(start, end, part)``: unknown characters one by one, and what lies between."""
    start = 0
    for place, letter in enumerate(text if strange else ""):
        if letter in strange:
            if start < place:
                yield start, place, text[start:place]
            yield place, place + 1, letter
            start = place + 1
    if start < len(text):
        yield start, len(text), text[start:]


def load_scores(path: str) -> dict[str, float]:
    """The pieces and scores of a sentencepiece vocabulary file, without special ones."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_tokens)`` for every row, repeated rows included."""

    def run(batches):
        if vocabulary_path not in _counters:
            _counters[vocabulary_path] = PieceCounter(load_scores(vocabulary_path))
        counter = _counters[vocabulary_path]
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(map(counter.count, batch.column(1).to_pylist()), pa.int64())],
                                  names=[id_col, "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"{id_col} {kind}, n_tokens long")
