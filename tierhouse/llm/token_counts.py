"""Number of tokens of each document under a unigram vocabulary, without making the tokens.

Counts are exact for unigram models. The default vocabulary file belongs to a BPE model, whose scores are
merge ranks: the best-scoring split then has more pieces than that model's own tokenizer makes, about a
seventh more on prose. Such counts compare documents and sources; they bound a budget from above.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
#: Stands for a space in pieces and opens every word.
SPACE = "▁"
#: How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a task remembers, and the longest among them. Texts without spaces are one word each,
#: and these do not come again.
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED = 64


def load_pieces(path: str) -> dict[str, float]:
    """The ordinary pieces of a model file with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not special(i)}


class PieceCounter:
    """Counts the pieces of the best-scoring split of each word.

    The score of a split is the sum of its pieces' scores. An automaton finds all pieces that
    end at a character, longest first; of equal scores the first wins, as in unigram
    tokenizers. A character that is no piece is unknown, and a run of these is one token.
    """

    def __init__(self, pieces: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.words: dict[str, int] = {}

    def _count_word(self, word: str) -> int:
        n = len(word)
        best, count, unknown = [None] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        best[0], done = 0.0, 0
        for end, (length, score) in [*self.automaton.iter(word), (n, (0, 0.0))]:
            while done < min(end, n):  # every earlier character has all its pieces by now
                done += 1
                if not self._single(word[done - 1]):
                    score_here = best[done - 1] + self.unknown
                    if best[done] is None or score_here > best[done]:
                        best[done], unknown[done] = score_here, True
                        count[done] = count[done - 1] + (not unknown[done - 1])
            if not length:
                break
            start = end + 1 - length
            if best[end + 1] is None or best[start] + score > best[end + 1]:
                best[end + 1], count[end + 1], unknown[end + 1] = best[start] + score, count[start] + 1, False
        return count[n]

    def _single(self, character: str) -> bool:
        return character in self.automaton

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; words start at spaces and carry them as their first character."""
        if not text:
            return 0
        words = text.replace(" ", SPACE).removeprefix(SPACE).split(SPACE)
        new = set(words).difference(self.words)
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.words.clear()
            new = set(words)
        self.words.update((w, self._count_word(SPACE + w)) for w in new)
        total = sum(map(self.words.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.words[word]
        return total


def token_count(spark: SparkSession, text: Column, pieces: dict[str, float]) -> Column:
    """Tokens of a text column under a vocabulary, which is broadcast; 0 for NULL and empty texts."""
    shared = spark.sparkContext.broadcast(pieces)

    @F.pandas_udf("long")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(shared.value)
        for batch in texts:
            yield pd.Series(np.fromiter(map(counter.count, batch), np.int64, len(batch)))

    return run(text)


def count_document_tokens(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's number of tokens, to plan training budgets before any is tokenized."""
    pieces = load_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", "source", token_count(spark, F.col("text"), pieces).alias("n_tokens"))
