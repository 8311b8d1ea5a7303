"""Token counts of texts under a unigram piece model, without tokenizing them word by word.

The distinct words of a batch form a trie.  The best score of any way to cut a
word's start into pieces depends on that start alone, so it is computed once
for each node, and all words below the node share it.  A word's token count is
read where the word ends.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termdex.llm.words import code_words, slices

WORD_START = "▁"


def read_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a sentencepiece model with log probabilities by Zipf's law over their order."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / (k + 1) for k in range(len(pieces))))
    return {p: -math.log(k + 1) - total for k, p in enumerate(pieces)}


class TrieCounter:
    """Counts the pieces in the best cut of each word.

    A character that no piece covers costs one token for each of its bytes, at
    a score below that of any piece.  Among cuts of equal score, the one whose
    last piece is longest counts.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.byte = min(pieces.values(), default=0.0) - 10.0
        self.ends = {p[-1] for p in pieces}

    def counts(self, words: list[str]) -> np.ndarray:
        """Token counts of ``words``, each taken with the mark that starts a word."""
        pieces, longest = self.pieces, self.longest
        result = np.zeros(len(words), np.int64)
        # In sorted order the trie is walked depth first: ``scores`` and
        # ``sizes`` hold the nodes on the path to the current word.
        scores, sizes, before = [0.0], [0], ""
        for k in sorted(range(len(words)), key=words.__getitem__):
            word = WORD_START + words[k]
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1 :], sizes[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                n_bytes = len(word[end - 1].encode())
                best, size = scores[end - 1] + n_bytes * self.byte, sizes[end - 1] + n_bytes
                if word[end - 1] in self.ends:
                    for start in range(max(0, end - longest), end):
                        score = pieces.get(word[start:end])
                        if score is not None and scores[start] + score > best:
                            best, size = scores[start] + score, sizes[start] + 1
                scores.append(best)
                sizes.append(size)
            result[k], before = sizes[-1], word
        return result


@lru_cache(maxsize=1)
def _counter(pieces: tuple) -> TrieCounter:
    return TrieCounter(dict(pieces))


def _rows(pieces: tuple):
    def run(batches):
        counter = _counter(pieces)
        for batch in batches:
            for part in slices(batch, "text", 16_000_000):
                coded = code_words(part.column("text"), lower=False)
                tokens = np.concatenate(([0], np.cumsum(counter.counts(coded.words.to_pylist())[coded.codes])))
                yield pa.record_batch({
                    "id": part.column("id"), "n_words": coded.counts(), "n_tokens": np.diff(tokens[coded.offsets]),
                })

    return run


def count_tokens(docs: DataFrame, pieces: dict[str, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, n_words, n_tokens)`` of every row of ``docs``.

    ``pieces`` maps each piece to its log probability.  Words are what white
    space separates; a null, empty or blank text has none and no tokens.
    Other columns of ``docs`` are ignored.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    return rows.mapInArrow(_rows(tuple(pieces.items())), f"id {id_type}, n_words long, n_tokens long").withColumnRenamed(
        "id", id_column
    )
