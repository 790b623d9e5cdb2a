"""Counting the tokens of texts under a unigram model.

Pre-tokens (words) are looked up once however often they occur. The distinct new ones of a
batch are walked as a trie: in sorted order, each word keeps the forward scores of the prefix
that it shares with the word before, so the scores of a shared prefix are computed once. At the
end of a word the number of tokens on its best path is stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame

WORD_START = "▁"
WORDS_KEPT = 400_000


class UnigramCounter:
    """Counts tokens of words by the path of the highest score through ``pieces`` (log
    probabilities). A character that no piece covers is spelt in bytes, one token each."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.tails = {p[i:] for p in pieces for i in range(len(p))}
        self.byte = min(pieces.values(), default=0.0) - 10.0
        self.counts: dict[str, int] = {}

    def count_words(self, words: Iterable[str]) -> dict[str, int]:
        """Tokens of each distinct word."""
        scores, tokens, before, found = [0.0], [0], "", {}
        pieces, tails = self.pieces, self.tails
        for word in sorted({WORD_START + w for w in words}):
            shared = len(commonprefix((before, word)))
            del scores[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "surrogatepass"))
                best, count = scores[-1] + size * self.byte, tokens[-1] + size
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if piece not in tails:
                        break
                    score = pieces.get(piece)
                    if score is not None and scores[start] + score > best:
                        best, count = scores[start] + score, tokens[start] + 1
                scores.append(best)
                tokens.append(count)
            found[word[1:]], before = tokens[-1], word
        return found

    def count_texts(self, texts: list[str | None]) -> list[tuple[int, int]]:
        """Words and tokens of each text."""
        split = [(t or "").split() for t in texts]
        if len(self.counts) > WORDS_KEPT:
            self.counts.clear()
        self.counts.update(self.count_words({w for ws in split for w in ws} - self.counts.keys()))
        return [(len(ws), sum(map(self.counts.__getitem__, ws))) for ws in split]


def pieces_by_rank(model_file: str) -> dict[str, float]:
    """The pieces of a SentencePiece vocabulary, most frequent first, with log probabilities by
    Zipf's law. (The file is of the BPE kind: it holds ranks instead of probabilities.)"""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    count = model.get_piece_size()
    usable = [i for i in range(count) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(usable) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(usable, 1)}


def count_tokens(docs: DataFrame, pieces: dict[str, float], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words`` and ``n_tokens`` of every row; a NULL text has none.

    ``pieces`` is broadcast; its size is that of a vocabulary. Ids may repeat or be NULL.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                words, tokens = zip(*counter.count_texts(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                    names=[id_col, "n_words", "n_tokens"])

    picked = docs.select(id_col, text_col)
    kind = picked.schema[id_col].dataType.simpleString()
    return picked.mapInArrow(count, f"`{id_col}` {kind}, n_words long, n_tokens long")
