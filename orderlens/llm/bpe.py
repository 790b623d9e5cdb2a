"""Byte-pair encoding by a tokenization automaton.

The merges of a tokenizer are compiled, in order of priority, into a deterministic automaton
whose arcs are tokens and whose accepted paths are exactly the token sequences that merging
produces. Merge number k, (a, b) -> c, applies one *merge gadget*: after token ``a`` a copy of
its state without the arc ``b`` is entered from now on, and every state that has an arc ``a``
gets an arc ``c`` to where ``b`` led. All arcs of one token lead to one state, so a state is
named by its token, and the copies made for it differ only by the time of the merge. An arc is
looked up by following the gadgets back in time, and then kept in a transition table.

Encoding walks a word left to right. Every prefix of a word has one accepted path, so each
position is reached at most once, and the path to the end of the word is its encoding. Decoding
emits the labels of the arcs.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Unicode white space, which separates words and is not encoded.
SPACE = r"\t-\r \x85\xa0  -     　"
#: Control characters that str.split takes for white space and the tokenizer doesn't.
ODD_SPACE = regex.compile(r"[\x1c-\x1f]").search
#: Entries of a worker's tables of results, which only save time, and the longest key kept.
TABLE_ENTRIES = 120_000
LONGEST_KEPT = 80


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: printable Latin-1 bytes stand for
    themselves, the others for the letters from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Kept(dict):
    """Results of ``compute`` by argument. When ``TABLE_ENTRIES`` are held, they become the old
    generation, from which those still asked for are taken over; the rest is forgotten."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute, self.old = compute, {}

    def __missing__(self, key: str):
        found = self.old.get(key)
        if found is None:
            found = self.compute(key)
            if len(key) > LONGEST_KEPT:
                return found
        if len(self) >= TABLE_ENTRIES:
            self.old = dict(self)
            self.clear()
        self[key] = found
        return found


class MergeAutomaton:
    """The deterministic automaton of a list of merges."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.vocab, self.word_end = vocab, word_end
        self.labels = {i: token for token, i in vocab.items()}
        self.made_at: dict[int, int] = {}  # merge that made a token; letters are there from 0
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged_at: dict[tuple[int, int], int] = {}
        self.table: dict[tuple[int, int], bool] = {}
        self.usable = {t: i for t, i in vocab.items() if len(t.removesuffix(word_end)) == 1}
        for k, (left, right) in enumerate(merges, 1):
            self._add_gadget(k, vocab.get(left), vocab.get(right), left + right)
        self.last = {t.removesuffix(word_end): i for t, i in self.usable.items()
                     if not word_end or t.endswith(word_end)}
        inner = {t: i for t, i in self.usable.items() if not word_end or not t.endswith(word_end)}
        #: Every beginning of a token inside a word, with the token's id if it is a whole one.
        self.starts = {t[:n]: inner.get(t[:n]) for t in inner for n in range(1, len(t) + 1)}

    def _add_gadget(self, k: int, left: int | None, right: int | None, text: str) -> None:
        made = self.vocab.get(text)
        if left is None or right is None or made is None or made in self.parts:
            return
        if not self._arc(left, right, k - 1):
            return  # the pair never stands side by side, so the new arc leads nowhere
        self.merged_at[left, right] = k
        self.parts[made], self.made_at[made] = (left, right), k
        self.usable[text] = made

    def _arc(self, state: int, token: int, time: int) -> bool:
        """Whether, after merge ``time``, ``token`` may follow in the state after ``state``."""
        while True:
            gone = self.merged_at.get((state, token))
            if gone is not None and gone <= time:
                return False
            state_made, token_made = self.made_at.get(state, 0), self.made_at.get(token, 0)
            if not state_made and not token_made:
                return True
            if token_made >= state_made:  # this arc was added wherever its first part led on
                token, time = self.parts[token][0], min(time, token_made)
            else:  # this state was copied from the one after its second part
                state, time = self.parts[state][1], state_made - 1

    def follows(self, state: int, token: int) -> bool:
        """The transition table, filled as arcs are first used."""
        known = self.table.get((state, token))
        if known is None:
            if len(self.table) >= 2 * TABLE_ENTRIES:
                self.table.clear()
            known = self.table[state, token] = self._arc(state, token, len(self.labels) * 2)
        return known

    def _arcs(self, word: str, start: int) -> list[tuple[int, int]]:
        """The tokens that stand in ``word`` at ``start``: (end, token), the longest last."""
        found, starts, n = [], self.starts, len(word)
        for end in range(start + 1, n):
            piece = word[start:end]
            if piece not in starts:
                break
            if (token := starts[piece]) is not None:
                found.append((end, token))
        if (token := self.last.get(word[start:])) is not None:
            found.append((n, token))
        return found

    def encode(self, word: str) -> list[int]:
        """Token ids of one word, given in the letters of ``byte_letters``.

        The walk tries long arcs first and steps back from dead ends; since one path leads to
        each position, none is tried twice."""
        path: list[int] = []
        ends, arcs, n, table = [0], [self._arcs(word, 0)], len(word), self.table
        while ends[-1] < n:
            left = arcs[-1]
            while left:
                end, token = left.pop()
                if not path or table.get((path[-1], token)) or self.follows(path[-1], token):
                    path.append(token)
                    ends.append(end)
                    arcs.append(self._arcs(word, end) if end < n else [])
                    break
            else:
                path.pop(), ends.pop(), arcs.pop()
        return path

    def decode(self, ids: list[int], separator: str = " ") -> str:
        return separator.join(self.labels[i] for i in ids)


class WordTokenizer:
    """A lower-casing word tokenizer: its definition is the text of a ``tokenizers`` JSON file
    with a BPE model, end-of-word marks and byte letters."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.automaton.labels |= {i: t for t, i in self.special.items()}
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                  if p["type"] == "Split"]
        self.words = regex.compile(splits[0].replace(r"\s", SPACE)).findall
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.spaces = regex.compile(f"[{SPACE}]+").split
        self.letters = byte_letters()
        self.known, self.known_words = Kept(self._chunk), Kept(self._word)

    def _word(self, word: str) -> list[int]:
        letters = self.letters
        return self.automaton.encode("".join([letters[b] for b in word.encode()]))

    def _chunk(self, chunk: str) -> tuple[bytes, str]:
        """Ids (as 32-bit integers) and labels of a piece of text without white space."""
        ids: list[int] = []
        for piece in self.cut(chunk) if "<" in chunk else (chunk,):
            if piece in self.special:
                ids.append(self.special[piece])
            elif piece:
                if not piece.isascii():
                    # Letter by letter, as the format asks: a final capital sigma is no exception.
                    piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
                for word in self.words(piece.lower()):
                    ids += self.known_words[word]
        return array("i", ids).tobytes(), self.automaton.decode(ids)

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids of a whole text as 32-bit integers, and the text that they decode to."""
        chunks = self.spaces(text) if ODD_SPACE(text) else text.split()
        found = list(map(self.known.__getitem__, chunks))
        return b"".join([ids for ids, _ in found]), " ".join([x for _, x in found if x])


_COMPILED: dict[int, WordTokenizer] = {}


def compiled(definition: str) -> WordTokenizer:
    """The tokenizer of ``definition``, compiled once in each worker process."""
    key = hash(definition)
    if key not in _COMPILED:
        _COMPILED.clear()
        _COMPILED[key] = WordTokenizer(definition)
    return _COMPILED[key]


def encode_documents(docs: DataFrame, definition_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: ``id_col``, ``token_ids`` (array of int)
    and ``decoded`` (the labels of its tokens joined by spaces), one row per input row.

    The definition is read once, where the job is started, and broadcast; its size is that
    of a vocabulary file. A NULL text counts as empty: no tokens and an empty ``decoded``.
    Other columns are ignored, whatever their names. Ids may repeat or be NULL; each row is
    encoded by itself.
    """
    with open(definition_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = compiled(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                done = [tokenizer.encode(t.as_py() or "") for t in part.column(1)]
                ends = np.cumsum([0, *(len(ids) // 4 for ids, _ in done)]).astype(np.int32)
                values = np.frombuffer(b"".join(ids for ids, _ in done), np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.ListArray.from_arrays(ends, pa.array(values)),
                    pa.array([text for _, text in done], pa.string())],
                    names=[id_col, "token_ids", "decoded"])

    picked = docs.select(id_col, text_col)
    kind = picked.schema[id_col].dataType.simpleString()
    return picked.mapInArrow(encode, f"`{id_col}` {kind}, token_ids array<int>, decoded string")
