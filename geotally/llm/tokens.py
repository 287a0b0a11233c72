"""Token ids of whole texts, remembering the ids of pieces between spaces."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable

import numpy as np

#: Letters followed by ASCII punctuation other than the apostrophe and the underscore.
WORD_AND_MARKS = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-^`{-~]+)")


class PieceEncoder:
    """Encodes texts with a tokenizer whose words never span white space.

    Such a tokenizer gives a text the ids of its space-separated pieces in order, so
    each distinct piece is encoded once and then looked up. A tokenizer that keeps
    spaces in its words encodes whole texts instead. Ids come as little-endian
    unsigned 32-bit integers.
    """

    def __init__(self, path: str, end_id: int, most_pieces: int = 500_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.end = np.array([end_id], "<u4").tobytes()
        self.most_pieces = most_pieces
        self.known: dict[str, bytes] = {}
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str("x y") if self.tokenizer.pre_tokenizer else []
        self.by_piece = [word for word, _ in split] == ["x", "y"]
        ends = [i for word, i in self.tokenizer.get_vocab().items() if word.endswith("</w>")]
        self.ends_word = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.ends_word[ends] = True
        normal = self.tokenizer.normalizer
        self.lowers = normal is not None and normal.normalize_str("AB") == "ab"

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids with the end id appended; null is the empty text."""
        if not self.by_piece:
            encoded = self.tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
            return [np.array(e.ids, "<u4").tobytes() + self.end for e in encoded]
        pieces = [(t or "").replace("\n", " ").split(" ") for t in texts]
        new = set().union(*pieces).difference(self.known)
        if len(self.known) + len(new) > self.most_pieces:  # keep what is in use now, mostly frequent words
            self.known = {p: self.known[p] for p in set().union(*pieces).intersection(self.known)}
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, p)) + self.end for p in pieces]

    def _learn(self, pieces: set[str]) -> None:
        known = self.known
        marked = {p: m.groups() for p in pieces if not p.isalpha() and (m := WORD_AND_MARKS.fullmatch(p))}
        simple = pieces.difference(marked).union(*marked.values()).difference(known)
        same = {p: low for p in simple if self.lowers and p.isascii() and p.isalpha() and (low := p.lower()) != p}
        simple = simple.difference(same).union(same.values()).difference(known)
        words = [p for p in simple if p.isalpha()]
        for i in range(0, len(words), 5000):
            self._learn_words(words[i:i + 5000])
        self._learn_alone(p for p in simple if not p.isalpha())
        known.update({p: known[low] for p, low in same.items()})
        known.update({p: known[word] + known[marks] for p, (word, marks) in marked.items()})

    def _learn_words(self, words: list[str]) -> None:
        """Encode many words as one text and cut its ids at the ends of words."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):  # lower-casing has split a word
            return self._learn_alone(words)
        raw, ends = ids.tobytes(), (ends * 4).tolist()
        self.known.update({word: raw[a:b] for word, a, b in zip(words, [0, *ends], ends)})

    def _learn_alone(self, pieces: Iterable[str]) -> None:
        pieces = list(pieces)
        for piece, e in zip(pieces, self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)):
            self.known[piece] = np.array(e.ids, "<u4").tobytes()


@functools.lru_cache(maxsize=1)
def piece_encoder(path: str, end_id: int) -> PieceEncoder:
    """One encoder per Python worker, kept for its later tasks."""
    return PieceEncoder(path, end_id)


def text_groups(texts: list[str | None], most_chars: int = 2_000_000) -> Iterable[tuple[int, list[str | None]]]:
    """Cut a list of texts into groups of bounded size: first index and texts."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > most_chars:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text or "")
    if texts:
        yield first, texts[first:]
