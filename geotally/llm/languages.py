"""Language of every word of a text, also where languages are mixed within it.

A linear-chain conditional random field labels the words. A word's score for a language is the
sum of learned weights of its letter n-grams, its first and last letters, and the word itself if
it is in the lexicon; learned transitions say how likely the language changes between words.
Forward-backward turns both into a probability per word and language. It is exact over whole
texts. The language of a text is the one with the most words, counted by these probabilities.

The field is fitted on excerpts of labelled texts. They are spliced into chains that change
language now and then, because texts with one label each don't show how languages mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from geotally.llm.common import saved, small_side

UNKNOWN = "und"      # the language of texts without letters
TABLE = 1 << 17      # weights shared by hashed n-grams and affixes
AFFIX = 4            # letters of a prefix or suffix
IN_LEXICON = 3       # occurrences that put a word into the lexicon
CHAIN, SEGMENT = 24, 12  # words of a training chain, and at most of one language in a row
LEAST = 1e-20        # relative likelihood of a language for a word
RESCALED = 8         # words after which probabilities are brought back to a sum of one
BLOCK = 6 << 20      # characters labelled at once, and at least one text

SPANS = "array<struct<start: int, end: int, lang: string>>"
SPAN_LIST = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(len(table)):
        if chr(point).isalpha():
            small = chr(point).lower()
            table[point] = ord(small) if len(small) == 1 else point
    return table


@dataclass
class Words:
    """The words of some texts, and the keys of their features."""
    text: np.ndarray      # which text
    start: np.ndarray     # code points before it in its text
    end: np.ndarray
    first: np.ndarray     # where its letters begin in ``grams``
    grams: np.ndarray     # two hashed n-grams per letter
    affixes: np.ndarray   # hashed prefix and suffix
    key: np.ndarray       # hash of the whole word


def hashed(*letters: np.ndarray) -> np.ndarray:
    """A row of the weight table for letters side by side; their number is part of the hash."""
    out = np.full(len(letters[0]), len(letters) * 0x9E3779B1 % (1 << 32), np.uint32)
    for own in letters:
        out += own
        out *= np.uint32(0x85EBCA6B)
        out ^= out >> np.uint32(15)
    return (out % np.uint32(TABLE)).view(np.int32)


def split_words(texts: list[str]) -> Words:
    """All runs of letters, lower-cased."""
    size = np.array([len(t) for t in texts], np.int64)
    begin = np.cumsum(size + 1) - size  # a separator before each text
    points = np.frombuffer(("\0" + "\0".join(texts) + "\0\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = letter_table()[points]
    is_letter = letters > 0
    change = np.flatnonzero(np.diff(is_letter))
    start, end = change[::2] + 1, change[1::2] + 1
    text = np.searchsorted(begin, start, "right") - 1
    at = np.flatnonzero(is_letter[1:])  # the place before each letter; a word's n-grams begin there
    length = end - start
    first = np.cumsum(length) - length
    grams = np.column_stack([hashed(letters[at], letters[at + 1]), hashed(letters[at], letters[at + 1], letters[at + 2])])
    place = np.arange(AFFIX)
    inside = place < length[:, None]
    last = len(letters) - 1
    prefix = np.where(inside, letters[np.minimum(start[:, None] + place, last)], 0)
    suffix = np.where(inside, letters[np.maximum(end[:, None] - 1 - place, 0)], 0)
    end_mark = np.ones(len(start), np.uint32)  # tells suffixes from prefixes
    power = np.full(int(length.max()) if len(length) else 0, 0x100000001B3, np.uint64).cumprod(dtype=np.uint64)
    own = letters[at + 1].astype(np.uint64) * power[np.arange(len(at)) - np.repeat(first, length)]
    key = np.add.reduceat(own, first) if len(first) else own
    return Words(text, start - begin[text], end - begin[text], first, grams, np.column_stack([hashed(*prefix.T), hashed(*suffix.T, end_mark)]), key)


@dataclass
class LanguageModel:
    langs: list[str]
    lexicon: np.ndarray      # sorted keys of known words
    weights: np.ndarray      # a row per hashed feature, then one for unknown words and each known one
    transitions: np.ndarray  # from each language to each

    def lexicon_rows(self, key: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.lexicon, key)
        known = at < len(self.lexicon)
        known[known] = self.lexicon[at[known]] == key[known]
        return TABLE + np.where(known, at + 1, 0)

    def scores(self, words: Words) -> np.ndarray:
        """A row per word with a score for each language."""
        if not len(words.key):
            return np.zeros((0, len(self.langs)), np.float32)
        letters = self.weights[words.grams[:, 0]] + self.weights[words.grams[:, 1]]
        whole = self.weights[words.affixes[:, 0]] + self.weights[words.affixes[:, 1]] + self.weights[self.lexicon_rows(words.key)]
        return np.add.reduceat(letters, words.first, axis=0) + whole

    def word_languages(self, words: Words, texts: int) -> np.ndarray:
        """The probability of each language for each word, by forward-backward over its text.

        All texts advance together, the longest first, so that a step handles the words at one
        place of all texts that reach it.
        """
        scores = self.scores(words)
        likely = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float64) + LEAST
        change = np.exp(self.transitions - self.transitions.max())
        back = np.ascontiguousarray(change.T)
        number = np.bincount(words.text, minlength=texts)
        rank = np.empty(texts, np.int64)
        rank[np.argsort(-number, kind="stable")] = np.arange(texts)
        begin = np.cumsum(number) - number
        step = np.arange(len(words.text)) - begin[words.text]
        reaching = np.bincount(step) if len(step) else np.zeros(0, np.int64)
        offset = np.r_[0, np.cumsum(reaching)]
        place = offset[step] + rank[words.text]  # words ordered by step, then by text
        packed = np.empty_like(likely)
        packed[place] = likely
        forward = packed.copy()
        for t in range(len(reaching)):
            now = forward[offset[t]:offset[t + 1]]
            if t:
                now *= forward[offset[t - 1]:offset[t - 1] + len(now)] @ change
            if t % RESCALED == 0:
                now /= now.sum(axis=1, keepdims=True)
        backward = np.ones_like(packed)
        for t in reversed(range(len(reaching) - 1)):
            after = slice(offset[t + 1], offset[t + 2])
            now = backward[offset[t]:offset[t] + reaching[t + 1]]
            np.matmul(packed[after] * backward[after], back, out=now)
            if t % RESCALED == 0:
                now /= now.sum(axis=1, keepdims=True)
        forward /= forward.sum(axis=1, keepdims=True)
        forward *= backward
        forward /= forward.sum(axis=1, keepdims=True)
        return forward[place]


def spliced_chains(text: np.ndarray, lang: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Words in chains of ``CHAIN``, made of short runs from texts in random order."""
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    runs = []
    for start, end in zip(starts, np.r_[starts[1:], len(text)]):
        while start < end:
            size = int(rng.integers(1, SEGMENT + 1)) if rng.random() < 0.5 else CHAIN
            runs.append(np.arange(start, min(start + size, end)))
            start += size
    order = np.concatenate([runs[i] for i in rng.permutation(len(runs))])
    return order[:len(order) // CHAIN * CHAIN].reshape(-1, CHAIN)


def fit_field(texts: list[str], labels: list[str], epochs: int = 3, batch: int = 256, rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Weights that make the labels likely, by gradient steps of adaptive size."""
    langs = sorted(set(labels))
    words = split_words(texts)
    truth = np.searchsorted(langs, labels)[words.text] if len(texts) else np.zeros(0, int)
    keys, seen = np.unique(words.key, return_counts=True)
    model = LanguageModel(langs, keys[seen >= IN_LEXICON], np.zeros((0, len(langs)), np.float32), np.zeros((len(langs), len(langs))))
    model.weights = np.zeros((TABLE + 1 + len(model.lexicon), len(langs)), np.float32)
    if len(langs) < 2 or len(words.key) < CHAIN:
        return model
    rng = np.random.default_rng(seed)
    length = np.diff(np.r_[words.first, len(words.grams)])
    rows = model.lexicon_rows(words.key)
    squares, change_squares = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
    one = np.eye(len(langs))
    for _ in range(epochs):
        chains = spliced_chains(words.text, truth, rng)
        for first in range(0, len(chains), batch):
            own = chains[first:first + batch].ravel()
            size = length[own]
            begin = np.cumsum(size) - size
            grams = words.grams[np.repeat(words.first[own] - begin, size) + np.arange(size.sum())]
            lexicon = np.where(rng.random(len(own)) < 0.5, TABLE, rows[own])  # so that n-grams learn to do without it
            w = model.weights
            score = np.add.reduceat(w[grams[:, 0]] + w[grams[:, 1]], begin, axis=0) + w[words.affixes[own]].sum(axis=1) + w[lexicon]
            score = score.reshape(-1, CHAIN, len(langs)).astype(np.float64)
            likely = np.exp(score - score.max(axis=2, keepdims=True)) + 1e-30
            change = np.exp(model.transitions)
            forward, backward = likely.copy(), np.ones_like(likely)
            for t in range(CHAIN):
                if t:
                    forward[:, t] *= forward[:, t - 1] @ change
                forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
            for t in reversed(range(CHAIN - 1)):
                backward[:, t] = (likely[:, t + 1] * backward[:, t + 1]) @ change.T
                backward[:, t] /= backward[:, t].sum(axis=1, keepdims=True)
            found = forward * backward
            found /= found.sum(axis=2, keepdims=True)
            right = one[truth[own]].reshape(found.shape)
            pairs = forward[:, :-1, :, None] * change * (likely * backward)[:, 1:, None, :]
            pairs /= pairs.sum(axis=(2, 3), keepdims=True)
            gradient = (right[:, :-1, :, None] * right[:, 1:, None, :] - pairs).sum(axis=(0, 1)) / len(own)
            change_squares += gradient ** 2
            model.transitions += rate * gradient / np.sqrt(change_squares)
            error = (right - found).reshape(-1, len(langs))
            features = np.concatenate([grams.ravel(), words.affixes[own].ravel(), lexicon])
            owners = np.concatenate([np.repeat(np.arange(len(own)), size * 2), np.repeat(np.arange(len(own)), 2), np.arange(len(own))])
            used, at = np.unique(features, return_inverse=True)
            step = np.column_stack([np.bincount(at, e[owners], len(used)) for e in error.T]) / len(own)
            squares[used] += step ** 2
            w[used] += rate * 0.2 * step / np.sqrt(squares[used])
    return model


def fit_languages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                  per_language: int = 1500, most_texts: int = 24_000, excerpt: int = 600) -> LanguageModel:
    """Learn from the labelled texts of ``documents``.

    About ``per_language`` texts of each language and at most ``most_texts`` in all are taken, by
    a hash of their identifier, and an excerpt of ``excerpt`` characters from a hashed place in
    each. Null labels are ignored.
    """
    place = F.xxhash64(F.lit("language"), F.col(id_column))
    rows = documents.where(F.col(lang_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), place.alias("place"))
    number = saved(rows.groupBy("lang").agg(F.count("*").alias("number")), "languages")
    drawn = F.pmod("place", F.lit(1 << 30)) * F.col("number") < per_language * (1 << 30)
    chosen = rows.join(small_side(number), "lang").where(drawn).orderBy("place", "id").limit(most_texts).select("id").distinct()
    text = F.coalesce(text_column, F.lit(""))
    room = F.greatest(F.length(text) - excerpt, F.lit(0)) + 1
    cut = F.substring(text, (F.pmod(F.shiftright(place, 8), room) + 1).cast("int"), F.lit(excerpt))
    known = documents.where(F.col(lang_column).isNotNull()).join(F.broadcast(chosen), F.col(id_column) == F.col("id"))  # at most most_texts rows
    taken = known.select(cut.alias("cut"), F.col(lang_column).alias("lang"), place.alias("place")).orderBy("place", "cut", "lang").collect()
    return fit_field([r.cut for r in taken], [r.lang for r in taken])


def labelled(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray, pa.Array]:
    """The language and score of each text, and its stretches of one language."""
    if not model.langs:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), pa.array([[] for _ in texts], SPAN_LIST)
    words = split_words(texts)
    found = model.word_languages(words, len(texts))
    share = np.column_stack([np.bincount(words.text, f, len(texts)) for f in found.T])
    number = np.bincount(words.text, minlength=len(texts))
    best = share.argmax(axis=1)
    langs = [model.langs[b] if n else UNKNOWN for b, n in zip(best, number)]
    score = np.clip(share[np.arange(len(texts)), best] / np.maximum(number, 1), 0, 1)
    lang = found.argmax(axis=1)
    opens = np.flatnonzero(np.diff(words.text * len(model.langs) + lang, prepend=-1))
    closes = np.r_[opens[1:], len(lang)][:len(opens)] - 1
    names = pa.DictionaryArray.from_arrays(pa.array(lang[opens], pa.int32()), pa.array(model.langs, pa.string())).cast(pa.string())
    spans = pa.StructArray.from_arrays([pa.array(words.start[opens], pa.int32()), pa.array(words.end[closes], pa.int32()), names], names=["start", "end", "lang"])
    offsets = np.searchsorted(words.text[opens], np.arange(len(texts) + 1))
    return langs, score, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)


def text_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, lang, score, spans`` for every row.

    ``score`` is the share of the text's words that are in its language. ``spans`` are its
    stretches of one language, as code points before their start and end. Null texts and texts
    without a letter are ``und`` with score 0 and no spans, and so is every text if nothing was
    learnt. Repeated rows get equal results; extra columns are ignored.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, length = 0, 0
            sizes = np.fromiter((len(t or "") for t in batch.column(1).to_pylist()), np.int64, len(batch))
            for i in range(len(batch)):
                length += sizes[i]
                if length > BLOCK or i == len(batch) - 1:
                    part = batch.slice(first, i + 1 - first)
                    langs, score, spans = labelled(model, [t or "" for t in part.column(1).to_pylist()])
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(langs, pa.string()), pa.array(score), spans], names=[id_column, "lang", "score", "spans"])
                    first, length = i + 1, 0

    rows = documents.select(id_column, text_column)
    return rows.mapInArrow(label, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, lang string, score double, spans {SPANS}")
