"""Spelling variants: frequent words that differ from each other by one letter.

1. Words are counted over all texts, and rare and short ones left out.
2. A word is described by its length and by how many of its letters fall in each of ``GROUPS``
   letter groups. A trie arranges the words by these counts, one level after another. One
   inserted, deleted or replaced letter changes the counts by a surplus of at most one and a
   deficit of at most one, so a depth-first search visits the branches that this budget allows.
3. The first levels of the trie divide the words into shards. Each word is looked up in its own
   shard and in those that its budget reaches; large shards are split into pairs of parts. The
   words found at the leaves are compared letter by letter.
4. The form of a word is its most frequent near word, if that is much more frequent. Forms are
   followed to the last by doubling the steps taken at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from geotally.llm.common import saved, small_side

GROUPS = 12         # letter groups: code point modulo this number
SHARD = 20_000      # words of a shard that one task searches
MOST_LEVELS = 4     # trie levels, after the length, that divide the words into shards
BUCKET = 24         # words of a branch that are compared at once instead of going deeper
PAIRS = 1 << 24     # letters compared at once

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column, letters: str = r"A-Za-zÀ-ÿ") -> Column:
    """All maximal runs of letters of a text, with A-Z in lower case; none for null."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit(f"[{letters}]+"), F.lit(0))


def code_points(words: list[str], width: int) -> np.ndarray:
    """A row per word, filled up with zeros."""
    size = np.array([len(w) for w in words])
    out = np.zeros((len(words), width), np.uint32)
    out[np.arange(width) < size[:, None]] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return out


def letter_counts(words: list[str]) -> np.ndarray:
    """The length and the count of each letter group, a row per word."""
    size = np.array([len(w) for w in words], np.int64)
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    cell = np.repeat(np.arange(len(words)), size) * GROUPS + points % GROUPS
    return np.column_stack([size, np.bincount(cell, minlength=len(words) * GROUPS).reshape(-1, GROUPS)])


def budget_moves(levels: int) -> list[tuple[tuple[int, ...], bool, bool]]:
    """Differences in the length and the first group counts that one edit allows.

    Each comes with whether a surplus and a deficit are left. Of two shards that reach each
    other only the first looks in the second.
    """
    moves = []
    for longer in (0, 1):
        for change in product((0, 1, -1), repeat=levels):
            surplus, deficit = change.count(1), change.count(-1)
            if surplus <= 1 and deficit <= 1 - longer and (longer, *change) >= (0,) * (levels + 1):
                moves.append(((longer, *change), surplus == 0, deficit == 0 and not longer))
    return moves


def visits(levels: int):
    """Each word in its own shard and in those where it is looked up."""
    moves = budget_moves(levels)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = letter_counts(batch["word"].to_pylist())[:, :levels + 1]
            for change, surplus, deficit in [(None, False, False), *moves]:
                shard = own if change is None else own + np.array(change)
                rows = np.flatnonzero((shard >= 0).all(axis=1))
                taken = batch.take(pa.array(rows))
                starts = pa.array(np.arange(len(rows) + 1) * (levels + 1), pa.int32())
                flags = [change is None, change is not None and not any(change), surplus, deficit]
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.ListArray.from_arrays(starts, pa.array(shard[rows].ravel(), pa.int32())), *[pa.array(np.full(len(rows), f)) for f in flags]],
                    names=["word", "n", "shard", "home", "same", "surplus", "deficit"])

    return place


def one_edit(short: np.ndarray, long: np.ndarray, size: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether words of ``size`` letters become others by one replacement or, if ``longer``, one insertion."""
    inside = np.arange(short.shape[1]) < size[:, None]
    plain = (short != long[:, :-1]) & inside
    moved = (short != long[:, 1:]) & inside
    first = np.where(plain.any(axis=1), plain.argmax(axis=1), size)
    last = np.where(moved.any(axis=1), short.shape[1] - 1 - moved[:, ::-1].argmax(axis=1), -1)
    return np.where(longer, last < first, plain.sum(axis=1) == 1)


def search_trie(levels: int):
    """Near words within a shard, both ways: ``word, near, near_n``."""

    def search(rows: pa.Table) -> pa.Table:
        words, n = np.array(rows["word"].to_pylist(), object), rows["n"].to_numpy()
        home, same, surplus, deficit = (rows[c].to_numpy() for c in ("home", "same", "surplus", "deficit"))
        counts = letter_counts(words.tolist())
        size, counts = counts[:, 0], counts[:, levels + 1:].astype(np.int32)
        letters = code_points(words.tolist(), int(size.max()) + 1)
        order = np.unique(words, return_inverse=True)[1]
        kept = np.flatnonzero(home)
        kept = kept[np.lexsort(counts[kept].T[::-1])] if counts.shape[1] else kept
        found = [np.zeros((0, 2), np.int64)]

        def verify(asked: np.ndarray, near: np.ndarray) -> None:
            good = ~same[asked] | (order[asked] < order[near])  # within a shard, each pair once
            asked, near = asked[good], near[good]
            step = max(PAIRS // letters.shape[1], 1)
            for i in range(0, len(asked), step):
                a, b = asked[i:i + step], near[i:i + step]
                found.append(np.column_stack([a, b])[one_edit(letters[a, :-1], letters[b], size[a], size[b] > size[a])])

        waiting, number = [], 0
        stack = [(0, 0, len(kept), np.flatnonzero(~home), surplus[~home], deficit[~home])]
        while stack:
            level, low, high, asked, more, less = stack.pop()
            if not len(asked) or low == high:
                continue
            if level == counts.shape[1] or high - low <= BUCKET:
                change = counts[kept[low:high], level:] - counts[asked, None, level:]
                fits = (np.maximum(change, 0).sum(axis=2) <= more[:, None]) & (np.maximum(-change, 0).sum(axis=2) <= less[:, None])
                a, b = np.nonzero(fits)
                waiting.append((asked[a], kept[low + b]))
                number += len(a)
                if number > PAIRS // 64:
                    verify(*map(np.concatenate, zip(*waiting)))
                    waiting, number = [], 0
                continue
            branch = counts[kept[low:high], level]
            edges = np.flatnonzero(np.diff(branch, prepend=branch[0] - 1, append=branch[-1] + 1))
            own = counts[asked, level]
            for start, end in zip(edges[:-1], edges[1:]):
                change = branch[start] - own
                alive = np.flatnonzero((change == 0) | ((change == 1) & more) | ((change == -1) & less))
                spent = change[alive]
                stack.append((level + 1, low + start, low + end, asked[alive], more[alive] & (spent != 1), less[alive] & (spent != -1)))
        if waiting:
            verify(*map(np.concatenate, zip(*waiting)))
        a, b = np.concatenate(found).T
        a, b = np.r_[a, b], np.r_[b, a]
        return pa.table({"word": pa.array(words[a], pa.string()), "near": pa.array(words[b], pa.string()), "near_n": n[b]})

    return search


def near_words(counted: DataFrame) -> DataFrame:
    """All ordered pairs of words that differ by one letter: ``word, near, near_n``.

    ``counted`` is a saved table of different words and their counts ``n``.
    """
    def sizes(levels: int) -> DataFrame:
        homes = counted.mapInArrow(visits(levels), kind).where("home")
        return homes.groupBy("shard").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("parts"))

    kind = "word string, n long, shard array<int>, home boolean, same boolean, surplus boolean, deficit boolean"
    for levels in range(1, MOST_LEVELS + 1):
        shards = saved(sizes(levels), "shards")
        most = shards.agg(F.max("parts")).first()[0]
        if most is None or most == 1:
            break
    placed = counted.mapInArrow(visits(levels), kind).join(small_side(shards), "shard")
    own = F.pmod(F.xxhash64("word"), F.when(F.col("home"), F.col("parts")).otherwise(most or 1)).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("home"), F.lit(most or 1)).otherwise(F.col("parts")) - 1)
    paired = placed.withColumn("own", own).withColumn("other", F.explode(others))
    x, y = (F.when(F.col("home"), a).otherwise(F.col(b)) for a, b in ((F.col("own"), "other"), (F.col("other"), "own")))
    paired = paired.select("shard", x.alias("x"), y.alias("y"), "word", "n", "home", "same", "surplus", "deficit")
    return paired.groupBy("shard", "x", "y").applyInArrow(search_trie(levels), "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``of, root``: where the chain of forms (``word, form``) that starts at each word ends."""
    roots = saved(forms.select(F.col("word").alias("of"), F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("of").alias("via"), F.col("root").alias("beyond"))
        stepped = saved(roots.join(further, F.col("root") == F.col("via"), "left")
                        .select("of", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "roots")
        roots = stepped.select("of", "root")
        if not stepped.where("moved").head(1):
            return roots


def spelling_variants(words: DataFrame, word: str = "word", least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Words with their near words, the form each is a variant of, and the root of its forms.

    ``words`` has a row per occurrence. Words of at least ``least_letters`` code points and
    ``least_count`` occurrences take part; two are near if they differ by exactly one inserted,
    deleted or replaced code point. The form of a word is its most frequent near word (the first
    in code point order if several are), if that occurs at least ``ratio`` times as often.

    Returns ``word, form, root, n, n_near, form_n``; without a form, ``form`` and ``form_n`` are
    null and the root is the word itself. Null words are ignored, extra columns too; an empty
    table gives an empty result.
    """
    counted = saved(words.select(F.col(word).alias("word")).where(F.length("word") >= least_letters)
                    .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "words")
    best = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("fewer"), "near")).alias("best"))
    near = best.select(F.col("word").alias("to"), "n_near", F.col("best.near").alias("near"), (-F.col("best.fewer")).alias("near_n"))
    has_form = F.col("near_n") >= ratio * F.col("n")
    facts = saved(counted.join(near, F.col("word") == F.col("to"), "left").select(
        "word", F.when(has_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("near_n")).alias("form_n")), "forms")
    roots = last_forms(facts.where("form is not null"))
    return facts.join(roots, F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
