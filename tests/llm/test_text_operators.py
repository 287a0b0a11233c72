"""Operators on text against brute force, exact round trips and held-out labels."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from geotally.llm import archives, chats, common, exact_copies, mixing, near_texts, near_vectors, packing, quality, repeats, token_shards

DOCS = "doc_id long, text string, source string, id long"
WORDS = [f"w{i}" for i in range(400)]


def invented_texts(seed=0):
    """Made-up documents: random prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n))
    passage = prose(70)
    texts = [prose(rng.randint(60, 300)) for _ in range(30)]
    texts += [texts[0], texts[0].upper(), texts[1] + " end", texts[2][5:], prose(50) + " " + passage, passage + " " + prose(40)]
    texts += [None, "", " ", "one", "one", "Ünïcode ß " * 40, "ab" * 300, prose(9000)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", -i) for i, t in enumerate(invented_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)  # the column "id" clashes with inner names


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("hot", [exact_copies.HOT, 1])
def test_exact_copies_against_grouping(docs, monkeypatch, hot):
    monkeypatch.setattr(exact_copies, "HOT", hot)
    monkeypatch.setattr(exact_copies, "FLUSH", 4)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups = {}
    for i, t in enumerate(invented_texts()):
        groups.setdefault((t or "").translate(lower), []).append(i)
    for keep, best in (("largest", max), ("smallest", min)):
        got = by_id(exact_copies.exact_copies(docs.repartition(9), keep=keep, fan_in=2))
        for text, ids in groups.items():
            for i in ids:
                assert tuple(got[i]) == (i, best(ids), len(ids), i == best(ids), hashlib.sha256(text.encode()).hexdigest())


def test_exact_copies_with_null_and_repeated_identifiers(spark):
    least, most = -(1 << 63), (1 << 63) - 1
    rows = [(None, "a"), (5, "A"), (5, "a"), (None, "b"), (None, "B"), (None, "c"), (most, "d"), (None, "d"), (least, "e"), (None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for keep in ("smallest", "largest"):
        got = sorted((r.text_sha256, str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in exact_copies.exact_copies(docs, keep=keep).collect())
        want = [("a", None, 5, 3, False), ("a", 5, 5, 3, True), ("a", 5, 5, 3, True), ("b", None, None, 2, True), ("b", None, None, 2, True),
                ("c", None, None, 1, True), ("d", most, most, 2, True), ("d", None, most, 2, False), ("e", least, least, 2, True), ("e", None, least, 2, False)]
        assert got == sorted((hashlib.sha256(t.encode()).hexdigest(), str(i), str(k), n, kept) for t, i, k, n, kept in want)


@pytest.mark.parametrize("bucket_text", [repeats.BUCKET_TEXT, 5000])
def test_repeated_bytes_against_brute_force(docs, monkeypatch, bucket_text):
    monkeypatch.setattr(repeats, "BUCKET_TEXT", bucket_text)
    got, seen = by_id(repeats.remove_repeats(docs)), set()
    for i, text in enumerate(invented_texts()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(raw[p:p + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = bytes(gone).count(b"\0\1") + (gone[:1] == b"\1")
        assert tuple(got[i]) == (i, len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest(), kept)


def test_near_texts_against_all_pairs(docs):
    sets = {}
    for i, text in enumerate(invented_texts()):
        words = (text or "").lower().split()
        if words:
            sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}
    got = by_id(near_texts.near_texts(docs))
    for i in range(len(invented_texts())):
        links = [j for j in sets if i in sets and j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
        assert got[i].n_links == len(links)
        assert got[i].group_id == min([i, *links])
        assert got[i].kept == (got[i].group_id == i)


def test_near_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(40, 16))
    values = [*base, *(base[:20] + rng.normal(size=(20, 16)) * 0.15), base[3], base[3] * 2]
    rows = [(i, v.tolist(), i % 20 % 3) for i, v in enumerate(values)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, values[0].tolist(), None)]
    got = by_id(near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    units = np.array([v / np.linalg.norm(v) for v in values])
    linked = units @ units.T >= 0.93
    for i in range(len(values)):
        assert got[i].n_links == sum(linked[i, j] and j != i and rows[j][2] == rows[i][2] for j in range(len(values)))
    assert all(got[i].n_links == 0 and got[i].kept for i in [*range(100, 106), 200])


def test_runs_share_no_choice():
    sketches = np.random.default_rng(3).integers(0, 2**32, near_texts.SKETCH, np.uint32)[None].repeat(near_texts.SKETCH + 1, axis=0)
    sketches[np.arange(near_texts.SKETCH), np.arange(near_texts.SKETCH)] ^= 1  # each row differs from the last in one place
    batch = pa.RecordBatch.from_pydict({"id": range(len(sketches)), "sketch": [s.tobytes() for s in sketches]})
    paths = np.array([b["path"].to_pylist() for b in near_texts.chosen_paths(range(16))([batch])])
    parted = (paths != paths[:, -1:]).any(axis=2)
    assert parted.sum(axis=0).max() == 1


def test_near_texts_in_a_large_family(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "BUCKET", 3)
    monkeypatch.setattr(near_texts, "RUNS", 16)
    numbers = []
    monkeypatch.setattr(near_texts, "sketched", lambda size, number=0, f=near_texts.sketched: numbers.append(number) or f(size, number))
    rng = random.Random(4)  # made-up texts that share a passage
    passage = rng.choices(WORDS, k=200)
    texts = [" ".join(passage + rng.choices(WORDS, k=rng.randint(5, 60))) for _ in range(40)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    got = by_id(near_texts.near_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, own in enumerate(sets):
        assert got[i].n_links == sum(len(own & s) >= 0.8 * len(own | s) for s in sets) - 1
    assert max(numbers) > 0


def test_more_runs_follow_if_similar_texts_are_missed(spark, monkeypatch):
    rng = random.Random(6)  # made-up texts, each with a near copy
    texts = [" ".join(rng.choices(WORDS, k=120)) for _ in range(20)]
    texts += [t + " end" for t in texts]
    numbers = []

    def nothing_at_first(*args, real=near_texts.candidate_edges):
        edges, number = real(*args)
        numbers.append(number)
        return (edges if len(numbers) > 1 else edges.limit(3)), number

    monkeypatch.setattr(near_texts, "candidate_edges", nothing_at_first)
    got = by_id(near_texts.near_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert numbers == [1, 2]
    assert all((got[i].group_id, got[i].n_links) == (i % 20, 1) for i in range(40))


def near_families(families, size, width=32):
    """Made-up families of nearly equal vectors, with a cosine of about 0.94 between families."""
    rng = np.random.default_rng(1)
    middle, *aside = np.linalg.qr(rng.normal(size=(width, families + 1)))[0].T
    return np.concatenate([middle + 0.253 * a + rng.normal(size=(size, width)) * 0.0005 for a in aside])


@pytest.mark.parametrize("shard", [15, 4000])
def test_links_between_families_of_near_equal_vectors(spark, monkeypatch, shard):
    monkeypatch.setattr(near_vectors, "SHARD", shard)
    values = near_families(3, 60)
    units = values / np.linalg.norm(values, axis=1)[:, None]
    linked = (units @ units.T >= 0.93).sum(axis=1) - 1
    assert linked.min() > 60
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(values)], "vec_id long, embedding array<double>, label int")
    got = by_id(near_vectors.near_vectors(table), "vec_id")
    assert [got[i].n_links for i in range(len(values))] == linked.tolist()
    assert {r.component_id for r in got.values()} == {0}


def test_the_graph_is_built_again_if_probes_are_missed(spark, monkeypatch):
    """Made-up vectors without any link: only planted probes can show that a graph is too thin."""
    values = np.random.default_rng(2).normal(size=(600, 32))
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(values)], "vec_id long, embedding array<double>, label int")
    efforts = []

    def thin_at_first(candidates, degree, real=near_vectors.pruned_links):
        efforts.append(candidates)
        return real(candidates, degree if len(efforts) > 1 else 0)

    monkeypatch.setattr(near_vectors, "SHARD", 100)
    monkeypatch.setattr(near_vectors, "pruned_links", thin_at_first)
    got = near_vectors.near_vectors(table).collect()
    assert efforts == [near_vectors.CANDIDATES, 2 * near_vectors.CANDIDATES]
    assert len(got) == 600 and all(r.n_links == 0 and r.kept and r.component_id == r.vec_id for r in got)


def test_no_vectors_at_all(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_token_shards_round_trip(spark, docs, tokenizer):
    folder = common.fresh_path(spark, "shards")
    token_shards.write_token_shards(docs, folder, tokenizer)
    got = by_id(token_shards.read_token_shards(spark, folder, docs.select("doc_id").union(spark.range(900, 950).toDF("doc_id"))), "id")
    assert len(got) == len(invented_texts())
    encoder, start = Tokenizer.from_file(tokenizer), 0
    for i, text in enumerate(invented_texts()):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_packing_fills_sequences_without_gaps(docs, tokenizer):
    encoder, sequences = Tokenizer.from_file(tokenizer), {}
    texts, covered = invented_texts(), {}
    for r in packing.pack_documents(docs, tokenizer, capacity=512).collect():
        ids = [*encoder.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1][r.start:r.start + r.length]
        assert len(ids) == r.length and r.start == 512 * r.piece
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        covered[r.doc_id] = covered.get(r.doc_id, 0) + r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert covered == {i: len(encoder.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 512
    assert len(sequences) <= sum(covered.values()) / 512 * 1.1 + 1


def test_source_targets_reshare_what_full_sources_leave(spark):
    totals = spark.createDataFrame([("a", 100), ("b", 10), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(totals).collect()}
    assert got[None] == 0 and got["b"] == 30
    assert got["a"] == pytest.approx((1110 - 30) / 4) and got["c"] == pytest.approx((1110 - 30) * 3 / 4)


def test_mix_takes_documents_by_rate(docs):
    rows = by_id(mixing.mix_plan(docs))
    for i, text in enumerate(invented_texts()):
        r = rows[i]
        assert r.size == len([w for w in (text or "").replace("\n", " ").split(" ") if w])
        rate = r.target / r.source_size
        assert int(rate) <= r.copies <= int(rate) + 1
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in rows.values())


def test_archives_round_trip(spark):
    html = ["<p>a</p>", None, "x" * 70000, "<p>a</p>", "", "é\r\n\r\nWARC/1.1"]  # made-up pages
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://x/{i} y", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    whole, split = common.fresh_path(spark, "whole"), common.fresh_path(spark, "split")
    written = archives.write_archives(pages.coalesce(1), whole)
    got = by_id(archives.read_archives(archives.split_members(written, whole, split), split), "page_id")
    for i, text in enumerate(html):
        first = next(j for j, h in enumerate(html) if (h or "") == (text or ""))
        assert got[i].payload_bytes == len((text or "").encode())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))
        assert got[first].payload == (text or "").encode()


def test_only_the_longest_snapshot_of_a_chat_is_rendered(spark):
    # Made-up chat turns.
    turns = ["hi", "hello <|system|>", "how?", "so."]
    rows = [(1, t, "user" if t % 2 == 0 else "bot", turns[t]) for t in range(2)] + [(2, t, "user" if t % 2 == 0 else "bot", turns[t]) for t in range(4)]
    rows += [(3, t, r, x) for _, t, r, x in rows[2:]] + [(4, 0, "user", "hi!"), (4, 0, "user", "hi!"), (5, None, None, None)]
    got = by_id(chats.render_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")), "conv_id")
    assert set(got) == {2, 4, 5}
    assert (got[2].n_turns, got[2].n_logged) == (4, 2) and got[4].n_turns == 1
    assert got[2].text == "<|user|>\nhi\n<|bot|>\nhello < |system|>\n<|user|>\nhow?\n<|bot|>\nso.\n"


def test_turns_without_a_conversation_are_rendered(spark):
    rows = [(1, 1, "user", "a"), (None, 1, "user", "a"), (None, 2, "user", "b")]  # made-up turns
    got = chats.render_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [tuple(r) for r in got] == [(None, 2, 1, "<|user|>\na\n<|user|>\nb\n")]


def test_quality_on_held_out_labels(spark):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choices(WORDS, k=rng.randint(30, 200)))
    bad = lambda: "!! ".join(rng.choices(WORDS, k=rng.randint(30, 200))).upper()
    rows = [(i, bad() if i % 3 == 0 else good()) for i in range(400)] + [(400, None), (401, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)] + [(399, None)], "doc_id long, quality int")
    got = by_id(quality.score_quality(documents, quality.fit_quality(documents, labels)))
    assert sum((got[i].score >= 0.5) == (i % 3 != 0) for i in range(200, 400)) >= 190
    assert len(got) == 402 and all(0 <= r.score <= 1 for r in got.values())


def test_empty_tables(spark, tokenizer):
    none = spark.createDataFrame([], DOCS)
    for result in (exact_copies.exact_copies(none), near_texts.near_texts(none), repeats.remove_repeats(none),
                   packing.pack_documents(none, tokenizer), mixing.mix_plan(none), mixing.mixed_documents(none)):
        assert result.count() == 0
    model = quality.fit_quality(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_quality(none, model).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors.near_vectors(vectors).count() == 0
    folder = common.fresh_path(spark, "shards")
    token_shards.write_token_shards(none, folder, tokenizer)
    assert token_shards.read_token_shards(spark, folder, none.select("doc_id")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    whole, split = common.fresh_path(spark, "whole"), common.fresh_path(spark, "split")
    assert archives.read_archives(archives.split_members(archives.write_archives(pages, whole), whole, split), split).count() == 0
    assert chats.render_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
