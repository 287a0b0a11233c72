"""Languages, spelling variants and conversation repair. All texts and chat turns are made up for the tests."""

import random
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from geotally.llm import languages, spellings, turn_repair

WORDS = {"en": "the and with that house river window morning every should".split(),
         "de": "und nicht mit dass haus fluss fenster morgen jeder sollte".split(),
         "fr": "les avec que maison riviere fenetre matin chaque devrait dans".split()}


def sentence(lang, number, draw):
    return " ".join(draw.choice(WORDS[lang]) for _ in range(number))


@pytest.fixture(scope="module")
def model():
    draw = random.Random(3)
    labels = [lang for lang in WORDS for _ in range(60)]
    return languages.fit_field([sentence(lang, 40, draw) for lang in labels], labels)


# --- languages

def test_forward_backward_equals_the_sum_over_all_label_sequences(model):
    texts = ["house und matin the", "x", "", "fenster fenetre window que mit"]
    words = languages.split_words(texts)
    found, scores = model.word_languages(words, len(texts)), model.scores(words).astype(float)
    for text in range(len(texts)):
        own = np.flatnonzero(words.text == text)
        total, expected = 0.0, np.zeros((len(own), len(model.langs)))
        for labels in product(range(len(model.langs)), repeat=len(own)) if len(own) else ():
            weight = np.exp(sum(scores[w, l] for w, l in zip(own, labels)) + sum(model.transitions[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            expected[np.arange(len(own)), labels] += weight
        assert np.allclose(found[own], expected / max(total, 1e-300), atol=1e-5)


def test_mixed_text_is_labelled_word_by_word(spark, model):
    draw = random.Random(8)
    parts = [sentence("de", 12, draw), sentence("en", 30, draw), sentence("fr", 12, draw)]
    rows = [(1, ", ".join(parts), "a"), (2, None, "b"), (3, "", "c"), (4, "12 -- 7!", "d"), (5, sentence("fr", 30_000, draw), "e"), (1, ", ".join(parts), "a"), (None, "THE River", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in languages.text_languages(df, model).collect()}
    assert len(found) == 6 and languages.text_languages(df, model).count() == 7
    assert found[1].lang == "en" and found[5].lang == "fr" and found[None].lang == "en"
    assert [(s.lang, rows[0][1][s.start:s.end]) for s in found[1].spans] == list(zip(("de", "en", "fr"), parts))
    for odd in (2, 3, 4):
        assert found[odd].lang == "und" and found[odd].score == 0 and found[odd].spans == []
    assert all(0 <= r.score <= 1 for r in found.values())


def test_languages_of_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    model = languages.fit_languages(documents.where("doc_id % 5 > 0"))
    rows = languages.text_languages(documents.where("doc_id % 5 = 0"), model).join(documents.selectExpr("doc_id", "lang as truth"), "doc_id").collect()
    assert sum(r.lang == r.truth for r in rows) >= 0.97 * len(rows) > 100


def test_nothing_learnt_and_one_language(spark):
    df = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert languages.text_languages(df, languages.fit_languages(df)).first().lang == "und"
    assert languages.text_languages(df, languages.fit_languages(df.fillna("en", ["lang"]))).first().lang == "en"
    assert languages.text_languages(df.limit(0), languages.fit_languages(df.limit(0))).count() == 0


# --- spelling variants

def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("shard", [20_000, 7])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(spellings, "SHARD", shard)
    draw = random.Random(shard)
    counts = {"".join(draw.choices("abé", k=draw.randint(6, 8))): draw.choice([4, 5, 6, 30, 200]) for _ in range(400)}
    counts |= {"z" * 5000: 6, "z" * 5001: 40, "short": 99}
    df = spark.createDataFrame([(w, n) for w, n in counts.items()] + [(None, 9)], "word string, times int").selectExpr("word", "explode(sequence(1, times)) as n", "times as form")
    found = {r.word: tuple(r)[1:] for r in spellings.spelling_variants(df).collect()}
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    links = {w: [v for v in known if near(w, v)] for w in known}
    best = {w: min(links[w], key=lambda v: (-known[v], v), default=None) for w in known}
    form = {w: b if b and known[b] >= 5 * known[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert found == {w: (form[w], root(w), n, len(links[w]), known.get(form[w])) for w, n in known.items()}
    assert any(form[f] for f in form.values() if f) and sum(map(len, links.values())) > 100


def test_no_words_at_all(spark):
    assert spellings.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


# --- conversation repair

def cheapest_by_table(turns):
    """The same problem by exhaustive tables: the least (cost, edits) for each state after each turn."""
    follow, after = turn_repair.FOLLOWS, turn_repair.AFTER

    def with_insertions(ways):
        ways = dict(ways)
        for _ in range(3):
            for state, (cost, edits) in list(ways.items()):
                other = after[follow[state][-1]]
                ways[other] = min(ways.get(other, (cost + 2, edits + "I")), (cost + 2, edits + "I"))
        return ways

    ways = {turn_repair.START: (0, "")}
    for turn in turns:
        options = []
        extra = 1 if turn.isupper() or turn == "!" else 0
        for state, (cost, edits) in with_insertions(ways).items():
            options.append((state, (cost + 3, edits + "D")))
            if turn != "-":
                options += [(after[r], (cost + 2 + extra, edits + "R")) for r in "ua" if r in follow[state]]
                if turn.lower() in follow[state]:
                    options.append((after[turn.lower()], (cost + extra, edits + "K")))
        ways = {state: min(w for s, w in options if s == state) for state, _ in options}
    ways = with_insertions(ways)
    return min(ways[s] for s in (turn_repair.START, turn_repair.ASSISTANT) if s in ways)


@pytest.mark.parametrize("segment", [32, 3])
def test_search_finds_the_cheapest_edits(monkeypatch, segment):
    monkeypatch.setattr(turn_repair, "SEGMENT", segment)
    draw = random.Random(segment)
    for _ in range(3000):
        turns = "".join(draw.choices("suaSUA-?!", weights=[1, 5, 5, 1, 2, 2, 1, 1, 1], k=draw.randint(0, 11)))
        assert turn_repair.cheapest_edits(turns) == cheapest_by_table(turns), turns
    long = "".join(draw.choices("uaUA-?", k=500))
    assert turn_repair.cheapest_edits(long) == cheapest_by_table(long)


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),          # fine
        (2, 5, "user", "One."), (2, 8, "user", "Two"), (2, 9, "assistant", " \t"),                     # no answer, cut off, blank
        (3, 1, "user", "Same."), (3, 1, "user", "Same."), (3, 2, "assistant", "Yes!"),                 # repeated row
        (4, None, None, None),                                                                         # nothing known
        (None, 1, "user", "Lost."), (5, None, "tool", "Result."), (5, 1, "assistant", "Done."),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string")
    plans, repaired = turn_repair.repair_conversations(df)
    found = {r.conv_id: r for r in plans.collect()}
    counts = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in found.items()}
    assert counts == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 0, 1, 1, 6, "KRD"), 3: (0, 0, 1, 0, 1, 3, "KDK"), 4: (0, 1, 0, 0, 0, 3, "D"),
                      5: (0, 0, 0, 0, 1, 2, "RK")}
    texts = {c: [f"{r.role}:{r.text}" for r in repaired.where(f"conv_id = {c}").orderBy("step").collect()] for c in found}
    assert texts[2] == ["user:One.", "assistant:Two"] and texts[4] == [] and texts[5] == ["user:Result.", "assistant:Done."]
    digests = {r.conv_id: r.sha256 for r in turn_repair.conversation_digests(repaired).collect()}
    assert digests == {c: sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items() if t}
    plans, repaired = turn_repair.repair_conversations(df.limit(0))
    assert plans.count() == repaired.count() == 0


def test_a_missing_answer_is_inserted(spark):
    df = spark.createDataFrame([("c", i, r, f"{i}.") for i, r in enumerate(["user", "assistant", "user"])], "conv_id string, turn int, role string, text string")
    plans, repaired = turn_repair.repair_conversations(df)
    assert (plans.first().cost, plans.first().audit) == (2, "KKKI")
    assert [tuple(r)[2:] for r in repaired.orderBy("step").collect()][-1] == ("I", "assistant", "")
