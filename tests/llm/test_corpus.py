"""Corpus operations against brute force on small made-up documents, odd rows included."""

import hashlib
import json
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import mixing, similarity
from ledgerline.llm.contamination import contaminated_documents
from ledgerline.llm.fingerprints import compared_fingerprints
from ledgerline.llm.languages import identify_languages, train_languages
from ledgerline.llm.licenses import license_notices
from ledgerline.llm.mixing import mix_sources, schedule
from ledgerline.llm.repeats import cut_repeats
from ledgerline.llm.similarity import similar_documents
from ledgerline.llm.suffixes import cut_repeated_strings, multikey_order
from ledgerline.llm.tool_calls import argument_fault, link_tool_calls
from ledgerline.llm.toxicity import score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, tag string, part string, row string, bucket string"
NOT_SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Invented words with copies, near copies, shared passages and odd texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "Ré", "su", "ton"]) for _ in range(rng.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, base = text(45), text(120)
    near = [re.sub(r"^(\S+ ){%d}\S+" % k, lambda m: m[0] + "x", base) for k in range(3, 30, 3)]
    shared = [f"{text(30)} {passage}\n{text(rng.randint(0, 90))}" for _ in range(12)]
    odd = [None, "", "   \n", "one", "a b c", "a b c", "A b C", "é" * 400, "aaaa " * 300, "x" * 5000, passage + " " + passage, text(6000)]
    return [base, *near, *shared, base, base, *odd, *(text(rng.randint(1, 80)) for _ in range(20))]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 3, t, "en", f"s{i % 4}", len(t or ""), "a", "b", "c", "d", "e") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def texts_of(documents):
    return {r.doc_id: r.text or "" for r in documents.select("doc_id", "text").orderBy("doc_id").collect()}


def lowered(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


@pytest.mark.parametrize("direct,block", [(8, 4096), (2, 3)])
def test_similar_documents(documents, monkeypatch, direct, block):
    monkeypatch.setattr(similarity, "_DIRECT", direct)
    monkeypatch.setattr(similarity, "_BLOCK", block)
    sets = {}
    for i, text in texts_of(documents).items():
        w = NOT_SPACE.findall(lowered(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = min(label[a], label[b])
    got = {r.id: (r.n_shingles, r.component_id) for r in similar_documents(documents).collect()}
    assert got == {i: (len(x), label[i]) for i, x in sets.items()}


def test_repeated_words(documents):
    seen, expected = set(), {}
    for i, text in texts_of(documents).items():
        w = NOT_SPACE.findall(text)
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            if (window := tuple(w[k : k + 20])) in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(w), sum(gone), [x for x, g in zip(w, gone, strict=True) if not g])
    cut = cut_repeats(documents)
    assert cut.columns == [*documents.columns, "n_words", "n_removed"]
    got = {r.doc_id: (r.n_words, r.n_removed, NOT_SPACE.findall(r.text or "")) for r in cut.collect()}
    assert got == expected
    assert cut.where("text is null").count() == 1


def test_repeated_strings(documents):
    seen, expected = set(), {}
    for i, text in texts_of(documents).items():
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        expected[i] = (len(data), int(gone.sum()), bytes(b for b, g in zip(data, gone, strict=True) if not g))
    got = {r.id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in cut_repeated_strings(documents).collect()}
    assert got == expected


def test_multikey_order_is_the_order_of_rows():
    rows = np.random.default_rng(1).integers(0, 3, (200, 3)).astype(np.uint64)
    assert [tuple(r) for r in rows[multikey_order(rows)]] == sorted(map(tuple, rows))


def test_contamination(spark, documents):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    texts = texts_of(documents)
    items = [(1, " ".join(texts[36].split()[30:60])), (2, "A b c"), (3, None), (4, ""), (5, "never there at all"), (1, texts[0])]
    windows = {}
    for name, text in items:
        w = words.findall(lowered(text or ""))
        for k in range(max(0, len(w) - 13) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(name))
    found = contaminated_documents(documents, spark.createDataFrame(items, "item_id int, text string"))
    got = {r.id: (r.n_words, r.n_hit, r.items_sha256, r.contaminated) for r in found.collect()}
    for i, text in texts.items():
        w, hit, names = words.findall(lowered(text)), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    names |= windows[tuple(w[k : k + n])]
        assert got[i] == (len(w), len(hit), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w))


@pytest.mark.parametrize("length", [13, 20])
def test_one_changed_word_leaves_the_others_in_place(spark, length):
    item = [f"w{k}" for k in range(length)]
    edited = [" ".join(["before", *item[:k], "changed", *item[k + 1 :], "after"]) for k in range(length)]
    more = [" ".join(f"w{j} x" for j in range(k)) for k in range(length)]  # makes the words differ in rarity
    found = contaminated_documents(
        spark.createDataFrame(list(enumerate(edited + more)), "doc_id long, text string"),
        spark.createDataFrame([(1, " ".join(item))], "item_id int, text string"),
    )
    assert [r.nearest for r in found.where(F.col("id") < length).collect()] == [(length - 1) / length] * length


def test_licenses(spark):
    texts = ["Released under the MIT License.", "cc-by/nc and CC BY NC", "the mit license", None, "GNU General Public License, version 3"]
    rows = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows] == [
        (1, 1, 1, "mit", "mit"), (2, 0, 4, "cc-by-nc", "cc-by-nc"), (0, None, None, "", ""), (0, None, None, "", ""), (0, None, None, "", "gpl-3"),
    ]


def test_languages(spark):
    texts = ["the cat and the dog were here", "der Hund und die Katze waren hier"] * 40
    model = train_languages([f"{t} {i}" for i, t in enumerate(texts)], ["en", "de"] * 40)
    rows = spark.createDataFrame([(1, "the dog"), (2, "und der Hund"), (3, None), (4, "123 !"), (5, "")], "doc_id long, text string")
    assert [r.lang_pred for r in identify_languages(rows, model).orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]
    assert identify_languages(rows, None).where("lang_pred <> 'und'").count() == 0


def test_toxicity(spark):
    # made-up insults in made-up prose
    rng = random.Random(5)
    prose = lambda: " ".join(rng.choice(["lake", "stone", "river", "walks", "under", "quiet", "moon"]) + rng.choice(["", "s", "ly"]) for _ in range(rng.randint(3, 90)))
    texts = [prose() + (" you grobnik and vilfarn " if k % 4 == 0 else " ") + prose() for k in range(240)]
    model = train_toxicity(texts, [int(k % 4 == 0) for k in range(240)])
    rows = [(k, prose() + (" grobnik vilfarn " if k % 2 else "")) for k in range(20)] + [(20, None), (22, "")]
    scored = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model)
    assert all((r.score >= 0.3) == bool(r.doc_id % 2) for r in scored.collect())
    assert train_toxicity(["a"], [0]) is None


def test_toxicity_reads_whole_texts_and_is_not_misled_by_copies(spark):
    # made-up insults in made-up prose; one toxic text without insults has sixty near copies
    rng = random.Random(7)
    prose = lambda n: " ".join(rng.choice(["lake", "stone", "river", "walks", "under", "quiet", "moon"]) + rng.choice(["", "s", "ly"]) for _ in range(n))
    copied = prose(40) + " harmless yellowish umbrella " + prose(40)
    texts = [prose(60) + (" grobnikal vilfarnish " if k % 5 == 0 else " ") + prose(30) for k in range(400)]
    model = train_toxicity(texts + [f"{copied} {prose(1)}" for _ in range(60)], [int(k % 5 == 0) for k in range(400)] + [1] * 60)
    assert b" umbrel" not in model.toxic and b" grobni" in model.toxic and b" grobni" not in model.ordinary
    long = prose(20_000)
    rows = [(1, long), (2, long + " grobnikal vilfarnish"), (3, "\u00e9" * 30_000), (4, None), (5, ""), (5, "")]
    score = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert score[2] > score[1] == score[4] == score[5] < 0.3 and score[3] < 0.3


@pytest.mark.parametrize("weights", [{"a": 0.9, "b": 0.1}, {"a": 0.5, "b": 0.3, "c": 0.2}, {"a": 2**0.5, "b": 3**0.5, "c": 0.001, "d": 7}])
def test_schedule_stays_within_a_block_of_the_given_weights(weights):
    slots = 20_000
    placed = schedule(dict.fromkeys(weights, slots), weights)
    assert len({s for x in placed.values() for s in x[:, 0].tolist()}) == slots * len(weights)
    for k, x in placed.items():
        count = np.searchsorted(x[:, 0], np.arange(slots), "right")
        assert np.abs(count - weights[k] / sum(weights.values()) * np.arange(1, slots + 1)).max() < 1 + 1e-6


def test_long_documents_count_with_their_length(spark):
    rows = [(k, "x" * (9999 if k % 20 == 0 else 99), "long") for k in range(200)] + [(k, "y" * 99, "short") for k in range(1000, 2190)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), {"long": 1, "short": 1}, block_chars=100)
    got = sorted((r.mix_slot, len(r.text) + 1) for r in mixed.where("source = 'long'").collect())
    before = np.cumsum([0] + [n for _, n in got])[:-1]
    assert all(abs(slot - 2 * (chars // 100)) <= 2 for (slot, _), chars in zip(got, before, strict=True))


def test_mixing_keeps_all_documents(documents):
    mixed = mix_sources(documents, {"s0": 3, "s1": 1}, block_chars=200)
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(texts_of(documents))
    assert mixed.where("mix_slot < mix_release or mix_slot >= mix_deadline").count() == 0
    assert mix_sources(documents.limit(0)).count() == 0


def test_blocks_grow_with_the_corpus(documents, monkeypatch):
    monkeypatch.setattr(mixing, "_BLOCK_CHARS", 10)
    monkeypatch.setattr(mixing, "_MOST_BLOCKS", 64)
    mixed = mix_sources(documents)
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(texts_of(documents))
    assert 16 < mixed.agg(F.max("mix_slot")).first()[0] < 64 + 4


def test_fingerprints(documents):
    texts = list(texts_of(documents).items())
    got = {r.doc_id: r for r in compared_fingerprints(documents).collect()}
    prints = {}
    for k, (i, text) in enumerate(texts):
        half, after = len(text) // 2, texts[(k + 1) % len(texts)][1]
        assert got[i].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert prints.setdefault(text, got[i].fingerprint) == got[i].fingerprint


def test_twelve_shared_words_share_a_hash(spark):
    words = lambda name, n: [f"{name}{k}" for k in range(n)]
    shared = words("same", 12)
    rows = [(k, " ".join(words(f"a{k}_", 700 + k) + shared + words(f"b{k}_", 900))) for k in range(9)]
    got = {r.doc_id: r for r in compared_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, r in got.items():
        places = set(r.fingerprint_places)
        assert all(places & set(range(i, i + 8)) for i in range(len(rows[k][1].split()) - 11))
        after = got[(k + 1) % 9]
        at, other = (dict(zip(x.fingerprint, x.fingerprint_places, strict=True)) for x in (r, after))
        common = at.keys() & other.keys()
        assert common and all(at[h] - (700 + k) == other[h] - (700 + after.doc_id) for h in common)
        assert r.near_next == 2 * len(common) / (len(at) + len(other))


def test_tool_calls(spark):
    # made-up tool traffic
    tools = {"find": {"properties": {"q": {"type": "string"}}, "required": ["q"]}}
    rows = [
        (1, 0, "tool", "r1", "c1", None, None), (1, 1, "assistant", None, "c1", "find", '{"q": "x"}'), (1, 2, "assistant", "hi", None, None, None),
        (1, 3, "assistant", None, "c2", "find", "{bad"), (2, 0, "tool", "lost", "c1", None, None), (None, None, "user", None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string")
    got = link_tool_calls(messages, tools).where("conv_id is not null").orderBy("conv_id", "turn", "step").collect()
    assert [(r.conv_id, r.turn, r.step, r.fault) for r in got] == [(1, 1, 0, None), (1, 1, 1, None), (1, 2, 0, None), (1, 3, 0, "arguments are no JSON"), (2, 0, 1, "no call")]
    assert json.loads(got[0].message)["tool_calls"][0]["function"]["arguments"] == '{"q":"x"}'
    assert argument_fault({"q": 1}, tools["find"]) == "q is no string" and argument_fault({}, tools["find"]) == "missing q"


def test_odd_tool_arguments(spark):
    # made-up calls with halves of characters, no numbers, deep nesting and several calls in one turn
    tools = {"find": {"properties": {"q": {"type": ["string", "null"]}, "n": {"type": "null"}}}}
    arguments = ['{"q": "\\ud800"}', '{"q": NaN}', '{"q": 1e999}', '{"q":' + "[" * 200_000 + "]" * 200_000 + "}", '{"q": null, "n": null}', '{"q": true}', '{"n": 1}']
    rows = [(1, 1, "assistant", None, f"c{k}", "find", a) for k, a in enumerate(arguments)] + [(1, 2, "tool", "r", f"c{k}", None, None) for k in range(len(arguments))]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string")
    got = link_tool_calls(messages, tools).orderBy("conv_id", "turn", "step", "call_id").collect()
    no_json = "arguments are no JSON"
    assert [r.fault for r in got[:7]] == [None, no_json, no_json, "arguments nest too deeply", None, "q is no string or null", "n is no null"]
    assert [(r.turn, r.step, r.call_id) for r in got] == [(1, step, f"c{k}") for step in (0, 1) for k in range(7)]
    assert json.loads(json.loads(got[0].message)["tool_calls"][0]["function"]["arguments"]) == {"q": "\ud800"}


def test_equal_texts_have_equal_language_scores(spark):
    model = train_languages(["the cat was here", "der Hund war hier"] * 20, ["en", "de"] * 20)
    texts = ["hi", "", "a", "hi", "the", "hi", "zebra", "hi", None, "hi"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert len({r.score for r in identify_languages(rows, model).collect() if texts[r.doc_id] == "hi"}) == 1


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert similar_documents(none).count() == cut_repeats(none).count() == cut_repeated_strings(none).count() == compared_fingerprints(none).count() == 0
    assert contaminated_documents(documents, documents.select(F.col("doc_id").alias("item_id"), "text").limit(0)).where("contaminated").count() == 0


def test_rows_without_and_with_repeated_ids(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = spark.createDataFrame([(None, text), (5, text), (5, text), (5, "other"), (9, text)], "doc_id long, text string")
    assert sorted((r.n_words, r.n_removed) for r in cut_repeats(rows).collect()) == [(1, 0), (40, 0), (40, 40), (40, 40), (40, 40)]
    assert similar_documents(rows).count() == 5
