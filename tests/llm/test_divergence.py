"""Source divergence against a plain model."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerline.llm import divergence
from ledgerline.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, n long, part string"


def by_hand(rows, least, top):
    places, holding, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        found = TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        groups.add((lang, source))
        places[lang, source].update(found)
        holding[lang].update(set(found))
    out = set()
    for lang in {x for x, _ in groups}:
        kept = [t for t, n in holding[lang].items() if n >= least]
        sources = sorted(s for x, s in groups if x == lang)
        share = {}
        for s in [*sources, None]:
            count = {t: sum(places[lang, x][t] for x in sources) if s is None else places[lang, s][t] for t in kept}
            share[s] = {t: 1 + 1_000_000_000 * (n + 5) // (sum(count.values()) + 5 * len(kept)) for t, n in count.items()}
        for s in sources:
            pairs = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(share[None][t] - share[s][t], t) for t in kept if places[lang, s][t] and share[s][t] > share[None][t]]
            for part, items in (("pair", pairs), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, s, part, item, -value, k + 1) for k, (value, item) in enumerate(sorted(items, key=lambda x: (x[0], x[1].encode())))}
    return out


@pytest.mark.parametrize("sources,terms", [(32, 8192), (2, 5), (1, 1)])
def test_divergence_equals_the_plain_model(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(divergence, "_SOURCES", sources)
    monkeypatch.setattr(divergence, "_TERMS", terms)
    rng = random.Random(8)
    # made-up words; some sources have no texts or no words, one language keeps no term
    word = lambda s: rng.choice(["Tea", "tea", "Ünd", "cup", "well-known", "x1y", f"of{s % 3}", f"rare{rng.randint(0, 30)}"])
    rows = [(k, " ".join(word(k % 7) for _ in range(rng.randint(0, 40))), ["en", "de", None][k % 3], f"s{k % 7}", "a", 1, "b") for k in range(300)]
    rows += [(900, None, "en", "mute", "a", 1, "b"), (901, "12 3", "en", None, "a", 1, "b"), (902, "solo", "fr", "s1", "a", 1, "b"), (903, "solo", "fr", "s2", "a", 1, "b"), (904, "", "it", "s1", "a", 1, "b")]
    got = source_divergence(spark.createDataFrame(rows * 2, SCHEMA), 12, 4).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == by_hand(rows * 2, 12, 4)


def test_pairs_add_up_when_cells_get_their_sources_in_different_orders(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_TERMS", 3)
    # Every join shuffles, so each source and block of terms keeps a place of its own, as in a large table.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rng = random.Random(3)
        # made-up words
        rows = [(k, " ".join("w" + chr(97 + rng.randint(0, 19)) for _ in range(12)), "en", f"s{k % 9}", "a", 1, "b") for k in range(90)]
        got = source_divergence(spark.createDataFrame(rows, SCHEMA), 2, 4).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == by_hand(rows, 2, 4)


def test_an_empty_table_gives_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
