"""The corpus pipeline on small made-up documents: what each stage takes out, and what stays."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, part string"


def made_up_words(rng, n):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ré", "su", "ton", "ve"]) for _ in range(rng.randint(2, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean documents, made-up insults, near copies, a shared passage, a benchmark passage and odd rows."""
    rng = random.Random(11)
    prose = lambda n: made_up_words(rng, n)
    clean = {k: prose(rng.randint(60, 120)) for k in range(200)}
    toxic = {k: f"{prose(30)} you grobnik and vilfarn {prose(30)}" for k in range(200, 280)}
    base, passage, item = prose(150), prose(60), prose(30)
    near = {280: base, 281: base + " more", 282: base}
    shared = {290: f"{prose(80)} {passage} {prose(80)}", 291: f"{prose(80)} {passage} {prose(80)}"}
    leaked = {300: f"{prose(40)} {item} {prose(40)}"}
    odd = {310: None, 311: "", 312: "  \n "}
    texts = clean | toxic | near | shared | leaked | odd
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, t, "en" if k % 5 else None, f"s{k % 3}" if k % 7 else None, len(t or ""), "x", "y") for k, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(k, 1, int(k in toxic)) for k in texts if k < 280]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts, passage, set(toxic)


def test_pipeline_removes_what_it_should_and_keeps_the_rest(spark, folder):
    path, texts, passage, toxic = folder
    result = corpus_pipeline.run(spark, path)
    assert result.columns[:7] == [c.split()[0] for c in SCHEMA.split(", ")]
    kept = {r.doc_id: r for r in result.collect()}
    assert result.count() == len(kept)
    assert not toxic & kept.keys()
    assert len({280, 281, 282} & kept.keys()) == 1
    assert 300 not in kept
    assert set(range(200)) | {290, 291, 310, 311, 312} <= kept.keys()
    assert all(kept[k].text == texts[k] for k in [*range(200), 290, 310, 311, 312])
    assert passage not in kept[291].text and kept[291].n_chars == len(kept[291].text)


def test_stages_take_an_empty_table(spark, folder):
    path = folder[0]
    none = spark.read.parquet(f"{path}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, path).count() == 0
