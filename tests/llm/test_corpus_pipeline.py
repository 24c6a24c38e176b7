"""The whole pipeline on a small set of made-up documents."""

import pytest

import corpus_pipeline


@pytest.fixture()
def folder(spark, tmp_path, plain_text):
    """Two made-up languages, copies, a benchmark passage and a card number."""
    item = plain_text(40, seed=900)
    texts = [("aa", " ".join(f"ka{w}" for w in plain_text(60, i).split())) for i in range(60)]
    texts += [("bb", " ".join(f"{w}zo" for w in plain_text(60, 100 + i).split())) for i in range(60)]
    texts += [texts[0], texts[0], ("aa", texts[1][1] + " kaw1x"), ("aa", f"{texts[2][1]} {item}"), ("aa", f"{texts[3][1]} card 4111 1111 1111 1111"), (None, None), (None, "")]
    rows = [(i, text, lang, f"s{i % 3}", len(text or "")) for i, (lang, text) in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, folder):
    mix = corpus_pipeline.run(spark, folder)
    assert mix.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in mix.collect()}
    assert len(kept) == mix.count() and len(kept) > 100
    assert not kept.keys() & {120, 121, 123}  # copies of the first document, and the benchmark passage
    assert len(kept.keys() & {1, 122}) == 1  # an edited copy
    assert "4111 1111 1111 1111" not in "".join(t or "" for t in kept.values())
