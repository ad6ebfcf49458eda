"""The corpus pipeline from raw documents to packed sequences. All texts are made up."""

import random

import pytest

import corpus_pipeline

WORDS = "the of and house water thing with which there people should would think between never again".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """40 clean documents, 20 with an insult, a copy in capitals, one with a secret, an empty and a null one."""
    chance = random.Random(5)
    texts = [" ".join(chance.choice(WORDS) + chance.choice("abcdeghij") for _ in range(60)) for _ in range(60)]
    texts = [text + " numbskull" * (i >= 40) for i, text in enumerate(texts)]
    texts += [texts[0].upper(), "password = abcdEFGH12 is set in the water house", "", None]
    path = str(tmp_path_factory.mktemp("corpus"))
    names = ["removed_lines", "lines", "component_id", "secrets", "score"]
    docs = spark.createDataFrame([(i, text, len(text or ""), *names) for i, text in enumerate(texts)],
                                 ["doc_id", "text", "n_chars", *names])
    docs.write.parquet(f"{path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i >= 40)) for i in range(60)], "doc_id long, toxic int")
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_keeps_columns_and_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).checkpoint()
        assert after.columns == docs.columns
        docs, kept[name] = after, {r.doc_id: r.text for r in after.collect()}
        assert all(r.n_chars == len(r.text or "") for r in after.collect() if r.text is not None)
    clean = {*range(40), 60, 61, 62, 63}
    assert set(kept["toxicity"]) == set(kept["line_dedup"]) == clean
    assert "abcdEFGH12" in kept["near_duplicates"][61] and "abcdEFGH12" not in kept["secrets"][61]
    assert set(kept["secrets"]) == set(kept["near_duplicates"]) == clean - {60, 63}  # 63 has no words, like 62


def test_the_last_stage_packs_what_was_kept(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == {*range(40), 61, 62}
    assert all(r.offset + r.length <= 4096 for r in rows)
