"""Every stage of the corpus pipeline, and all of them, on a few odd documents made up here."""

import os
import random

import corpus_pipeline
from circulation.llm.piece_codec import joined, load

WORDS = {"en": "the cat and dog went home with us", "fr": "le chat est une petite maison bleue", "de": "der hund und die katze gehen heim", "es": "el perro y la casa son muy grandes"}


def documents(spark):
    rnd = random.Random(1)
    rows = [(i, " ".join(rnd.choices(WORDS[lang].split(), k=60)), lang if i % 3 else None) for i, lang in enumerate(list(WORDS) * 8)]
    rows += [(40, rows[0][1], "en"), (40, rows[0][1], "en"), (41, None, "en"), (42, "", None), (43, "12 34", "fr"), (44, rows[4][1] + " Mrs. Anna Petrova", "en")]
    # The extra columns have names that stages might use themselves.
    names = ("given", "same", "score", "lang_pred", "row", "pii_kinds", "component_id", "copies", "key")
    return spark.createDataFrame([(*r, *(f"{n}{r[0]}" for n in names)) for r in rows], ", ".join(["doc_id long", "text string", "lang string", *(f"{n} string" for n in names)]))


def test_stages_and_run(spark, tmp_path):
    docs = documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, str(tmp_path))
        rows = docs.collect()
        if name != "encoding":
            assert docs.schema.names == before.schema.names
            assert all(r["given"] == f"given{r['doc_id']}" and r["score"] == f"score{r['doc_id']}" for r in rows)
            docs = spark.createDataFrame(rows, docs.schema)
        kept[name] = rows
    assert {r["doc_id"] for r in kept["language identification"]} == {*range(32), 40, 44}
    assert all(r["lang"] == list(WORDS)[r["doc_id"] % 4] for r in kept["language identification"] if r["doc_id"] < 32)
    single = sorted(r["doc_id"] for r in kept["near duplicates"])
    assert single == list(range(32))
    assert not any("Petrova" in r["text"] for r in kept["personal data"])
    assert {r["doc_id"] for r in kept["mixing"]} == set(single)
    pieces = load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {r["doc_id"]: r["text"] for r in kept["mixing"]}
    assert all(joined(list(r["ids"]), pieces.texts) == texts[r["doc_id"]] for r in kept["encoding"])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(single)


def test_removing_near_duplicates_shuffles_texts_once(spark, capsys):
    docs = documents(spark)
    joins = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(joins)
    spark.conf.set(joins, "-1")
    try:
        kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
        capsys.readouterr()
        kept.explain()
        # One for the documents, one for the ids to keep.
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
        # Null and empty texts are in no group, so they stay.
        assert sorted(r["doc_id"] for r in kept.collect()) == [*range(32), 41, 42, 43]
    finally:
        spark.conf.set(joins, before)


def test_near_duplicates_without_an_id(spark):
    """A missing id is not the id 0, and rows without one differ by their texts."""
    texts = [" ".join(f"{word}{i}" for i in range(20)) for word in "abc"]
    rows = [(0, texts[0]), (0, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (5, texts[2])]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"]) for r in kept) == [(False, 0, texts[0]), (False, 5, texts[2]), (True, 0, texts[1]), (True, 0, texts[2])]
