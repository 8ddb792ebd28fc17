"""Every stage of the corpus pipeline on small documents that include odd rows."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = [" ".join(f"w{(i * 31 + k * k * 7) % 997}" for k in range(60)) for i in range(40)]
# Made up for the test, the credential included.
ODD = [(100, None, None, None, None), (101, "", "", "", 0), (102, " \n\t ", "en", "a", 4), (103, "one", None, "b", 3),
       (1, "another text with the same number as the first", "en", "a", 1), (None, PROSE[3], "en", "a", 1),
       (104, PROSE[5], "en", "a", 1), (105, PROSE[6] + " password: 'abc123DEF456'", "en", "b", 1),
       (106, "w " * 30_000, "en", "b", 1), (107, " " * 50_000 + "x", "en", "b", 1)]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The input of the pipeline and what each stage made of it."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t + (" you grumblewort, you. bye" if i % 8 == 1 else ""), "en", "ab"[i % 2], len(t))
            for i, t in enumerate(PROSE)]
    docs = spark.createDataFrame(rows + ODD + [ODD[5]], SCHEMA)
    labels = spark.createDataFrame([(i, 1, int(i % 8 == 1)) for i in range(40)], "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    made, now = [docs], docs
    for _, stage in corpus_pipeline.STAGES:
        now = stage(spark, now, folder).cache()
        made.append(now)
    return folder, made


def ids(df):
    return sorted(-1 if r.doc_id is None else r.doc_id for r in df.select("doc_id").collect())


def test_stages_decide_and_keep_the_rest(stages):
    _, (docs, clean, single, masked, mixed, packed) = stages
    assert all(df.columns == docs.columns for df in (clean, single, masked, mixed))
    toxic = [i for i in range(40) if i % 8 == 1]
    assert sorted(ids(clean) + toxic) == ids(docs)
    # copies go, but not rows that only share a doc_id with another text, nor rows without words or number
    assert not {104} & set(ids(single)) and {-1, 1, 100, 101, 102, 103, 106, 107} <= set(ids(single))
    assert ids(masked) == ids(single)
    assert not any("abc123" in (r.text or "") for r in masked.collect())
    assert set(ids(mixed)) <= set(ids(masked))
    assert set(ids(packed)) == set(ids(mixed)) and packed.agg({"length": "max"}).first()[0] <= 2048


def test_run_writes_every_stage(spark, stages, tmp_path):
    folder, made = stages
    assert corpus_pipeline.run(spark, folder).count() == made[-1].count()
    for table, df in (("documents", made[0]), ("labels", spark.read.parquet(f"{folder}/labels.parquet"))):
        df.limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
