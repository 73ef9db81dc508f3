"""What the near-duplicate search writes to the shared folder."""

from reelstream.llm import jaccard


def test_sketch_keys_are_not_written(spark, monkeypatch):
    written, kept = {}, jaccard.kept
    monkeypatch.setattr(jaccard, "kept", lambda df, name: written.update({name: df.columns}) or kept(df, name))
    # Texts made up for the test: one and two are near copies, as only the last word differs.
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "something else"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4}
    assert written["sketches"] == ["id", "row", "n_shingles", "node"]
