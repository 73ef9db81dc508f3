"""What single stages of the corpus pipeline keep and drop."""

import corpus_pipeline


def test_near_copies_go_from_four_fifths_on(spark):
    # Made-up texts of 50 words. One changed word leaves 41 of 51 runs of 5 words, but only 43 of 51 runs of 4.
    words = [f"word{i}" for i in range(50)]
    near = [*words[:25], "other", *words[26:]]
    far = [*words[:15], "other", *words[16:35], "another", *words[36:]]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate((words, near, far))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, df, "").collect()) == [0, 2]


def test_exact_repeats_of_a_row_go_with_the_copies(spark):
    # Made-up rows: a repeated one, its copy under another id, repeated rows without text or id.
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "b"), (3, None, "c"), (3, None, "c"), (4, "", "d"), (None, "other", "e")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = corpus_pipeline.drop_near_duplicates(spark, df, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([rows[0], rows[3], rows[5], rows[6]], key=str)
    assert corpus_pipeline.drop_near_duplicates(spark, df.where("false"), "").count() == 0
