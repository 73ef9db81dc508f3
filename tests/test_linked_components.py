"""Components of nodes that share texts."""

from reelstream.operators import graph


def test_rounds_move_numbers_and_labels_are_the_smallest_nodes(spark, monkeypatch):
    kinds, components = [], graph.components
    monkeypatch.setattr(graph, "components", lambda e: kinds.extend(t for _, t in e.dtypes) or components(e))
    rows = [("b", "x"), ("c", "x"), ("c", "y"), ("a", "y"), ("a", "y"), ("d", "z"), ("é", "w"), ("z", "w"), ("x", "v")]
    found = graph.linked_components(spark.createDataFrame(rows, "title string, text string"), "title", "text").collect()
    assert sorted(map(tuple, found)) == [
        ("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("x", "x"), ("z", "z"), ("é", "z")]
    assert kinds == ["bigint", "bigint"]
