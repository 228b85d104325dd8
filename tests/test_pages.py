"""Nested arrays of page bodies, odd elements included."""

from __future__ import annotations

from pyspark.sql import types as T

from batchflow.operators.transforms import unnest_pages
from batchflow.sources.api import PagedApiReader, PageRange


def test_odd_elements_keep_the_rest_of_their_page(spark):
    # Made up for the test: an array that mixes objects with other values.
    bodies = ['{"items": [{"a": "x", "b": 1}, 5, "t", null, [1], {"a": {"c": 1}}]}', '{"items": []}', "no page", None]
    pages = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = unnest_pages(pages, "body", "items", T.StructType.fromDDL("a string, b string")).collect()
    assert sorted(map(tuple, got)) == [(0, "x", "1"), *[(i, None, None) for i in range(1, 5)], (5, '{"c":1}', None)]


def test_pages_are_passed_on_one_by_one(tmp_path):
    """Made-up pages: the second one is only fetched once the first has been taken."""
    (tmp_path / "0").write_text('{"é": 1}', encoding="utf-8")
    pages = PagedApiReader({"url_template": f"file://{tmp_path}/{{skip}}", "offsets": "0,100"}).read(PageRange([0, 100]))
    assert next(pages).to_pylist() == [{"page_offset": 0, "body": '{"é": 1}'}]
    (tmp_path / "100").write_text("")
    assert next(pages).to_pylist() == [{"page_offset": 100, "body": ""}]
    assert next(pages, None) is None
