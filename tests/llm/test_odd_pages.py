"""Pages and columns that are hard to read, made up for these tests."""

import time

import corpus_pipeline
from tessera.llm import html_wrappers as hw


def texts(spark, pages: list[str]) -> list[str]:
    rows = [(number, f"http://host{number}/", page) for number, page in enumerate(pages)]
    found = hw.extract_articles(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    return [row.text for row in found.orderBy("page_id").collect()]


def test_deep_and_broken_pages_are_read_in_linear_time(spark):
    deep = "<div>" * 100_000 + "<p>inner words</p>" + "</div>" * 100_000 + "<p>outer words</p>"
    pages = [deep, "<p>start</p>" + "<a title='" * 50_000, "<p>start</p>" + '<a title="x' * 50_000, "<p>start</p>" + "<!" * 100_000]
    begin = time.monotonic()
    assert texts(spark, pages) == ["inner words\nouter words", "start", "start", "start"]
    assert time.monotonic() - begin < 60


def test_unclosed_quotes_leave_no_tag_and_lose_no_text(spark):
    page = '<article><p title="x>One <b class="y">two</b></p><p data-a="1 > 0" title="<i>no</i>">three</p></article>'
    assert texts(spark, [page]) == ["One two\nthree"]


def test_documents_keep_columns_named_like_results(spark, tmp_path):
    text = " ".join(f"word{number}" for number in range(40))
    schema = "doc_id bigint, text string, lang string, source string, row_key string, n_words int, hits string, items int"
    docs = spark.createDataFrame([(1, text, "en", "a", "key", 7, "h", 3)], schema)
    spark.createDataFrame([("i", "nothing in common")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.collect() == docs.collect(), name
