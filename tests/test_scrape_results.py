"""Tests for how the HTML parser returns results to Spark, using synthetic pages."""

from pyspark.sql import functions as F

from ledgerloom.functions import markup


def make_numbered_pages_df(spark, n_pages: int):
    html = F.when(F.col("id") % 100 != 7, F.format_string("<p>%d</p>", "id"))
    return spark.range(n_pages, numPartitions=1).withColumn("html", html)


def test_results_are_returned_in_bounded_chunks(spark, monkeypatch):
    original_scrape_batch = markup._scrape_batch

    def scrape_with_size_check(pages, selectors, result_type):
        if len(results := original_scrape_batch(pages, selectors, result_type)) > 500:
            raise ValueError(f"The worker holds the results of {len(results)} pages.")
        return results

    monkeypatch.setattr(markup, "_scrape_batch", scrape_with_size_check)
    fields_col = markup.extract_html_fields(
        F.col("html"), texts=markup.own_texts(".//p")
    )
    rows = (
        make_numbered_pages_df(spark, 12_345)
        .select("id", fields_col.alias("found"))
        .collect()
    )

    assert [(row.id, row.found.texts) for row in rows] == [
        (n, [] if n % 100 == 7 else [[str(n)]]) for n in range(12_345)
    ]


def test_extract_html_fields_can_be_used_twice_in_one_projection(spark):
    first = markup.extract_html_fields(F.col("html"), texts=markup.own_texts(".//p"))
    second = markup.extract_html_fields(
        F.concat("html", "html"), texts=markup.own_texts(".//p")
    )
    (row,) = (
        make_numbered_pages_df(spark, 1)
        .select(first.alias("first"), second.alias("second"))
        .collect()
    )

    assert (row.first.texts, row.second.texts) == ([["0"]], [["0"], ["0"]])
