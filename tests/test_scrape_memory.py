"""Tests for HTML parser memory usage in a Python worker, using synthetic pages."""

import tracemalloc

import pyarrow as pa

from ledgerloom.functions import markup
from tests.builders import make_table_html


def test_peak_python_memory_does_not_scale_with_batch_size():
    html = make_table_html(
        *([f"Line {n}", "$1,200", "$3,400", "($50)"] for n in range(20))
    )
    selectors = {"rows": markup.inner_tokens_selector(".//tr")}
    result_type = pa.struct({"rows": pa.list_(selectors["rows"].value_type)})

    def measure_peak_memory(n_pages: int) -> int:
        pages = pa.array([html] * n_pages + [None])
        tracemalloc.start()
        try:
            results = markup._scrape_batch(pages, selectors, result_type)
            peak_bytes = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        assert results.to_pylist() == [results[0].as_py()] * n_pages + [{"rows": []}]
        return peak_bytes

    assert measure_peak_memory(1000) < 2 * measure_peak_memory(100)
