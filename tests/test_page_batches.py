"""Pages are read one at a time, however many arrive together."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from inmoframe.functions import html_pages

CARD = '<div class="item-info-container"><a class="item-link" href="/inmueble/{}/">Piso</a></div>'


def test_a_batch_of_pages_is_not_held_as_text():
    # Pages made up for the test: three cards and much text each.
    html = "".join(CARD.format(at) for at in range(3)) + "<p>" + "€" * 50_000 + "</p>"
    count = 800
    batch = pa.RecordBatch.from_pydict({
        "page_id": pa.array(range(count), pa.int64()), "url": ["https://portal.example/"] * count,
        "html": [html] * count, "fetched_at": pa.nulls(count, pa.timestamp("us")),
    })
    for read, each in ((html_pages.cards_from_batches, 3), (html_pages.links_from_batches, 0), (html_pages.details_from_batches, 1)):
        tracemalloc.start()
        sizes = [found.num_rows for found in read(iter([batch]))]
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert sum(sizes) == each * count and max(sizes, default=0) <= html_pages.BATCH_ROWS
        assert peak < 20_000_000
