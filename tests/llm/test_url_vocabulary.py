"""Address filters with a vocabulary table, against a plain search for each term."""

from __future__ import annotations

import random
import re

from harborline.llm import urls


def test_terms_of_a_table_decide_like_a_search_for_each(spark):
    # Terms and addresses are made up for this test.
    table = spark.createDataFrame(
        [("Lottery", 1.0), ("lottery", 0.2), (" coupon ", 0.4), ("gift-card", 0.5), ("card", 0.5), ("gratis", None),
         (None, 1.0), ("", 1.0)], "term string, weight double")
    strict, soft = urls.read_vocabulary(table)
    assert strict == ("lottery",) and soft == ("card", "coupon", "gift-card", "gratis")

    draw = random.Random(2)
    parts = ["lottery", "LOTTERY", "lotterys", "coupon", "gift-card", "card", "gratis", "discard", "news", "7"]
    addresses = ["http://a.org/" + "".join(draw.choice(parts) + draw.choice(["/", "-", "", "?"]) for _ in range(3))
                 for _ in range(300)] + [None, ""]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    found = lambda terms, url: sum(bool(re.search(rf"(?<![a-z0-9]){re.escape(t)}(?![a-z0-9])", (url or "").lower()))
                                   for t in terms)
    for row in urls.filter_urls(pages, [], strict=strict, soft=soft).collect():
        assert (row.strict_hits, row.soft_hits) == (found(strict, row.url), found(soft, row.url)), row.url
        assert row.verdict == ("block" if row.strict_hits or row.soft_hits >= 2 else "allow")
