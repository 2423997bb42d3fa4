"""Streams that keep a small table up to date, and rejected values. Pages and letters are made up for the tests."""

import random
import re
from collections import Counter
from datetime import date, datetime

from tidyfeed.plans import fuel, letters, review
from tidyfeed.tables import SCHEMAS


def land(spark, folder, name, rows, part):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}-{part}.parquet")


def page(page_id, day, cells, status=200, market="m"):
    body = "".join(f"<tr><td>{region}</td>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for region, row in cells)
    html = f"<table><tr><th>Region</th><th>1/4</th><th>1/11</th></tr>{body}</table>"
    return (page_id, f"https://x.example/{page_id}", market, "Diesel", "Retail", "Weekly", 2016, datetime(2016, 2, day), status, html)


def test_rejected_values_are_the_texts_that_became_null(spark, sf001):
    got = {(r.source, r.page_id, r.column_name, r.value): r.cells for r in review.rejected_values(spark, sf001).collect()}
    assert {source for source, *_ in got} == {"fuel_pages", "bulletin_pages", "futures_pages"}
    assert not any(re.fullmatch(r"[+-]?[0-9]+\.?[0-9]*|\s*", value) for *_, value in got)
    cells = fuel.fuel_cells(spark, sf001).where("value IN ('x', 'n/a') AND col_idx > 0 AND header <> 'Average'")
    want = Counter(("fuel_pages", r.page_id, "price", r.value) for r in cells.collect())
    assert {key: n for key, n in got.items() if key[0] == "fuel_pages" and key[3] in ("x", "n/a")} == want
