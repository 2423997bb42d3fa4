"""Page, letter and file parsing checked against independent Python implementations
over whole test tables (the regular sample and the one with odd rows)."""

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from tidyfeed.plans import fuel, index, letters
from tidyfeed.sources.html import html_cells
from tidyfeed.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def multiset(rows):
    return Counter(tuple(r) for r in rows)


def test_fuel_cells_match_independent_parser(spark, tables):
    pages = read_table(spark, tables, "fuel_pages").toPandas()
    expected = []
    for p in pages.itertuples():
        if p.status != 200:
            continue
        h = 0 if p.year in (2015, 2016) else 2
        expected += [(p.page_id, 0, *c) for c in bf.grid_cells(bf.page_grid(p.html), h)]
    got = fuel.fuel_cells(spark, tables).collect()
    assert multiset(got) == multiset(expected)


def test_cell_rules_on_made_up_markup(spark):
    html = (
        "<table><tr><th>A</th><th> </th><th colspan='2'>B &amp; C</th></tr>"
        "<tr><td>x<td>1,234<td>&#233;&nbsp;<td><b>bold</b></tr>"
        "<tr><td>short</td></tr></table>"
    )
    df = spark.createDataFrame([(html,)], "html string")
    got = [tuple(r) for r in html_cells(df).orderBy("row_idx", "col_idx").collect()]
    assert got == [
        (0, 0, 0, "A", "A", "x", "x"),
        (0, 0, 1, "Unnamed: 1", "A", "x", "1,234"),
        (0, 0, 2, "B & C", "A", "x", "é"),
        (0, 0, 3, "B & C", "A", "x", "bold"),
        (0, 1, 0, "A", "A", "short", "short"),
        (0, 1, 1, "Unnamed: 1", "A", "short", None),
        (0, 1, 2, "B & C", "A", "short", None),
        (0, 1, 3, "B & C", "A", "short", None),
    ]


def test_fuel_long_form_matches_independent(spark, tables):
    pages = read_table(spark, tables, "fuel_pages").toPandas().to_dict("records")
    expected = [r for p in pages if p["status"] == 200 for r in bf.fuel_long_form(p)]
    got = fuel.fuel_long_form(spark, tables).drop("page_id").collect()
    assert multiset(got) == multiset(expected)


def test_fuel_prices_match_sequential_loads(spark, tables):
    pages = read_table(spark, tables, "fuel_pages").toPandas().to_dict("records")
    store = [tuple(r) for r in read_table(spark, tables, "fuel_store").select(*fuel.STORE_COLUMNS).collect()]
    expected = bf.fuel_prices(pages, store)
    got = fuel.fuel_prices(spark, tables).collect()
    assert multiset(got) == multiset(expected)


def test_load_counts_match_sequential_loads(spark, sf001):
    pages = read_table(spark, sf001, "fuel_pages").toPandas().to_dict("records")
    store = [tuple(r) for r in read_table(spark, sf001, "fuel_store").select(*fuel.STORE_COLUMNS).collect()]
    loads = bf.fuel_loads(pages, store)
    expected = [(page["page_id"], page["url"], len(rows), len(rows) - len(new), len(new)) for page, rows, new in loads]
    assert multiset(fuel.fuel_load_counts(spark, sf001).collect()) == multiset(expected)


def test_fuel_prices_laws(spark, sf001, tmp_path):
    pages = read_table(spark, sf001, "fuel_pages")
    store = read_table(spark, sf001, "fuel_store")
    once = fuel.added_rows(pages, store).select(*fuel.STORE_COLUMNS)
    # Loading the same fetches again adds nothing.
    again = fuel.added_rows(pages, store.unionByName(once))
    assert again.count() == 0
    # Two runs in fetch order add the same rows as one.
    cut = pages.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    first = fuel.added_rows(pages.where(F.col("fetched_at") <= cut), store).select(*fuel.STORE_COLUMNS)
    second = fuel.added_rows(pages.where(F.col("fetched_at") > cut), store.unionByName(first)).select(*fuel.STORE_COLUMNS)
    assert multiset(first.unionByName(second).collect()) == multiset(once.collect())


def test_fuel_job_against_a_store(spark, sf001, tmp_path):
    pages = read_table(spark, sf001, "fuel_pages")
    path = str(tmp_path / "store")
    counts = fuel.load_fuel_prices(pages, path).toPandas()
    stored = spark.read.parquet(path).count()
    assert stored == counts["added"].sum() == counts["extracted"].sum() - counts["already_stored"].sum()
    # A repeated load adds nothing and rewrites nothing.
    counts2 = fuel.load_fuel_prices(pages, path).toPandas()
    assert counts2["added"].sum() == 0
    assert spark.read.parquet(path).count() == stored


def test_sections_and_terms_match_independent(spark, tables):
    docs = read_table(spark, tables, "letters").toPandas()
    expected = [(d, i, s) for d, t in zip(docs.doc_id, docs.text) for i, s in enumerate(bf.sections(t))]
    got = letters.letter_comment_sections(spark, tables).collect()
    assert multiset(got) == multiset(expected)
    texts = [" ".join(bf.sections(t)).lower() for t in docs.text]
    assert multiset(letters.letter_comment_text(spark, tables).collect()) == multiset(zip(docs.doc_id, texts))
    counts = bf.term_counts(texts, set(letters.STOP_WORDS))
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    want = [(t, n, i + 1) for i, (t, n) in enumerate(top)]
    assert [tuple(r) for r in letters.comment_terms(spark, tables).orderBy("rank").collect()] == want
    approx = {r.term: r.n for r in letters.comment_terms_approx(spark, tables).collect()}
    assert approx == {t: n for t, n, _ in want}


def test_index_members_match_csv_module(spark, tables):
    files = read_table(spark, tables, "landed_files").where("kind = 'members'").toPandas()
    expected = []
    for f in files.itertuples():
        lines = [l for l in __import__("re").split(r"\r\n|\r|\n", f.text) if l.strip()]
        header = bf.csv_records(lines[3])[0]
        for line in lines[4:]:
            rec = bf.csv_records(line)[0] if line else [""]
            if len(rec) > len(header):
                continue
            rec = rec + [None] * (4 - len(rec))
            nz = [v if v != "" else None for v in rec[:4]]
            expected.append((f.file_id, nz[0], nz[1], nz[2], bf.number(nz[3])))
    assert multiset(index.index_members(spark, tables).collect()) == multiset(expected)
