"""Letters of comment: listing links, pending downloads, comment sections and their terms.

A letter is a header block followed by zero or more ``Comment:`` lines, each
followed by lines of comment and a blank line. The job keeps only the comment
sections, lower-cases them and counts their terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.functions.text import extract_sections, split_lines, url_basename
from tidyfeed.operators.arrays import explode_array
from tidyfeed.operators.clean import filter_links
from tidyfeed.operators.terms import term_counts, top_terms
from tidyfeed.plans.listings import links
from tidyfeed.tables import read_table

COMMENT_MARKER = "Comment:"
LETTER_LINK = "LetterofComment"
# Words left out of the term counts.
STOP_WORDS = ["the", "a", "an", "and", "or", "of", "to", "in", "on", "for", "with", "we", "our", "my", "is", "are", "be",
              "this", "that", "it", "not", "no"]
TOP_TERMS = 100


def sections(letters: DataFrame) -> DataFrame:
    """``(doc_id, sections array<string>)``, computed inside each letter's row.

    The lines get their own projection, so the section search reads them instead of
    splitting the text again for every line it looks at.
    """
    lines = letters.select("doc_id", split_lines(F.col("text")).alias("_lines"))
    return lines.select("doc_id", extract_sections(F.col("_lines"), COMMENT_MARKER).alias("sections"))


def letter_comment_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comment section, numbered from 0 in marker order within its letter."""
    s = sections(read_table(spark, tables_dir, "letters"))
    out = explode_array(s, "sections", "section", "doc_id", position="position")
    return out.select("doc_id", F.col("position").cast("int").alias("position"), "section")


def comment_text(letters: DataFrame) -> DataFrame:
    """Each letter's sections joined in order with spaces and lower-cased ('' when none)."""
    return sections(letters).select("doc_id", F.lower(F.array_join("sections", " ")).alias("text"))


def letter_comment_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comment_text(read_table(spark, tables_dir, "letters"))


def comment_terms_of(letters: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    return top_terms(term_counts(comment_text(letters), "text", STOP_WORDS), k)


def comment_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent comment terms over all letters, ranked."""
    return comment_terms_of(read_table(spark, tables_dir, "letters"))


def letter_links(listing_pages: DataFrame) -> DataFrame:
    """Links to letters of comment on proceeding pages."""
    anchors = links(listing_pages.where(F.col("site") == "letters"))
    return filter_links(anchors, "href", include=[LETTER_LINK])


def pending_downloads(listing_pages: DataFrame, letters: DataFrame) -> DataFrame:
    """Distinct letter links not downloaded yet, with the file name to store them under.

    Filtered before any download: an anti join on the url against the held letters.
    """
    hrefs = letter_links(listing_pages).select(F.col("href").alias("url")).distinct()
    pending = hrefs.join(letters.select("url").distinct(), "url", "left_anti")
    return pending.select("url", url_basename(F.col("url")).alias("file_name"))


def letter_pending_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pending_downloads(read_table(spark, tables_dir, "listing_pages"), read_table(spark, tables_dir, "letters"))


def letter_payloads(letters: DataFrame) -> DataFrame:
    """Downloaded letters as payloads named after their url: the earliest fetch of each
    name (ties: smaller doc_id), its text as UTF-8 bytes."""
    named = letters.withColumn("file_name", url_basename(F.col("url")))
    first = named.groupBy("file_name").agg(F.min(F.struct("fetched_at", "doc_id")).alias("_f"))
    keep = first.select(F.col("_f.doc_id").alias("doc_id"))
    return named.join(keep, "doc_id", "left_semi").select("file_name", "url", F.encode("text", "UTF-8").alias("content"))


def comment_terms_approx(spark: SparkSession, tables_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """Frequent comment terms with bounded memory per task (see
    :func:`tidyfeed.operators.heavy_hitters.frequent_terms`); reported counts are exact."""
    from tidyfeed.operators.heavy_hitters import frequent_terms
    from tidyfeed.operators.terms import terms

    text = comment_text(read_table(spark, tables_dir, "letters"))
    words = text.select(F.explode(terms(F.col("text"))).alias("term")).where(~F.col("term").isin(STOP_WORDS))
    return frequent_terms(words, k)
