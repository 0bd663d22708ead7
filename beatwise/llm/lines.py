"""Removing lines that many documents share.

A line's key is the line without ASCII white space at its ends and with A-Z lower-cased. A key of
at least ``min_chars`` characters found in at least ``min_docs`` documents is boilerplate: all its
lines go, except in the document with the largest id that holds it. The other lines stay in place.

Only 128-bit hashes of keys are shuffled. A line in a third of all documents is one row per
document there, counted by partial aggregates, and its rows meet the list of shared keys in a join
whose hot partitions adaptive execution can split. Removing lines by position takes time in
proportion to a document's length.

Odd rows: a NULL text is one empty line; rows with the same id are one document when documents
are counted; rows without an id are together one document that ranks below all others.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwise.operators.lineage import cut_lineage

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def _hashes(key: str) -> list[Column]:
    return [F.xxhash64(F.col(key)).alias("h1"), F.xxhash64(F.lit(1), F.col(key)).alias("h2")]


def shared_lines(docs: DataFrame, min_docs: int, min_chars: int) -> DataFrame:
    """``h1, h2, keeper``: hashed keys in at least ``min_docs`` documents, and the id that keeps them."""
    keys = F.array_distinct(F.transform(F.split(F.coalesce("text", F.lit("")), "\n", -1), line_key))
    return (docs.select("doc_id", F.explode(keys).alias("key")).where(F.length("key") >= min_chars)
            .select("doc_id", *_hashes("key")).distinct()
            .groupBy("h1", "h2").agg(F.count("*").alias("_docs"), F.max("doc_id").alias("keeper"))
            .where(F.col("_docs") >= min_docs).select("h1", "h2", "keeper"))


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` with the shared lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    Columns of those two names are replaced. A document that loses all its lines keeps an empty text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = (docs.select("doc_id", F.xxhash64(text).alias("_text_id"),
                         F.posexplode(F.transform(F.split(text, "\n", -1), line_key)).alias("pos", "key"))
             .where(F.length("key") >= min_chars).select("doc_id", "_text_id", "pos", *_hashes("key")))
    # stored, so that the planner knows its size and can split the rows of a very common line
    shared = cut_lineage(shared_lines(docs, min_docs, min_chars))
    dropped = (lines.join(shared, ["h1", "h2"])
               .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc_id").alias("_doc"), F.col("_text_id").alias("_text"))
               .agg(F.collect_set("pos").alias("_gone")))
    extra = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = (docs.select(F.struct(*extra).alias("_rest"), text.alias("_own"), "doc_id")
              .join(dropped, F.col("doc_id").eqNullSafe(F.col("_doc"))
                    & (F.xxhash64("_own") == F.col("_text")), "left")
              .select("_rest", "_own", "_gone", F.split("_own", "\n", -1).alias("_lines")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    kept = F.when(F.col("_gone").isNull(), F.col("_own")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get(F.col("_lines"), i)), "\n"))
    done = joined.select("_rest", kept.alias("_kept"), F.size("_lines").cast("long").alias("n_lines"),
                         F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped"))
    columns = [F.col("_kept").alias("text") if c == "text" else F.col("_rest").getField(c).alias(c)
               for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return done.select(*columns, "n_lines", "n_dropped")


# Per document the number of its lines, of those dropped, and the hash of what is left.
SHARED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, pos, line,
         translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (SELECT doc_id, unnest(l) AS line, generate_subscripts(l, 1) AS pos
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents))),
shared AS (
  SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
marked AS (
  SELECT doc_id, pos, line, keeper IS NOT NULL AND keeper <> doc_id AS gone
  FROM lines LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
