"""Modus-operandi code lists and the code book.

Reports carry their codes as one space-separated string. These operators turn the string into
rows (one per token) or into a per-report set, and read the code book from its raw text lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.functions.text import book_code, book_description, split_codes


def explode_codes(df: DataFrame, codes: str = "codes", keep=("incident_id",),
                  with_position: bool = False, drop_empty: bool = False,
                  token: str = "code") -> DataFrame:
    """One row per token of ``codes``; NULL lists give no row.

    ``with_position`` adds the 1-based position of the token in its list. Empty tokens (from
    doubled or trailing blanks) are kept unless ``drop_empty``.
    """
    keep = [F.col(k) for k in keep]
    if with_position:
        out = df.select(*keep, F.posexplode(split_codes(codes)).alias("pos", token))
        out = out.select(*keep, (F.col("pos") + 1).cast("int").alias("position"), token)
    else:
        out = df.select(*keep, F.explode(split_codes(codes)).alias(token))
    return out.where(F.col(token) != "") if drop_empty else out


def code_sets(df: DataFrame, codes: str = "codes", key: str = "incident_id",
              token: str = "code") -> DataFrame:
    """Distinct (report, token) pairs of non-empty tokens over all rows of each report."""
    return explode_codes(df, codes, keep=(key,), drop_empty=True, token=token).distinct()


def parse_code_book(lines: DataFrame, value: str = "value") -> DataFrame:
    """Raw code-book lines to ``value, code, description``; nothing trimmed or removed."""
    return lines.select(F.col(value).alias("value"), book_code(value).alias("code"),
                        book_description(value).alias("description"))


def code_descriptions(book: DataFrame) -> DataFrame:
    """One row per code with the smallest non-null description given for it."""
    return (book.where(F.col("code") != "").groupBy("code")
            .agg(F.min("description").alias("description")))


def matching_codes(book: DataFrame, words) -> DataFrame:
    """Distinct codes whose description contains any of ``words`` (case-sensitive)."""
    cond = None
    for w in words:
        hit = F.col("description").contains(w)
        cond = hit if cond is None else (cond | hit)
    return book.where(cond).select("code").distinct()


def code_matches(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """``codes, code, matches`` for each different token text of ``rows`` that holds a code of the
    table ``codes``: the smallest such code and how many different ones. Works for code tables of
    any length; each different text is split once, however many rows carry it."""
    tokens = (rows.select("codes").distinct()
              .select("codes", F.explode(F.array_distinct(split_codes("codes"))).alias("code")))
    return (tokens.join(codes.select("code"), "code").groupBy("codes")
            .agg(F.min("code").alias("code"), F.count(F.lit(1)).cast("int").alias("matches")))
