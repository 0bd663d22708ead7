"""Mixing sources to target weights by capped water-filling.

A budget of words is shared among sources in proportion to their weights. A source can be repeated
at most ``max_epochs`` times; what it cannot take is shared again among the others by weight,
until no source is above its limit. Each source then takes every document a whole number of times,
and a seeded random part of its documents once more. The last of these is cut at the word where
the target is reached, so a source misses its target by less than a word per repeated row; or it is
taken whole, so that no text is cut and a source passes its target by less than that document.

Per-document work never gathers a source in one task: documents fall into random-priority buckets
whose sums find the bucket in which the target is reached, and only that bucket is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwise.operators.joins import broadcast_if_bounded
from beatwise.operators.lineage import cut_lineage

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
LEADING_WORD = r"[\x20\x09-\x0D]*" + WORD


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _priority(seed: int) -> Column:
    """A random position in 63 bits, fixed by the document's id and text and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 1)


def document_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id, source, size, priority`` for each row of ``docs``."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       _priority(seed).alias("priority"))


def capped_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """``sources`` (``source, weight, source_size``) with the ``target`` words of each.

    Targets are ``min(max_epochs * source_size, level * weight)`` at the one level where they add
    up to ``total``. The level only rises as sources reach their limit, so each pass needs two
    sums over the sources. A total above all limits gives every source its limit.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, capped = 0.0, -1
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        row = sources.agg(F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)).alias("taken"),
                          F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)).alias("open"),
                          F.count(F.when(full, 1)).alias("capped")).first()
        if row["capped"] == capped:
            break
        capped = row["capped"]
        if not row["open"]:
            level = float("inf")
            break
        level = max(level, (total - row["taken"]) / float(row["open"]))
    share = limit if level == float("inf") else F.least(limit, F.lit(level) * F.col("weight"))
    return sources.withColumn("target", share.cast("double"))


def mixing_plan(sizes: DataFrame, weights: DataFrame, total_share: float,
                max_epochs: float = 2.0) -> DataFrame:
    """One row per source: ``source, source_size, target, epochs, cut, cut_words, cut_size``.

    ``weights`` holds ``source, weight``; a source without a weight gets none of the budget.
    ``total_share`` is the budget as a share of all words. A document is taken ``epochs`` times,
    once more if its priority is below ``cut``, and for ``cut_words`` of the ``cut_size`` words of
    the rows whose priority equals it. ``sizes`` is read several times; pass a stored table.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_n"))
    totals = cut_lineage(
        totals.join(weights.select(F.col("source").alias("_source"), "weight"),
                    F.col("source").eqNullSafe(F.col("_source")), "left")
        .select("source", "source_size", "_n", F.coalesce("weight", F.lit(0)).alias("weight")))
    whole = totals.agg(F.sum("source_size"), F.sum("_n")).first()
    words, rows = whole[0] or 0, whole[1] or 1
    plan = capped_targets(totals, words * total_share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = cut_lineage(plan.select(
        "source", "source_size", "target", epochs.cast("long").alias("epochs"),
        F.floor(F.col("target") - epochs * F.col("source_size")).cast("long").alias("_rest")))
    # 2 ** bits buckets per source: about as many buckets as rows in the largest of them
    bits = max(4, int(rows).bit_length() // 2)
    bucket = F.shiftright(F.col("priority"), 63 - bits)

    def reached(parts: DataFrame, key: str) -> DataFrame:
        """The part of each source in which its running size passes the rest to take."""
        before = Window.partitionBy("source").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
        keyed = plan.select(F.col("source").alias("_source"), "_rest")
        return (parts.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
                .join(broadcast_if_bounded(keyed), F.col("source").eqNullSafe(F.col("_source")))
                .where("_before <= _rest AND _rest < _before + _size").drop("_source"))

    buckets = sizes.groupBy("source", bucket.alias("_bucket")).agg(F.sum("size").alias("_size"))
    open_bucket = cut_lineage(reached(buckets, "_bucket").select(
        F.col("source").alias("_s"), F.col("_bucket").alias("_b"), F.col("_before").alias("_offset")))
    inside = (sizes.join(broadcast_if_bounded(open_bucket),
                         F.col("source").eqNullSafe(F.col("_s")) & (bucket == F.col("_b")))
              .groupBy("source", "priority", "_offset").agg(F.sum("size").alias("_size")))
    # what earlier buckets hold counts as a first part, before every priority
    offsets = open_bucket.select(F.col("_s").alias("source"), F.lit(-1).cast("long").alias("priority"),
                                 F.col("_offset").alias("_size"))
    cuts = (reached(inside.select("source", "priority", "_size").unionByName(offsets), "priority")
            .select(F.col("source").alias("_s"), F.col("priority").alias("cut"),
                    (F.col("_rest") - F.col("_before")).alias("cut_words"), F.col("_size").alias("cut_size")))
    return cut_lineage(plan.join(broadcast_if_bounded(cuts), F.col("source").eqNullSafe(F.col("_s")), "left")
                       .drop("_s", "_rest"))


def _partial(size: Column) -> Column:
    return (F.when(F.col("priority") < F.col("cut"), size)
            .when(F.col("priority") == F.col("cut"),
                  F.floor(F.col("cut_words") * size / F.col("cut_size")).cast("long"))
            .otherwise(F.lit(0)))


def mixed_sizes(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each row of ``sizes``."""
    own = plan.withColumnRenamed("source", "_source")
    return (sizes.join(broadcast_if_bounded(own), F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + _partial(F.col("size"))).alias("taken")))


def _whole(size: Column, seed: int) -> Column:
    """``size`` for the rows taken once more, with the document at the cut taken whole.

    Rows equal in id and text share the cut; a seeded random part of them is taken.
    """
    at_cut = F.when(F.col("cut_size") == size, F.col("cut_words") > 0).otherwise(
        F.rand(seed) * F.col("cut_size") < F.col("cut_words"))
    return F.when((F.col("priority") < F.col("cut")) | ((F.col("priority") == F.col("cut")) & at_cut), size).otherwise(F.lit(0))


def mixed_documents(docs: DataFrame, plan: DataFrame, seed: int = 0, whole: bool = False) -> DataFrame:
    """The rows of ``docs`` as often as the plan takes them, with the same columns.

    The one document at which a source reaches its target appears with its leading words only, or
    in full if ``whole`` is set.
    ``n_chars``, if there is such a column, follows the text. A document without words takes no
    part in the shares and appears once per whole repetition of its source.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    own = plan.withColumnRenamed("source", "_source")
    sized = (docs.select(row, "source", word_count(F.col("text")).alias("size"),
                         _priority(seed).alias("priority"))
             .join(broadcast_if_bounded(own), F.col("source").eqNullSafe(F.col("_source")))
             .select("_row", "epochs", "size",
                     (_whole(F.col("size"), seed) if whole else _partial(F.col("size"))).alias("_part")))
    copies = F.col("epochs") + F.when(F.col("_part") > 0, 1).otherwise(0)
    repeated = (sized.where(copies > 0)
                .select("_row", "epochs", "size", "_part", F.explode(F.sequence(F.lit(1), copies)).alias("_copy")))
    leading = F.array_join(F.slice(F.regexp_extract_all(F.col("_row.text"), F.lit(LEADING_WORD), F.lit(0)),
                                   F.lit(1), F.greatest(F.col("_part"), F.lit(1)).cast("int")), "")
    text = (F.when((F.col("_copy") > F.col("epochs")) & (F.col("_part") < F.col("size")), leading)
            .otherwise(F.col("_row.text")))
    types = dict(docs.dtypes)
    values = {c: F.col("_row").getField(c) for c in docs.columns} | {"text": F.col("_text")}
    if "n_chars" in types:
        values["n_chars"] = F.coalesce(F.length("_text"), F.lit(0)).cast(types["n_chars"])
    return (repeated.select("_row", text.alias("_text"))
            .select(*[v.alias(c) for c, v in values.items()]))


def cyclic_weights(docs_or_sizes: DataFrame, cycle: tuple[int, ...]) -> DataFrame:
    """``source, weight``: the sources in code-point order, NULL last, weighted in turn by ``cycle``."""
    from beatwise.operators.ranking import dense_rank_all
    sources = cut_lineage(docs_or_sizes.select("source").distinct())
    named = dense_rank_all(sources, "source", "_rank", descending=False)
    ranked = named.select("source", "_rank").unionByName(
        sources.where("source IS NULL").select("source", F.lit(sources.where("source IS NOT NULL").count() + 1)
                                               .cast("int").alias("_rank")))
    weight = F.element_at(F.array(*[F.lit(w) for w in cycle]), ((F.col("_rank") - 1) % len(cycle) + 1).cast("int"))
    return ranked.select("source", weight.alias("weight"))
