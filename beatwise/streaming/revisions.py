"""Applying weekly report revisions as a stream to a current-state table.

The current table holds one row per report number with ``extracted_at`` (NULL for base rows) and
``source`` ('base' or 'revision'). Base rows are written once. Current revisions are kept beside them,
split by a hash bucket of the report number. Each micro-batch is reduced to its latest revision per
report, and the revisions in the buckets it touches are merged and written as a new version beside the
old one; a short record of finished versions is written last. Readers take the newest finished version
of each bucket, and the base rows of reports without a revision.

Nothing that a batch reads is ever overwritten, so a batch that stops halfway is simply replayed.
The merge is monotone: an older extract never replaces a newer one and repeats change nothing. Old
versions stay until the owner of the table clears them. A table belongs to one checkpoint, whose
batch numbers name its versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatwise.plans.revisions import BASE, REVISION, latest_versions
from beatwise.schemas import INCIDENT_FIELDS
from beatwise.streaming.jobs import AVAILABLE_NOW

CURRENT_COLUMNS = INCIDENT_FIELDS + ["extracted_at", "source"]
ROWS_PER_BUCKET = 1_000_000


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("incident_id"), F.lit(buckets)).cast("int")


def _write_version(rows: DataFrame, table: str, version: int, buckets: int) -> None:
    """Write rows that carry their ``bucket``, then the record that the version is finished."""
    rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/rows/version={version}")
    (rows.sparkSession.range(1).select(F.lit(buckets).alias("buckets"))
     .write.mode("overwrite").parquet(f"{table}/finished/version={version}"))


def _revisions_before(spark: SparkSession, table: str, version: int) -> DataFrame:
    """The newest revisions of each bucket among the versions below ``version``."""
    rows = spark.read.parquet(f"{table}/rows").where((F.col("version") > 0) & (F.col("version") < version))
    newest = rows.groupBy("bucket").agg(F.max("version").alias("version"))
    return rows.join(newest, ["bucket", "version"])


def seed_current_table(incidents: DataFrame, table: str, buckets: int | None = None) -> None:
    """Write one row per report number from the base reports (any one of disagreeing rows).

    Without ``buckets``, the number of buckets for revisions follows the size of the table.
    """
    base = incidents.select(*INCIDENT_FIELDS, F.lit(None).cast("timestamp_ntz").alias("extracted_at"),
                            F.lit(BASE).alias("source"))
    _write_version(latest_versions(base).withColumn("bucket", F.lit(0)), table, 0,
                   buckets or 8 + incidents.count() // ROWS_PER_BUCKET)


def upsert_revisions(batch: DataFrame, table: str, version: int) -> None:
    """Merge one batch of revisions into the current table as version ``version`` (from 1)."""
    spark = batch.sparkSession
    buckets = spark.read.parquet(f"{table}/finished/version=0").first()["buckets"]
    new = batch.select(*INCIDENT_FIELDS, "extracted_at", F.lit(REVISION).alias("source"))
    touched = [r[0] for r in new.select(_bucket(buckets)).distinct().collect()]
    if touched:
        current = _revisions_before(spark, table, version).where(F.col("bucket").isin(touched))
        merged = latest_versions(current.select(*CURRENT_COLUMNS).unionByName(new))
        _write_version(merged.withColumn("bucket", _bucket(buckets)).hint("rebalance", "bucket"), table, version, buckets)


def start_apply_revisions(revisions: DataFrame, table: str, checkpoint: str,
                          trigger=AVAILABLE_NOW) -> StreamingQuery:
    """Upsert each micro-batch of a revision stream into the current table at ``table``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_revisions(batch, table, batch_id + 1)

    return (revisions.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def read_current_table(spark: SparkSession, table: str) -> DataFrame:
    """The current row of every report number, as of the last finished batch."""
    last = spark.read.parquet(f"{table}/finished").agg(F.max("version")).first()[0]
    revised = _revisions_before(spark, table, last + 1).select(*CURRENT_COLUMNS)
    base = spark.read.parquet(f"{table}/rows").where("version = 0").select(*CURRENT_COLUMNS)
    numbers = revised.select(F.col("incident_id").alias("_revised"))
    return base.join(numbers, F.col("incident_id").eqNullSafe(F.col("_revised")), "left_anti").unionByName(revised)
