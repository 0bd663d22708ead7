"""Readers and writers: ingest of raw files, format checks, fail-if-exists writes, wildcard
reads and partition-replacing exports."""

import os

import pytest
from pyspark.sql import types as T
from beatwise.plans import income
from beatwise.sources.files import load_table, write_parquet
from beatwise.sources.ingest import ingest


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


RAW = """LON,Crm Cd Desc,DR_NO,AREA ,extra,{rest}
-118.25,"THEFT, ""PETTY""\nsecond line",0042,01,x,{values}
,"  ",7,junk,x,{values}
"""


def test_load_table_rejects_other_formats(spark, scratch):
    with pytest.raises(ValueError):
        load_table(spark, os.path.join(scratch, "nothing"), "json")


def test_write_parquet_fails_when_destination_exists(spark, scratch):
    df = spark.range(3)
    write_parquet(df, f"{scratch}/x")
    with pytest.raises(Exception):
        write_parquet(df, f"{scratch}/x")


def test_several_csv_files_read_as_one_table_by_position(spark, scratch):
    from beatwise.sources.files import scan_csv_many
    # made-up files: the second header differs, columns are still matched by position
    os.makedirs(f"{scratch}/a")
    os.makedirs(f"{scratch}/b")
    with open(f"{scratch}/a/part.csv", "w") as fh:
        fh.write("DR_NO,AREA ,Crm Cd Desc\n1,12,THEFT\n")
    with open(f"{scratch}/b/part.csv", "w") as fh:
        fh.write("DR_NO,AREA,Crm Cd Desc\n2,3,BURGLARY\n")
    paths = [f"{scratch}/a", f"{scratch}/b"]
    inferred = scan_csv_many(spark, paths)
    assert inferred.columns == ["DR_NO", "AREA", "Crm Cd Desc"]
    # inference sees the second, different header line as data, so declared types are the way
    # to get numbers back
    assert sorted(tuple(r) for r in inferred.collect()) == [("1", "12", "THEFT"), ("2", "3", "BURGLARY")]
    declared = scan_csv_many(spark, paths, schema=spark.createDataFrame(
        [], "incident_id bigint, area_id int, offense string").schema)
    assert sorted(tuple(r) for r in declared.collect()) == [(1, 12, "THEFT"), (2, 3, "BURGLARY")]
