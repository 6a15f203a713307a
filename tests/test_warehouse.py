"""Layer tables: atomic replacement, landing guards, reruns and CSV landing."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from salesmart.sources.warehouse import Warehouse


def test_failed_write_keeps_previous_version(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    first = wh.replace("bronze", "t", spark.range(100).withColumnRenamed("id", "line_no"))
    failing = spark.range(1000).select(
        F.when(F.col("id") == 999, F.raise_error(F.lit("boom")).cast("long")).otherwise(F.col("id")).alias("line_no")
    )
    with pytest.raises(PySparkException):
        wh.replace("bronze", "t", failing)
    assert wh.current_path("bronze", "t") == first.path
    assert wh.read("bronze", "t").count() == 100
    assert spark.table("bronze.t").count() == 100


def write_bytes(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_scratch_warehouse_leaves_the_catalog_alone(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    wh.replace("bronze", "shared", spark.range(5))
    Warehouse(spark, warehouse_root + "-scratch", in_catalog=False).replace("bronze", "shared", spark.range(9))
    assert spark.table("bronze.shared").count() == 5


def test_reads_do_not_need_sparks_success_file(spark, warehouse_root):
    conf, key = spark.sparkContext._jsc.hadoopConfiguration(), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf.set(key, "false")
    try:
        wh = Warehouse(spark, warehouse_root)
        for rows in (3, 4, 5):
            wh.replace("bronze", "unmarked", spark.range(rows))
            assert wh.read("bronze", "unmarked").count() == spark.table("bronze.unmarked").count() == rows
        assert wh.drop_older("bronze", "unmarked", keep=2) == 1 and len(wh.versions("bronze", "unmarked")) == 2
    finally:
        conf.unset(key)


def by_state(spark, rows, value):
    """A table with a partition column, all of whose rows hold one value."""
    return spark.range(rows).select("id", F.lit(value).alias("value"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("0"), F.col("id") % 3)).alias("state"))


def test_readers_by_name_always_find_one_whole_version(spark, warehouse_root):
    wh, seen, stop = Warehouse(spark, warehouse_root), [], threading.Event()
    wh.replace("gold", "mart", by_state(spark, 50, 0), partition_by=["state"])

    def read():
        while not stop.is_set():
            try:
                seen.append(tuple(spark.sql("SELECT count(*), min(value), max(value), count(state) FROM gold.mart").first()))
            except Exception as failure:
                seen.append(failure)

    reader = threading.Thread(target=read)
    reader.start()
    for value in range(1, 6):
        wh.replace("gold", "mart", by_state(spark, 50 + value, value), partition_by=["state"])
    stop.set()
    reader.join()
    whole = [(50 + v, v, v, sum(i % 3 > 0 for i in range(50 + v))) for v in range(6)]
    assert seen and set(seen) <= set(whole)
    assert spark.table("gold.mart").where("state = '01'").count() == 18


def test_a_stop_before_the_switch_leaves_the_old_version_readable(spark, warehouse_root, monkeypatch):
    wh = Warehouse(spark, warehouse_root)
    wh.replace("gold", "stopped", by_state(spark, 5, 1), partition_by=["state"])
    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "register", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            wh.replace("gold", "stopped", by_state(spark, 6, 2), partition_by=["state"])
    assert spark.table("gold.stopped").count() == 5
    wh.register("gold", "stopped")
    assert spark.table("gold.stopped").count() == 6


def test_replaced_versions_stay_for_readers_and_then_go(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    wh.replace("gold", "kept", by_state(spark, 5, 1), partition_by=["state"])
    slow_reader = spark.table("gold.kept")
    for rows in (6, 7, 8):
        wh.replace("gold", "kept", by_state(spark, rows, 1), partition_by=["state"])
        assert wh.drop_replaced("gold", "kept", keep_seconds=3600) == 0
    assert slow_reader.count() == 5
    assert wh.drop_replaced("gold", "kept", keep_seconds=0) == 3
    assert wh.stored_versions("gold", "kept") == 1 and spark.table("gold.kept").count() == 8


def test_versions_of_stopped_runs_are_listed_and_left_alone(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    os.makedirs(f"{warehouse_root}/gold/t/version-00000000000000000001-dead")  # a write that never committed
    wh.replace("gold", "t", spark.range(3))
    assert wh.drop_replaced("gold", "t", keep_seconds=0) == 0
    assert [os.path.basename(path) for path in wh.left_behind("gold", "t")] == ["version-00000000000000000001-dead"]


@pytest.fixture()
def small_splits(spark):
    """Lets a test set how many bytes of a file a task reads."""
    keys = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = [spark.conf.get(key) for key in keys]

    def divide(size):
        for key in keys:
            spark.conf.set(key, str(size if key == keys[0] else 0))

    yield divide
    for key, value in zip(keys, before, strict=True):
        spark.conf.set(key, value)


# Invented records: line breaks, quotes and commas in fields, short, empty and long ones.
FIELDS = ['plain', '"a,b"', '"say ""hi"""', '"two\r\nlines"', '"\n\n"', '"""\n"""', '', '"é\r\n,""x"",\r\n"', 'z' * 90, '"' + 'y\n' * 40 + '"']
