"""Batch ingest of landed rating files: quarantine, de-duplication, and reruns that add nothing."""

import os

from cinefactor.operators.ingest import ingest_rating_files


def test_rerun_after_lost_bookkeeping_adds_nothing(spark, scratch):
    # Made-up landed files: a resent copy, a repeated line and a malformed line.
    rows = [("incoming/2026-11-03/r1.dat", 1, "1::10::4::1793750400"),
            ("incoming/2026-11-03/r1.dat", 2, "1::10::4.0::1793750400"),
            ("incoming/2026-11-03/r1.dat", 3, "x::10::4::1"),
            ("incoming/2026-11-04/r1_resent.dat", 1, "1::10::4::1793750400"),
            ("incoming/2026-11-04/r2.dat", 1, "2::11::3::1000000000")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    table, quarantine = os.path.join(scratch, "ratings"), os.path.join(scratch, "quarantine")
    first = ingest_rating_files(spark, lines, table, quarantine, os.path.join(scratch, "done-a"))
    assert sorted(map(tuple, first.collect())) == [(1, 10, 4.0, 1793750400), (2, 11, 3.0, 1000000000)]
    again = ingest_rating_files(spark, lines, table, quarantine, os.path.join(scratch, "done-a"))
    assert again.count() == 2
    # A restart that lost the processed-files log still adds nothing twice.
    lost = ingest_rating_files(spark, lines, table, quarantine, os.path.join(scratch, "done-b"))
    assert lost.count() == 2
    assert spark.read.parquet(quarantine).count() == 1
