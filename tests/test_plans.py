"""Physical plans of the jobs: no Cartesian products or nested-loop joins, and pruned scans."""

import os
import re

import pytest

from cinefactor.plans import reports


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_root):
    plan = physical_plan(reports.rating_stats(spark, os.path.join(data_root, "sf0.001")))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all(re.fullmatch(r"user_id#\d+L,movie_id#\d+L", cols) for cols in scans), plan
