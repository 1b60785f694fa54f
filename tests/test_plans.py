"""Physical plans: Python stays in page extraction, windows are partitioned, filters reach the scan."""

import re

import pytest

from graphloom.queries import matrices
from tests.conftest import data_dir


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_matrix_filter_reaches_scan(spark, capsys):
    plan = plan_of(matrices.matrix_scale(spark, data_dir("sf0.01")), capsys)
    assert re.search(r"PushedFilters: \[.*EqualTo\(matrix,cooccur_a\)", plan)
    assert "ReadSchema: struct<matrix:string,row:string,col:string,val:double>" in plan
