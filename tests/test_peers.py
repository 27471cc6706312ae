"""Nearest companies against a comparison of all companies with each other."""

from __future__ import annotations

import math

import pytest

from fundscope.operators import peers
from fundscope.operators.segments import Z_COLUMNS, standardize_features
from fundscope.sources.tables import read_table


def test_no_companies(spark, small_root):
    assert peers.peer_companies(read_table(spark, small_root, "startups").limit(0)).collect() == []
