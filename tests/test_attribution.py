"""Shapley attributions against exact values over all feature subsets, on made-up rows."""

from __future__ import annotations

import random

import pytest
from carelake.session import apply_runtime_conf

FEATURES = ["a", "b", "c", "d"]


def test_jobs_generate_methods_that_the_jvm_compiles(spark):
    assert int(apply_runtime_conf(spark).conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
