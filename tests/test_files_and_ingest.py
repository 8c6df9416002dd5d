"""Landed-file listings, fetch-log jobs and dashboard selections against
their DuckDB statements; landing writes the exact payload bytes."""

import os

import duckdb
import pytest

from ampgrid.plans import market


def test_empty_selection_gives_one_row_of_nulls(spark, sf001):
    row = market.run_market_kpis(spark, sf001, countries=[]).collect()
    assert len(row) == 1 and all(v is None for v in row[0])
