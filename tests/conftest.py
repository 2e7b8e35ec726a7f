"""Fixtures for the library tests (see conftest_shared)."""

from conftest_shared import data_root, odd_dir, sf01, spark

__all__ = ["data_root", "odd_dir", "sf01", "spark"]
