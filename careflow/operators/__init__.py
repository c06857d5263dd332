"""Operators over DataFrames: counts, hierarchy, integrity, ledger, changes, statistics."""
