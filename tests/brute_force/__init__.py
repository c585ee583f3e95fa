"""Brute-force reference implementations of queries that SQL cannot express. They share no logic with the library.

Each takes a ``tests.support.Sample`` and returns the expected rows as dicts, which may contain extra keys.
"""
