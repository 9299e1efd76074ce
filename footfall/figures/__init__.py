"""Queries for small subsets of the curated columns and mart metrics.

Building a whole table is wasteful when debugging a metric or serving a consumer that needs only
one. These queries reuse the same expressions as the full jobs and read only the data they need.
"""
