"""The five data marts that dashboards read, and the store that publishes them.

All marts use events as is: duplicate rows are counted, null is a valid value for every grouping
key, and strings are compared in byte order without normalization.
"""
