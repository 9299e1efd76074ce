"""Analyses of curated events that cannot be derived from the marts.

Unless a report says otherwise, sessions are keyed by non-null visitor and session IDs, a page is a
URL without its query string and fragment, duplicate rows are counted, and text is not normalized.
"""
