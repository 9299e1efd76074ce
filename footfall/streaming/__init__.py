"""Streaming jobs that incrementally update tables as files arrive.

Exports can arrive days or months late and must still be counted, so no job uses a watermark. Live
tables keep their state in Spark's state store, so a micro-batch never reads the stored table and
writes only the rows that changed.
"""
