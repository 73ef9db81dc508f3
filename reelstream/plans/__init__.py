"""Whole jobs over a folder of named tables: each function takes ``(spark, folder)``.

Tables: ``title_basics`` (catalog), ``title_ratings`` (baseline), ``update_messages``
(the realtime rating topic), ``bulk_messages`` (the bulk topic), ``tsv_lines`` (lines of
the drop files) and ``file_listing`` (local and landing folder listings).
"""
