"""reelstream: keep a movie serving table fresh from bulk files and a rating-update stream.

The package is a set of Spark DataFrame functions. Sources turn delimited drop files and
message topics into DataFrames, operators decode, join, aggregate and validate them, the
streaming package runs them as checkpointed Structured Streaming queries, and ``plans``
wires whole jobs from named tables.
"""
