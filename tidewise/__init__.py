"""tidewise: joins, windows, late-data handling and reshaping on Spark.

Every operator is a plain function from DataFrames to a DataFrame, built on
Spark SQL expressions so that Catalyst can prune, push down and plan it.
Jobs for the message topics, tick lines, order streams, chat lines, room
counters and the income ledger live in :mod:`tidewise.plans`; the streaming
forms (checkpointed sinks, watermarks, custom state) in
:mod:`tidewise.streaming`.
"""

__version__ = "0.1.0"
