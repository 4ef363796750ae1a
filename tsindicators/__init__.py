"""Spark-native engine for economic and business time series.

Landed provider responses become typed observations; every download of every
series gets change, rolling and month-end metrics; downloads are gated for
quality; new dates are appended to curated tables; reporting views combine
daily and monthly indicators per territory. Every operator is a
``DataFrame -> DataFrame`` function that Spark plans and runs, so the same code
serves one series or millions.
"""

__version__ = "0.1.0"
