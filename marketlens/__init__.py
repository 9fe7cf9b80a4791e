"""marketlens: daily equity bar loading, cleaning and reporting on Apache Spark.

The library turns raw market-data fetches (per-ticker histories, intraday
polls, wide multi-ticker downloads) into one conformed bar table, and
reports volume, dividend and split measures over date ranges, drilling
from all sectors to the tickers of one sector to the rows of one ticker.

Every operator is a DataFrame-to-DataFrame function built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the scan and
plans partial aggregation; I/O lives only in ``sources``, ``sinks``,
``plans`` and ``streaming``.
"""

__version__ = "0.1.0"
