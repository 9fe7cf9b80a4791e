"""Relational sinks: appending bars and replacing report tables.

Appends never deduplicate; a rerun of a load appends its rows again, so
loaders that may rerun should use the incremental load, which skips stored
(ticker, session) keys. Report tables are replaced whole; ``truncate``
keeps the table's definition, indexes and grants where the database
supports it. JDBC commits per task, so a failed append can be partial.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _writer(df: DataFrame, url: str, table: str, properties: dict[str, str] | None):
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    return writer


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to a relational table, keeping duplicates."""
    _writer(df, url, table, properties).mode("append").save()


def replace_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    *,
    truncate: bool = True,
) -> None:
    """Replace the whole content of a relational table with ``df``."""
    _writer(df, url, table, properties).option("truncate", str(truncate).lower()).mode(
        "overwrite"
    ).save()
