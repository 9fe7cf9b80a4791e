"""Writers: Parquet tables, CSV snapshots, relational tables, quarantines."""
