"""Writers: JSON documents and new table states.

A change never overwrites the folder it reads from; each new table state goes
to a fresh location that the caller then points readers at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: NULL fields stay in the documents, and timestamps keep their microseconds.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_documents(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write nested results as JSON lines, keeping NULL fields."""
    writer = df.write.mode(mode).options(**JSON_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write one table state as Parquet, optionally partitioned (for example orders by month),
    so later reads that filter on the partition column skip whole folders."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_change(change, out_dir: str, order: list[str] | None = None) -> dict[str, str]:
    """Write every table of a ``Change`` to ``out_dir/<table>.parquet`` and its outcomes.

    ``order`` fixes the write order (for example lines before headers, so a
    reader joining headers to lines never sees a header without its lines).
    Returns the written paths by table name.
    """
    names = order or list(change.tables)
    paths = {}
    for name in names:
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        write_table(change.tables[name], path)
        paths[name] = path
    if change.outcomes is not None:
        path = f"{out_dir.rstrip('/')}/outcomes.parquet"
        write_table(change.outcomes, path)
        paths["outcomes"] = path
    return paths
