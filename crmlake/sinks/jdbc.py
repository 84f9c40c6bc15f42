"""JDBC sinks: staging appends and a one-statement merge into the target.

Spark computes the rows to write (see ``crmlake.operators.merge.change_set``),
appends them to a staging table in parallel batches, and a single MERGE
statement applies them in one database transaction. Spark's JDBC writer
commits per task, so a retried task can append a batch twice; the staged
rows are therefore reduced to one per key inside the MERGE's source query.
Every load marks its rows with an id of its own and merges only those, so rows
that a failed load left behind never meet those of a later one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.operators.shape import to_json_columns


def stage_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    max_connections: int | None = None,
) -> None:
    """Append rows to a staging table, ``batch_size`` rows per round trip.

    Nested columns are written as JSON text, since JDBC cannot bind maps.
    ``max_connections`` caps the number of tasks writing at once.
    """
    out = to_json_columns(df)
    if max_connections:
        out = out.coalesce(max_connections)
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    out.write.mode("append").jdbc(url, table, properties=props)


def merge_statement(
    target: str,
    staging: str,
    load_id: str,
    key: str = "id",
    version: str = "updated_at",
    columns: Sequence[str] = ("dealname", "amount", "pipeline"),
    action_column: str = "action",
) -> str:
    """The MERGE that applies one load's staged change set to the target table.

    ``load_id`` consists of letters and digits.
    """
    if not load_id.isalnum():
        raise ValueError("load_id must consist of letters and digits")
    cols = [*columns, version]
    set_list = ", ".join(f"tgt.{c} = src.{c}" for c in cols)
    insert_cols = ", ".join([key, *cols])
    insert_vals = ", ".join(f"src.{c}" for c in [key, *cols])
    return (
        f"MERGE INTO {target} AS tgt "
        f"USING (SELECT DISTINCT {key}, {action_column}, {', '.join(cols)} FROM {staging} WHERE load_id = '{load_id}') AS src "
        f"ON tgt.{key} = src.{key} "
        f"WHEN MATCHED AND src.{action_column} = 'update' "
        f"AND tgt.{version} IS NOT NULL AND src.{version} > tgt.{version} "
        f"THEN UPDATE SET {set_list} "
        f"WHEN NOT MATCHED THEN INSERT ({insert_cols}) VALUES ({insert_vals});"
    )


def apply_change_set(
    changes: DataFrame,
    url: str,
    target: str,
    staging: str,
    connect: Callable[[], object],
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
) -> None:
    """Stage a change set and apply it to the target in one transaction.

    ``connect`` returns a DB-API or JDBC connection owned by the caller; the
    MERGE and the clearing of the load's staged rows run on it and are committed
    together. The staging table has a text column ``load_id``.
    """
    load_id = uuid.uuid4().hex
    stage_append(changes.withColumn("load_id", F.lit(load_id)), url, staging, properties, batch_size)
    statements = [merge_statement(target, staging, load_id), f"DELETE FROM {staging} WHERE load_id = '{load_id}'"]
    conn = connect()
    try:
        if hasattr(conn, "setAutoCommit"):
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            for statement in statements:
                stmt.executeUpdate(statement)
            conn.commit()
        else:
            cur = conn.cursor()
            for statement in statements:
                cur.execute(statement)
            conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
