"""Erasure of people from the logs, by identifiers that are linked across them.

Identifiers on one line belong to one person, and so do those that a chain of lines joins.  Hence all
identifiers of a line share one fate, and a single one of them tells whether the line goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.text import query_params
from adloom.operators.components import connected_components
from adloom.session import drop_materialized, materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _named(kind: str, values: Column) -> Column:
    """``kind:value`` for every non-empty value of an array; the case of A-Z doesn't count."""
    return F.transform(F.filter(values, lambda v: v != ""), lambda v: F.concat(F.lit(f"{kind}:"), F.translate(v, UPPER, LOWER)))


def _request_identifiers() -> Column:
    return F.concat(*(_named(kind, query_params(F.col("line"), kind)) for kind in ("uid", "gaid", "aid")))


def _field(separator: str, position: int) -> Column:
    return F.array(F.get(F.split("line", separator), position))


#: How to find the identifiers in a row of each source.
IDENTIFIERS = {
    "index_log": _request_identifiers,
    "tracking_log": _request_identifiers,
    "device_snapshot": lambda: F.concat(_named("uid", _field("\t", 0)), _named("gaid", _field("\t", 1))),
    "server_log": lambda: _named("uid", _field(" ", 4)),
    "install_details": lambda: _named("gaid", F.array("gaid")),
}


def identifiers_to_erase(sources: dict[str, DataFrame], gaids: DataFrame) -> DataFrame:
    """Every identifier (``node``) of the people who own one of ``gaids``, followed through all ``sources``."""
    links = None
    for name, rows in sources.items():
        nodes = rows.select(IDENTIFIERS[name]().alias("nodes"))
        found = nodes.select(F.explode("nodes").alias("node"), F.array_min("nodes").alias("other")).distinct()
        links = found if links is None else links.unionByName(found)
    people = connected_components(links)
    asked = gaids.select(F.explode(_named("gaid", F.array("gaid"))).alias("node"))
    owners = people.join(asked, "node", "left_semi").select("component")
    return people.join(owners, "component", "left_semi").select("node")


def _per_file(rows: DataFrame, sign: int) -> DataFrame:
    name = F.col("file_name") if "file_name" in rows.columns else F.lit("")
    return rows.groupBy(name.alias("file_name")).agg(F.count("*").alias("lines")).select("file_name", F.lit(sign).alias("sign"), "lines")


def erase_people(sources: dict[str, DataFrame], gaids: DataFrame, out_dir: str) -> DataFrame:
    """Write every source without the lines of the people who own ``gaids``; return a receipt per file.

    ``sources`` maps names of ``IDENTIFIERS`` to their tables.  Each is written to ``<out_dir>/<name>.parquet``
    with all its columns; lines that stay are not changed.  The receipt counts the lines given and
    those missing from the written table.
    """
    erased = materialize(identifiers_to_erase(sources, gaids), "erased_identifiers")
    receipts = None
    for name, rows in sources.items():
        # Rows without identifiers get a key of their own, so that they don't meet in one task.
        node = F.coalesce(F.get(IDENTIFIERS[name](), 0), F.concat(F.lit("none:"), F.xxhash64(*rows.columns).cast("string")))
        kept = rows.select(F.struct("*").alias("row"), node.alias("node")).join(erased, "node", "left_anti").select("row.*")
        target = f"{out_dir}/{name}.parquet"
        kept.write.mode("errorifexists").parquet(target)
        counts = _per_file(rows, 1).unionByName(_per_file(rows.sparkSession.read.parquet(target), -1))
        given = F.sum(F.when(F.col("sign") == 1, F.col("lines")))
        receipt = counts.groupBy("file_name").agg(given.alias("lines_before"), F.sum(F.col("sign") * F.col("lines")).alias("lines_erased"))
        receipt = receipt.select(F.lit(name).alias("source"), "*")
        receipts = receipt if receipts is None else receipts.unionByName(receipt)
    drop_materialized(erased)
    return receipts
