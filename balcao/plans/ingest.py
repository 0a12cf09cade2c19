"""Ingest a text export of order items into the raw layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when, xxhash64

from balcao.functions.dates import from_utc_ntz
from balcao.operators.frames import union_by_name
from balcao.sources.csv_export import (
    LOADED,
    number_lines,
    parse_lines,
    read_file_splits,
)
from balcao.sources.schemas import SALES
from balcao.sources.tables import IMPORTED_SALES, SKIPPED_LINES
from balcao.sources.warehouse import Warehouse

CHANGED = "changed"


def ingest_export(warehouse: Warehouse, lines: DataFrame) -> None:
    """Load parseable lines using the raw table's schema, and quarantine the rest verbatim with a reason.

    Lines are keyed by file name and line number, so ingestion is idempotent. A line redelivered with different
    text is quarantined as ``changed``. Lines contain taxpayer numbers, so they are read once for each of the
    two output tables and never materialised in scratch space.
    """
    keys = list(IMPORTED_SALES.grain)
    lines = lines.withColumns(
        {"resumo_linha": xxhash64("linha"), "_known": lit(None).cast("array<bigint>")}
    )
    if existing_tables := [
        warehouse.read(table)
        for table in (IMPORTED_SALES, SKIPPED_LINES)
        if warehouse.exists(table)
    ]:
        # Stored files are sorted by export file name, so the range filter skips most earlier loads.
        first_file, last_file = lines.agg(
            F.min("nome_arquivo"), F.max("nome_arquivo")
        ).first()
        ingested = union_by_name(existing_tables).where(
            col("nome_arquivo").between(first_file, last_file)
        )
        ingested = ingested.groupBy(*keys).agg(
            collect_set("resumo_linha").alias("_known")
        )
        lines = lines.drop("_known").join(ingested, keys, "left")
    new_lines = parse_lines(
        lines.where("_known IS NULL OR NOT array_contains(_known, resumo_linha)")
    )
    classified = new_lines.withColumn(
        "situacao", when(col("_known").isNull(), col("situacao")).otherwise(CHANGED)
    )
    warehouse.append(IMPORTED_SALES, classified.where(col("situacao") == LOADED))
    warehouse.append(SKIPPED_LINES, classified.where(col("situacao") != LOADED))


def ingest_export_files(warehouse: Warehouse, path: str) -> None:
    """Run :func:`ingest_export` on the text files at ``path``, identifying each file by its full path."""
    staging = warehouse.staging_folder(IMPORTED_SALES)
    splits = read_file_splits(warehouse.spark, path)
    try:
        splits.write.parquet(staging.path)
        ingest_export(
            warehouse,
            number_lines(
                warehouse.spark.read.schema(splits.schema).parquet(staging.path)
            ),
        )
    finally:
        staging.discard()


def read_ingested_lines(warehouse: Warehouse) -> DataFrame:
    """Return every ingested line with its status and parsed values, excluding the taxpayer number and raw text."""
    loaded = warehouse.read(IMPORTED_SALES).withColumn("situacao", lit(LOADED))
    lines = union_by_name([loaded, warehouse.read(SKIPPED_LINES)]).withColumn(
        "dt_hora_venda", from_utc_ntz("dt_hora_venda")
    )
    output_columns = (name for name in SALES if name != "cpf_consumidor_full")
    return lines.select("id_linha", "nome_arquivo", "situacao", *output_columns)
