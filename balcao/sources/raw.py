"""Raw inputs: Parquet files or directories validated against their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from balcao.functions.dates import to_utc_ntz
from balcao.sources import schemas


@dataclass(frozen=True)
class RawInput:
    """An input table's schema and its name in the data directory."""

    name: str
    columns: schemas.Columns

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the declared columns from ``path``, failing fast on a schema mismatch.

        Timestamps may be stored as ``timestamp_ntz`` (interpreted as UTC) or as ``timestamp``.
        """
        df = spark.read.parquet(path)
        for name, dtype in df.dtypes:
            if (dtype, self.columns.get(name)) == ("timestamp", "timestamp_ntz"):
                df = df.withColumn(name, to_utc_ntz(name))
        schemas.check_schema(path, df.schema, self.columns)
        return df.drop(*(name for name in df.columns if name not in self.columns))

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path under ``data_dir``."""
        return self.read(spark, self.path(data_dir))


SALES = RawInput("tb_vendas", schemas.SALES)
RECENT_SALES = RawInput("tb_vendas_recarga", schemas.SALES)
FEED = RawInput("tb_vendas_feed", schemas.FEED)
EXPORT_LINES = RawInput("tb_vendas_csv", schemas.EXPORT_LINES)
CUSTOMER_REGISTRY = RawInput("cadastro_cliente", schemas.CUSTOMER_REGISTRY)
PRODUCT_CATALOGUE = RawInput("cadastro_produto", schemas.PRODUCT_CATALOGUE)
MEDIA_COSTS = RawInput("custo_midia", schemas.MEDIA_COSTS)
METRIC_REQUESTS = RawInput("consultas_metrica", schemas.METRIC_REQUESTS)
