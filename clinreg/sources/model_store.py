"""Model store: coefficient tables keyed by (model_name, version).

A store reads a read-only base table of deployed models (optional) together with a writable
folder partitioned by model_name and version. Saving a (name, version) replaces exactly
that partition, so saving again never adds rows.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinreg.sources.tables import SAVED_MODELS, table_path


def _is_missing(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    return (cond() if cond else "") == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_models(spark: SparkSession, path: str) -> DataFrame | None:
    """The model rows at `path`, or None when nothing was ever saved there.

    Only a missing path counts as empty; any other read failure is raised.
    """
    try:
        df = spark.read.schema(SAVED_MODELS).parquet(path)
        df.schema  # resolves the path
        return df.select(*SAVED_MODELS.fieldNames())
    except AnalysisException as err:
        if _is_missing(err):
            return None
        raise


def create_once(spark: SparkSession, path: str) -> bool:
    """Create an empty file; of several callers at once exactly one gets True."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    storage = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if storage.getUri().getScheme() == "file":
        # Hadoop's client for local and mounted disks checks and creates in two steps.
        storage.mkdirs(file.getParent())
        return jvm.java.io.File(file.toUri().getPath()).createNewFile()
    try:
        storage.create(file, False).close()
        return True
    except Py4JJavaError:
        if storage.exists(file):
            return False
        raise


class ModelStore:
    def __init__(self, spark: SparkSession, store_dir: str, base_table: str | None = None):
        self.spark = spark
        self.store_dir = store_dir
        self.base_table = base_table

    def read(self) -> DataFrame:
        parts = [read_models(self.spark, p) for p in (self.base_table, self.store_dir) if p]
        parts = [p for p in parts if p is not None]
        if not parts:
            return self.spark.createDataFrame([], SAVED_MODELS)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def latest_version(self, model_name: str) -> int | None:
        v = self.read().where(F.col("model_name") == model_name).agg(F.max("version").alias("v")).collect()[0]["v"]
        return None if v is None else int(v)

    def latest(self, model_name: str) -> DataFrame:
        """Rows of the highest version of a model (empty if it was never saved)."""
        named = self.read().where(F.col("model_name") == model_name)
        top = named.agg(F.max("version").alias("_v"))
        # Rows equal in (model, version, term) are copies: keep each term once.
        return named.join(F.broadcast(top), F.col("version") == F.col("_v")).drop("_v").dropDuplicates(["term_index"])

    def save(self, coefficients: DataFrame, model_name: str, version: int) -> None:
        """Write (degree, n_train, term_index, term, powers, coef) rows as (model_name, version).

        Replaces that (model_name, version) partition only (dynamic partition overwrite).
        """
        rows = coefficients.select(
            F.lit(model_name).alias("model_name"),
            F.lit(int(version)).cast("int").alias("version"),
            F.col("degree").cast("int"),
            F.current_timestamp().alias("saved_at"),
            F.col("n_train").cast("long"),
            F.col("term_index").cast("int"),
            "term",
            F.col("powers").cast("array<int>"),
            F.col("coef").cast("double"),
        )
        (
            rows.coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("model_name", "version")
            .parquet(self.store_dir)
        )

    def publish(self, coefficients: DataFrame, model_name: str) -> int:
        """Save the rows as the next version of a model; return its number.

        A version is claimed by creating its marker file, which only one of several runs can do,
        so runs at the same time never share a number.
        """
        version = (self.latest_version(model_name) or 0) + 1
        while not create_once(self.spark, f"{self.store_dir}/_claimed/{model_name}-{version}"):
            version += 1
        self.save(coefficients, model_name, version)
        return version


def available_models(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The deployed models, together with those saved in a model store if its folder is given."""
    base = table_path(data_dir, "saved_models")
    return ModelStore(spark, store_dir or base, base if store_dir else None).read()
