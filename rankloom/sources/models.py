"""Parquet model storage: user and item factor tables, and a store with atomic publishing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rankloom.functions.vectors import is_valid_vector
from rankloom.model import SIDES, Model, stack_sides
from rankloom.session import run_concurrently
from rankloom.sources.storage import FileSystem, Scratch
from rankloom.sources.tables import read_table, write_table
from rankloom.sources.versions import VersionedFolder


def read_side(
    spark: SparkSession, model_dir: str, side: str, table_type: str = "factors"
) -> DataFrame:
    """Read one side's ``factors`` or ``updates`` table keyed by ``id``, including invalid rows."""
    return read_table(spark, model_dir, f"{side}_{table_type}").withColumnRenamed(
        f"{side}_id", "id"
    )


def read_stacked(
    spark: SparkSession, model_dir: str, table_type: str = "factors"
) -> DataFrame:
    """Read and union both sides' ``factors`` or ``updates`` tables, including invalid rows."""
    return stack_sides(
        *(read_side(spark, model_dir, side, table_type) for side in SIDES)
    )


def load_model(spark: SparkSession, model_dir: str, rank: int) -> Model:
    """Load a model from the valid vectors in the ``user_factors`` and ``item_factors`` tables."""
    is_valid = is_valid_vector("factors", rank)
    return Model(
        *(read_side(spark, model_dir, side).filter(is_valid) for side in SIDES), rank
    )


def save_model(model: Model, model_dir: str) -> Model:
    """Write a model in the layout that :func:`load_model` reads, and return the reloaded model."""

    def save_side(side: str) -> DataFrame:
        df = model.side(side).withColumnRenamed("id", f"{side}_id")
        return write_table(df, model_dir, f"{side}_factors").withColumnRenamed(
            f"{side}_id", "id"
        )

    tables = run_concurrently(
        model.users.sparkSession, *(partial(save_side, side) for side in SIDES)
    )
    return Model(*tables, model.rank)


def materialize_model(vectors: DataFrame, rank: int, scratch: Scratch) -> Model:
    """Materialize stacked vectors, partitioned by side so that each gets its own size estimate."""
    spark = vectors.sparkSession
    path = scratch.new_path()
    vectors.write.partitionBy("side").parquet(path)
    schema = vectors.drop("side").schema
    fs = FileSystem(spark)

    def read_partition(partition_dir: str) -> DataFrame:
        return spark.read.schema(schema).parquet(
            *([partition_dir] if fs.exists(partition_dir) else [])
        )

    return Model(*(read_partition(f"{path}/side={side}") for side in SIDES), rank)


class ModelStore:
    """Versioned store with one current model. Readers never see tables from mixed versions."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self._versions = VersionedFolder(spark, store_dir)

    @property
    def is_empty(self) -> bool:
        """Whether no model has been published yet."""
        self._versions.refresh()
        return self._versions.manifest is None

    def publish(self, model: Model) -> Model:
        """Write both tables, then commit them atomically. Previous versions remain readable."""
        versions = self._versions
        table_names = run_concurrently(
            versions.spark,
            *(
                partial(versions.write, model.side(side), f"{side}_factors")
                for side in SIDES
            ),
        )
        schemas = [model.side(side).schema.toDDL() for side in SIDES]
        versions.commit({"rank": model.rank, "tables": table_names, "schemas": schemas})
        return self.current()

    def current(self) -> Model:
        """Return the latest published model."""
        self._versions.refresh()
        manifest = self._versions.manifest
        if manifest is None:
            raise FileNotFoundError(
                f"no model has been published in {self._versions.folder}"
            )
        tables = map(self._versions.read, manifest["schemas"], manifest["tables"])
        return Model(*tables, manifest["rank"])
