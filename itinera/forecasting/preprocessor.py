"""Assemble one feature vector per row with a preprocessor that is fitted once, saved and reused."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    from_json,
    inline,
    lit,
    min_by,
    nanvl,
    struct,
    to_json,
    unwrap_udt,
)
from pyspark.sql.types import StructType

from itinera.forecasting.features import NUMERIC_FEATURES, build_country_codes
from itinera.forecasting.scaling import compute_scaling_stats
from itinera.scale.frames import literal_frame, alias_columns
from itinera.scale.joins import lookup_join
from itinera.scale.quantiles import exact_medians
from itinera.sources.storage import is_complete, overwrite_writer

FEATURES_COLUMN = "features"

_SUMMARY_SCHEMA = "tag string, usual_country string, country_count int"


@dataclass(frozen=True)
class Preprocessor:
    """Imputes nulls, standardises numeric features and one-hot encodes the country, using training-set statistics.

    The ``pipeline`` holds the medians, means and standard deviations. Country cardinality grows with the data, so
    ``slots`` is kept as a lookup table to join against, and the vectors are sparse. Nothing is fitted at transform time.
    """

    pipeline: PipelineModel
    slots: DataFrame
    usual_country: str | None
    country_count: int

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
    ) -> Preprocessor:
        """Fit on all given rows. ``usual_country`` is the most frequent country, with ties going to the first by code point."""
        medians = exact_medians(train_df, features)
        impute_exprs = (
            f"coalesce(double(`{name}`), {_to_sql_double(medians[name])}) AS `_filled_{name}`"
            for name in features
        )
        imputer = SQLTransformer(
            statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"
        )
        scaling_stats = compute_scaling_stats(
            imputer.transform(train_df), [f"_filled_{name}" for name in features]
        )
        scale_exprs = (
            f"(`{column}` - {_to_sql_double(mean)}) / {_to_sql_double(stddev)} AS `_scaled_{name}`"
            for name, (column, (mean, stddev)) in zip(features, scaling_stats.items())
        )
        scaler = SQLTransformer(
            statement=f"SELECT *, {', '.join(scale_exprs)} FROM __THIS__"
        )
        scaled_cols = [f"_scaled_{name}" for name in features]
        assembler = VectorAssembler(
            inputCols=scaled_cols, outputCol="_numbers", handleInvalid="keep"
        )

        counts_df = train_df.dropna(subset="country").groupBy("country").count()
        mode_country, country_count = counts_df.agg(
            min_by("country", struct(-col("count"), "country")), count("*")
        ).first()
        return cls(
            PipelineModel([imputer, scaler, assembler]),
            build_country_codes(counts_df, "slot"),
            mode_country,
            country_count,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        """Load a preprocessor written by ``save`` in this or an earlier session. No training data is needed."""
        _, mode_country, country_count = (
            spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{path}/summary").first()
        )
        return cls(
            PipelineModel.load(path),
            spark.read.parquet(f"{path}/slots"),
            mode_country,
            country_count,
        )

    @staticmethod
    def saved_tag(spark: SparkSession, path: str) -> str | None:
        """Return the tag of the preprocessor saved at ``path``, or None if it is missing or incomplete."""
        summary_path = f"{path}/summary"
        return (
            spark.read.schema(_SUMMARY_SCHEMA).parquet(summary_path).first().tag
            if is_complete(spark, summary_path)
            else None
        )

    def save(self, path: str, tag: str = "") -> None:
        """Save the preprocessor, overwriting any existing one. The tag identifies its input data and is written last."""
        self.pipeline.write().overwrite().save(path)
        self.slots.write.parquet(f"{path}/slots")
        summary_df = literal_frame(
            self.slots.sparkSession,
            [(tag, self.usual_country, self.country_count)],
            _SUMMARY_SCHEMA,
        )
        overwrite_writer(summary_df).parquet(f"{path}/summary")

    @property
    def features(self) -> list[str]:
        """The numeric feature names, in the order they appear at the start of each vector."""
        return [
            name.removeprefix("_scaled_")
            for name in self.pipeline.stages[-1].getInputCols()
        ]

    @property
    def vector_size(self) -> int:
        """The number of numeric features plus one indicator per training country."""
        return len(self.features) + self.country_count

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features`` as a Spark ML vector column, leaving the other columns unchanged.

        Null numeric values are imputed with the median, and null countries with the mode. A country unseen in training
        sets no indicator. A feature that was entirely null in training becomes NaN, since vectors cannot hold nulls.
        """
        keyed_df = df.withColumn(
            "_country", coalesce("country", lit(self.usual_country))
        )
        encoded_df = lookup_join(
            keyed_df,
            self.slots.select("country", "slot").toDF("_country", "_slot"),
            ["_country"],
        )
        indicator_indices = array_compact(array(col("_slot") + len(self.features)))
        indices = concat(lit(list(range(len(self.features)))), indicator_indices)
        values = concat(
            vector_to_array(col("_numbers")),
            array_repeat(lit(1.0), F.size(indicator_indices)),
        )
        vector = _build_sparse_vector(self.vector_size, indices, values)
        features_col = vector.alias(
            FEATURES_COLUMN, metadata={"ml_attr": {"num_attrs": self.vector_size}}
        )
        return self.pipeline.transform(encoded_df).select(
            *df.drop(FEATURES_COLUMN).columns, features_col
        )

    def entries(self, transformed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Explode vectors into ``position``, ``feature`` and ``value`` rows, one per numeric feature or active indicator."""
        vector = unwrap_udt(FEATURES_COLUMN)
        position = col("position")
        num_features = len(self.features)
        unpacked_df = transformed_df.select(
            *keys, vector["indices"].alias("position"), vector["values"].alias("value")
        )
        entries_df = unpacked_df.select(*keys, inline(arrays_zip("position", "value")))
        numeric_df = entries_df.filter(position < num_features).withColumn(
            "feature", lit(self.features)[position]
        )
        indicator_names_df = self.slots.select(
            col("slot") + num_features, concat(lit("country_"), "country")
        )
        indicators_df = lookup_join(
            entries_df.filter(position >= num_features),
            indicator_names_df.toDF("position", "feature"),
            ["position"],
        )
        value_col = nanvl("value", lit(None)).alias("value")
        size_col = lit(self.vector_size).alias("vector_size")
        return numeric_df.unionByName(indicators_df).select(
            *keys, position, "feature", value_col, size_col
        )


def _to_sql_double(value: float | None) -> str:
    """Format a double as a SQL expression that round-trips without loss of precision."""
    return "double(NULL)" if value is None else f"double('{value!r}')"


def _build_sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column by parsing its fields from JSON.

    Spark ML's encoder and assembler attach metadata for every position, which bloats the query plan when there are many
    countries. Parsing JSON is the only other way to create a sparse vector inside the JVM.
    """
    fields = struct(
        *alias_columns({"type": 0, "size": size, "indices": indices, "values": values})
    )
    return from_json(
        to_json(struct(fields.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]
