"""Random forests and gradient-boosted trees trained across all countries, as Spark ML models.

Spark ML's built-in fit scans every row for every tree, level and feature, so it is only used for small datasets. For
larger ones, ``growing`` finds splits with the same criterion and bins. Boosting produces the same trees either way;
a forest differs only in the random numbers used for its bootstrap samples.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, isnull, lit, when

from itinera.forecasting.binning import FeatureBins, binned
from itinera.forecasting.features import NUMERIC_FEATURES, TARGET
from itinera.forecasting.growing import (
    Tree,
    cache_blocks,
    cache_unsorted_blocks,
    grow_boosted_trees,
    grow_forest,
)
from itinera.forecasting.grown_models import GrownModel, Routes, as_model
from itinera.forecasting.models import BOOSTING, FOREST, Model
from itinera.forecasting.splits import NotEnoughHistory
from itinera.scale.frames import literal_frame, union_by_name
from itinera.scale.joins import KeySkewStats, lookup_join
from itinera.session import run_concurrently, tree_tasks
from itinera.sources.storage import (
    enable_checkpoints,
    is_complete,
    overwrite_writer,
    stage,
)

SEED = 42
# Maximum number of training rows for which Spark ML's built-in fit is used.
FEW_ROWS = 65_536
# Memory limit for the split statistics that a task holds at one time.
_SPLIT_STATS_MEMORY_MB = 8
# Every task of a sub-forest shuffles the same large volume of split statistics regardless of its row count, so the
# optimal number of tasks is roughly sqrt(rows / _GROVE_ROW_UNIT).
_GROVE_ROW_UNIT, _LEAST_GROVE_TASKS = 15_000, 2
_BOOSTING_ROWS_PER_TASK = 25_000
_GROWING_ROWS_PER_TASK = 150_000
_ROW_KEY = ("country", "time_index")
_INPUT_COLUMNS = {
    f"input_{name}": name for name in (*NUMERIC_FEATURES, "country_level")
}
_PREDICTION_COLUMN = "_prediction"
_DUMMY_ROW_WEIGHT = 1e-6
# Splits on a binary feature are always evaluated, while candidate splits on a continuous one come from a sample.
_BINARY_ATTR_METADATA = {"ml_attr": {"type": "binary"}}


@dataclass(frozen=True)
class ForestSettings:
    """Settings for a random forest that considers every feature at each split.

    Training is parallelised over both trees and rows. The trees are divided among ``groves`` sub-forests that train
    concurrently, each on all rows, which adds no shuffle volume. The rows are distributed over ``tasks`` partitions,
    which defaults to ``spark.itinera.treeTasks`` if set and otherwise scales with the row count. Bootstrap samples
    are drawn per sub-forest and partition, so the model depends on both numbers, as it does on the seed, but not on
    the cluster.
    """

    trees: int = 300
    depth: int = 7
    min_leaf_rows: int = 2
    bins: int = 32
    tasks: int | None = None
    groves: int = 4

    @property
    def cores(self) -> int:
        """The number of cores used for training. Requires ``tasks`` to be resolved."""
        return self.groves * self.tasks

    def for_rows(self, spark: SparkSession, rows: int) -> ForestSettings:
        """Return a copy of the settings with ``tasks`` resolved for the given row count."""
        default_tasks = max(math.isqrt(rows // _GROVE_ROW_UNIT) + 1, _LEAST_GROVE_TASKS)
        return replace(self, tasks=self.tasks or tree_tasks(spark) or default_tasks)

    def estimator(self) -> RandomForestRegressor:
        """Build the Spark ML estimator for the whole forest."""
        return RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins + 1,
            featureSubsetStrategy="all",
            maxMemoryInMB=_SPLIT_STATS_MEMORY_MB,
            seed=SEED,
            predictionCol=_PREDICTION_COLUMN,
        )

    def grove_estimators(self) -> list[RandomForestRegressor]:
        """Build one estimator per sub-forest. Spark ML adds the partition index to the seed, so seeds are ``tasks`` apart."""
        return [
            self.estimator().setParams(
                numTrees=len(range(subforest_index, self.trees, self.groves)),
                seed=SEED + subforest_index * self.tasks,
                predictionCol=f"{_PREDICTION_COLUMN}_{subforest_index}",
            )
            for subforest_index in range(min(self.groves, self.trees))
        ]

    def fit(self, train_df: DataFrame, input_cols: Sequence[str]) -> list[Transformer]:
        """Fit the forest with Spark ML and return pipeline stages that predict ``label`` as the mean of all trees."""
        return [
            *_fit_stages(self.grove_estimators(), train_df, input_cols, self.tasks),
            self._mean_of_groves(),
        ]

    def grow(
        self, train_df: DataFrame, bins: FeatureBins, row_count: int
    ) -> GrownModel:
        """Fit the forest on a large dataset. Unlike ``fit``, this takes unbinned features and applies ``bins`` itself."""
        spark = train_df.sparkSession
        bin_count = self.bins + 1
        input_cols = list(map(binned, bins.cuts))
        with cache_blocks(
            train_df,
            list(bins.cuts),
            bin_count,
            bins.cuts,
            _ROW_KEY,
            self.tasks,
            row_count,
        ) as blocks:

            def train_subforest(estimator: RandomForestRegressor) -> list[Tree]:
                return grow_forest(
                    blocks,
                    bin_count,
                    estimator.getNumTrees(),
                    self.depth,
                    self.min_leaf_rows,
                    estimator.getSeed(),
                )

            subforests = run_concurrently(
                spark,
                {
                    estimator: partial(train_subforest, estimator)
                    for estimator in self.grove_estimators()
                },
            )

        def to_spark_model(
            estimator: RandomForestRegressor, trees: list[Tree]
        ) -> Transformer:
            return as_model(
                spark,
                RandomForestRegressionModel,
                estimator,
                len(input_cols),
                trees,
                [1.0] * len(trees),
            )

        def build_stages() -> list[Transformer]:
            models = run_concurrently(
                spark,
                {
                    estimator: partial(to_spark_model, estimator, trees)
                    for estimator, trees in subforests.items()
                },
            )
            return [
                *bins.stages(),
                _build_assembler(input_cols),
                *models.values(),
                self._mean_of_groves(),
            ]

        flat_trees = [
            Routes.of(tree) for trees in subforests.values() for tree in trees
        ]
        return GrownModel(bins.cuts, flat_trees, self.trees, build_stages)

    def _mean_of_groves(self) -> Transformer:
        weighted_sum = " + ".join(
            f"{estimator.getNumTrees()} * {estimator.getPredictionCol()}"
            for estimator in self.grove_estimators()
        )
        return SQLTransformer(
            statement=f"SELECT *, ({weighted_sum}) / {self.trees} AS {_PREDICTION_COLUMN} FROM __THIS__"
        )


@dataclass(frozen=True)
class BoostingSettings:
    """Settings for gradient-boosted trees that are initialised with the mean and minimise squared error.

    There is no sampling, so the model does not depend on ``tasks``. It defaults to ``spark.itinera.treeTasks`` if
    set, and otherwise scales with the row count up to the number of cores in the cluster.
    """

    trees: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    bins: int = 64
    tasks: int | None = None

    @property
    def cores(self) -> int:
        """The number of cores used for training. Requires ``tasks`` to be resolved."""
        return self.tasks

    def for_rows(self, spark: SparkSession, rows: int) -> BoostingSettings:
        """Return a copy of the settings with ``tasks`` resolved for the given row count."""
        rows_per_task = (
            _BOOSTING_ROWS_PER_TASK if rows <= FEW_ROWS else _GROWING_ROWS_PER_TASK
        )
        default_tasks = min(
            rows // rows_per_task + 1, spark.sparkContext.defaultParallelism
        )
        return replace(self, tasks=self.tasks or tree_tasks(spark) or default_tasks)

    def estimator(self) -> GBTRegressor:
        """Build the Spark ML estimator, which counts the mean as an extra tree and fits each tree to twice the residual."""
        return GBTRegressor(
            maxIter=1 + self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate / 2,
            maxBins=self.bins + 1,
            lossType="squared",
            seed=SEED,
            weightCol="weight",
            predictionCol=_PREDICTION_COLUMN,
        )

    def fit(self, train_df: DataFrame, input_cols: Sequence[str]) -> list[Transformer]:
        """Fit the boosted trees with Spark ML and return pipeline stages that predict ``label``.

        Spark ML has no option to initialise with the mean. It gives its first tree full weight instead, which
        overfits short histories. As a workaround, one dummy row is added per level of that tree: a flagged copy of a
        training row with near-zero weight and a label so extreme that isolating it is always the best split. All
        real rows end up in one leaf that predicts their mean, and the dummy rows, once fitted, have no further effect.
        """
        row_count, min_label, max_label = train_df.agg(
            count("*"), F.min("label"), F.max("label")
        ).first()
        outlier_label = max_label + (max_label - min_label + 1) * math.sqrt(
            row_count / _DUMMY_ROW_WEIGHT
        )
        template_df = (
            train_df.orderBy(*_ROW_KEY).limit(1).withColumn("label", lit(outlier_label))
        )
        dummy_df = template_df.withColumn(
            "decoy", explode(lit(list(range(self.depth))))
        )
        flag_cols = [f"_is_decoy_{level}" for level in range(self.depth)]
        augmented_df = union_by_name([train_df, dummy_df]).select(
            *train_df.columns,
            when(isnull("decoy"), 1.0).otherwise(_DUMMY_ROW_WEIGHT).alias("weight"),
            *(
                expr(f"double(decoy <=> {level})").alias(
                    flag_col, metadata=_BINARY_ATTR_METADATA
                )
                for level, flag_col in enumerate(flag_cols)
            ),
        )
        zero_flags_stage = SQLTransformer(
            statement=f"SELECT *, {', '.join(f'0D AS {flag_col}' for flag_col in flag_cols)} FROM __THIS__"
        )
        assembler, model = _fit_stages(
            [self.estimator()], augmented_df, [*input_cols, *flag_cols], self.tasks
        )
        if model.trees[0].featureImportances.toArray()[: len(input_cols)].any():
            raise RuntimeError(
                "The first boosted tree split the real examples instead of giving their mean"
            )
        return [zero_flags_stage, assembler, model]

    def grow(
        self, train_df: DataFrame, bins: FeatureBins, row_count: int
    ) -> GrownModel:
        """Fit the trees on a large dataset. Unlike ``fit``, this takes unbinned features and applies ``bins`` itself."""
        spark = train_df.sparkSession
        bin_count = self.bins + 1
        input_cols = list(map(binned, bins.cuts))
        with cache_unsorted_blocks(
            train_df, bins.cuts, bin_count, min(self.tasks, row_count)
        ) as blocks:
            trees = grow_boosted_trees(
                blocks, bin_count, self.trees, self.depth, self.learning_rate
            )
        weights = [1.0] + [self.learning_rate] * (len(trees) - 1)

        def build_stages() -> list[Transformer]:
            model = as_model(
                spark,
                GBTRegressionModel,
                self.estimator(),
                len(input_cols),
                trees,
                weights,
            )
            return [*bins.stages(), _build_assembler(input_cols), model]

        return GrownModel(
            bins.cuts, list(map(Routes.of, trees, weights)), 1, build_stages
        )


# Alternative boosting configuration: more trees with a lower learning rate.
SLOW_LEARNING_BOOSTING = BoostingSettings(trees=250, learning_rate=0.05)

TreeSettings = Mapping[Model, ForestSettings | BoostingSettings]
TreeModel = PipelineModel | GrownModel


def fit_trees(
    train_df: DataFrame, input_cols: Sequence[str], label: str, settings: TreeSettings
) -> dict[Model, TreeModel]:
    """Fit several tree models concurrently on all given rows, with features binned at their exact quantiles."""
    return _fit_with_resolved_settings(
        train_df, input_cols, label, _resolve_settings(train_df, settings)
    )


def add_tree_predictions(
    pipeline: TreeModel, rows: DataFrame, column: str
) -> DataFrame:
    """Add the predictions of a fitted tree model as ``column``."""
    if isinstance(pipeline, GrownModel):
        return rows.select("*", pipeline.prediction().alias(column))
    return pipeline.transform(rows).select(
        *rows.columns, col(_PREDICTION_COLUMN).alias(column)
    )


def get_ensemble_stages(
    pipeline: TreeModel,
) -> list[RandomForestRegressionModel | GBTRegressionModel]:
    """Return the tree ensemble stages of a fitted model."""
    return [
        transformer
        for transformer in pipeline.stages
        if isinstance(transformer, RandomForestRegressionModel | GBTRegressionModel)
    ]


@dataclass(frozen=True)
class TreeForecaster:
    """A tree model of next-period demand together with its preprocessing.

    The country is target-encoded as its mean training target minus the average of all country means, so an unseen
    country is treated as average. Regression trees order categories by mean target anyway, and unlike one-hot
    encoding this needs only one feature and a lookup table regardless of the number of countries. Trees are
    scale-invariant, so features are not standardised. ``settings`` records the resolved number of training tasks.
    """

    pipeline: TreeModel
    country_levels: DataFrame
    settings: ForestSettings | BoostingSettings

    @classmethod
    def fit_all(
        cls, train_df: DataFrame, settings: TreeSettings
    ) -> dict[Model, TreeForecaster]:
        """Fit the preprocessing and each configured model on the training set."""
        country_means_df = stage(
            train_df.groupBy("country").agg(
                avg(TARGET).alias("mean"), count("*").alias("count")
            )
        )
        mean_of_means = country_means_df.agg(avg("mean")).first()[0]
        encoding_df = country_means_df.select(
            "country", (col("mean") - lit(mean_of_means)).alias("country_level")
        )
        prepared_df = _add_model_inputs(
            train_df, encoding_df, KeySkewStats(country_means_df, ["country"])
        )
        resolved_settings = _resolve_settings(train_df, settings)
        pipelines = _fit_with_resolved_settings(
            stage(prepared_df.select(*_ROW_KEY, TARGET, *_INPUT_COLUMNS)),
            list(_INPUT_COLUMNS),
            TARGET,
            resolved_settings,
        )
        return {
            model: cls(pipeline, encoding_df, resolved_settings[model])
            for model, pipeline in pipelines.items()
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeForecaster:
        """Load a forecaster written by ``save`` in this session or an earlier one."""
        pipeline = PipelineModel.load(folder)
        settings = json.loads(spark.read.text(f"{folder}/settings").first().value)
        settings_cls = (
            BoostingSettings
            if isinstance(pipeline.stages[-1], GBTRegressionModel)
            else ForestSettings
        )
        if is_complete(spark, f"{folder}/grown"):
            pipeline = GrownModel.from_json(
                spark.read.text(f"{folder}/grown").first().value, pipeline.stages
            )
        return cls(
            pipeline,
            spark.read.parquet(f"{folder}/country_levels"),
            settings_cls(**settings),
        )

    @staticmethod
    def saved_tag(spark: SparkSession, folder: str) -> str | None:
        """Return the tag of the forecaster saved in ``folder``, or None if the save is missing or incomplete."""
        return (
            spark.read.text(f"{folder}/tag").first().value
            if is_complete(spark, f"{folder}/tag")
            else None
        )

    def save(self, folder: str, tag: str) -> None:
        """Save the forecaster, overwriting any existing one. The tag identifies the training data and is written last."""
        PipelineModel(self.pipeline.stages).write().overwrite().save(folder)
        self.country_levels.write.parquet(f"{folder}/country_levels")
        ensemble_artifacts = (
            [("grown", self.pipeline.to_json())]
            if isinstance(self.pipeline, GrownModel)
            else []
        )
        for name, text in (
            *ensemble_artifacts,
            ("settings", json.dumps(asdict(self.settings))),
            ("tag", tag),
        ):
            text_df = literal_frame(
                self.country_levels.sparkSession, [[text]], "value string"
            )
            overwrite_writer(text_df).text(f"{folder}/{name}")

    @property
    def model(self) -> Model:
        """The model type: ``FOREST`` or ``BOOSTING``."""
        return FOREST if isinstance(self.settings, ForestSettings) else BOOSTING

    def predict(
        self, rows: DataFrame, column: str, sizes: KeySkewStats | None = None
    ) -> DataFrame:
        """Add the forecast as ``column`` to rows containing the numeric features, leaving existing columns unchanged."""
        prepared_df = _add_model_inputs(rows, self.country_levels, sizes)
        return add_tree_predictions(self.pipeline, prepared_df, column).select(
            *rows.columns, column
        )

    def feature_importance(self) -> DataFrame:
        """Rank the features by their share of the total error reduction across all splits."""
        gains = sum(
            len(ensemble.treeWeights) * ensemble.featureImportances.toArray()
            for ensemble in get_ensemble_stages(self.pipeline)
        )
        importances = (gains / (gains.sum() or 1)).tolist()
        ranked = sorted(
            zip((*NUMERIC_FEATURES, "country"), importances),
            key=lambda pair: (-pair[1], pair[0]),
        )
        rows = [
            (feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ]
        schema = "feature string, importance double, importance_rank int"
        return literal_frame(self.country_levels.sparkSession, rows, schema)


def _resolve_settings(train_df: DataFrame, settings: TreeSettings) -> TreeSettings:
    row_count = train_df.count()
    if not row_count:
        raise NotEnoughHistory("There are no training rows to fit a tree model on")
    return {
        model: model_settings.for_rows(train_df.sparkSession, row_count)
        for model, model_settings in settings.items()
    }


def _fit_with_resolved_settings(
    train_df: DataFrame, input_cols: Sequence[str], label: str, settings: TreeSettings
) -> dict[Model, TreeModel]:
    enable_checkpoints(train_df.sparkSession)
    bins = FeatureBins.fit_all(
        train_df,
        input_cols,
        [model_settings.bins for model_settings in settings.values()],
    )
    row_count = train_df.count()

    def fit_model(model_settings: ForestSettings | BoostingSettings) -> TreeModel:
        labelled_df = train_df.withColumn("label", col(label))
        if row_count > FEW_ROWS:
            examples_df = labelled_df.select(
                *dict.fromkeys([*_ROW_KEY, "label", *input_cols])
            )
            return model_settings.grow(
                examples_df, bins[model_settings.bins], row_count
            )
        binning_stages = bins[model_settings.bins].stages()
        binned_cols = list(map(binned, input_cols))
        examples_df = (
            PipelineModel(binning_stages)
            .transform(labelled_df)
            .select(*_ROW_KEY, "label", *binned_cols)
        )
        return PipelineModel(
            [*binning_stages, *model_settings.fit(examples_df, binned_cols)]
        )

    return run_concurrently(
        train_df.sparkSession,
        {
            model: partial(fit_model, model_settings)
            for model, model_settings in settings.items()
        },
    )


def _fit_stages(
    estimators: Sequence[Estimator],
    train_df: DataFrame,
    input_cols: Sequence[str],
    tasks: int,
) -> list[Transformer]:
    """Fit the estimators concurrently and return the feature assembler followed by the fitted models."""
    assembler = _build_assembler(input_cols)
    partitioned_df = _repartition_and_sort(train_df, input_cols, tasks)
    passthrough_cols = [
        name for name in ("label", "weight") if name in train_df.columns
    ]
    assembled_df = (
        assembler.transform(partitioned_df)
        .select("features", *passthrough_cols)
        .persist()
    )
    fit_jobs = {
        estimator.uid: partial(estimator.fit, assembled_df) for estimator in estimators
    }
    try:
        return [assembler, *run_concurrently(train_df.sparkSession, fit_jobs).values()]
    finally:
        assembled_df.unpersist()


def _build_assembler(input_cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(input_cols), outputCol="features")


def _repartition_and_sort(
    train_df: DataFrame, input_cols: Sequence[str], tasks: int
) -> DataFrame:
    """Repartition by row key and sort within partitions.

    Sampling depends on this layout, so a recomputed partition draws the same sample and a rerun builds the same trees.
    """
    return train_df.repartition(tasks, *_ROW_KEY).sortWithinPartitions(
        *_ROW_KEY, *input_cols
    )


def _add_model_inputs(
    rows: DataFrame, encoding_df: DataFrame, sizes: KeySkewStats | None
) -> DataFrame:
    """Add the model input columns, replacing null and non-finite values with 0 because Spark ML rejects them.

    Such values come from an unseen country's encoding, an all-null feature, or a statistic that overflowed.
    """
    input_exprs = (
        f"if(abs({name}) < double('inf'), {name}, 0) AS {column}"
        for column, name in _INPUT_COLUMNS.items()
    )
    return lookup_join(rows, encoding_df, ["country"], sizes=sizes).selectExpr(
        "*", *input_exprs
    )
