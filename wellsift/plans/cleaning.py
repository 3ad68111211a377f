"""Cleaning stage: convert raw water point records into imputed numeric and normalized categorical features."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from wellsift.distributed.parallel import map_concurrently, run_concurrently
from wellsift.distributed.scratch import materialise, materialise_to_parquet
from wellsift.functions.sql import (
    aggregate,
    literal,
    melt,
    quote_identifier,
    select,
    with_columns,
)
from wellsift.operators.categories import (
    RareCategoryGrouper,
    BinaryFlagEncoder,
    recode,
    normalize_text_columns,
)
from wellsift.operators.discretise import TreeBins
from wellsift.operators.impute import (
    HierarchicalModeImputer,
    GroupMeanImputer,
    KnnImputer,
    fill_from_column,
    fill_with_value,
    most_frequent,
)
from wellsift.operators.outliers import OutlierBounds
from wellsift.operators.plots import box_plots, class_histograms
from wellsift.operators.profile import frequency_table
from wellsift.operators.transforms import BestForms
from wellsift.plans.settings import Settings
from wellsift.roles import ColumnRoles
from wellsift.sources.stages import StageVersion, Stage
from wellsift.sources.tables import ROW_KEY, Datasets, Tables
from wellsift.waterpoints import (
    CATEGORIES,
    COORDINATES,
    FLAGS,
    FREE_TEXT,
    FREE_TEXT_PLACEHOLDERS,
    MEASUREMENTS,
    POSITION,
    SIMILARITY_LEVELS,
    SYNONYMS,
    UNKNOWN_WORDS,
    record_age,
)

CLEANED_STAGE = "cleaned"
NUMERIC_FEATURES = (*MEASUREMENTS, "date_recorded", *FLAGS)
RAW_FEATURES = (*NUMERIC_FEATURES, *CATEGORIES)

# The all-feature KNN imputer may pick a neighbour 20% farther than the exact one, plus 0.015 standard deviations.
SIMILARITY_ERROR = (0.2, 0.015)


def merge_synonyms(df: DataFrame) -> DataFrame:
    """Map synonyms to canonical values in all categorical columns and replace 'unknown' with null."""
    return recode(df, CATEGORIES, SYNONYMS, UNKNOWN_WORDS)


def normalize_free_text(df: DataFrame) -> DataFrame:
    """Normalize the free-text columns to short keys."""
    return normalize_text_columns(
        df,
        {
            name: (*UNKNOWN_WORDS, *FREE_TEXT_PLACEHOLDERS.get(name, ()))
            for name in FREE_TEXT
        },
    )


def fill_missing_names(df: DataFrame, default_name: str | None) -> DataFrame:
    """Fill null `wpt_name` values with `default_name` and null `subvillage` values with the ward."""
    return fill_from_column(
        fill_with_value(df, "wpt_name", default_name), "subvillage", "ward"
    )


def add_missing_category_columns(df: DataFrame) -> DataFrame:
    """Add any missing categorical columns as null string columns."""
    return with_columns(
        df, {name: "string(NULL)" for name in CATEGORIES if name not in df.columns}
    )


@dataclass(frozen=True)
class FieldCleaner:
    """Converts the date to a capped age, encodes flags as 0/1 and imputes coordinates with regional means."""

    age_limits: OutlierBounds
    flags: BinaryFlagEncoder
    region_means: GroupMeanImputer

    @classmethod
    def fit(cls, df: DataFrame) -> FieldCleaner:
        ages_df = select(df, [], {"date_recorded": record_age()})
        return cls(
            *run_concurrently(
                df.sparkSession,
                lambda: OutlierBounds.from_quartiles(ages_df, ["date_recorded"]),
                lambda: BinaryFlagEncoder.fit(df, FLAGS),
                lambda: GroupMeanImputer.fit(df, COORDINATES, ["region"]),
            )
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Clean the date, flag and coordinate columns and drop the categorical columns."""
        encoded_flags = self.flags.expressions()
        flag_exprs = {
            name: f"double({encoded_flags.get(name, 'NULL')})" for name in FLAGS
        }
        capped_df = self.age_limits.apply(
            with_columns(df, {"date_recorded": record_age(), **flag_exprs})
        )
        return self.region_means.apply(capped_df).drop(*CATEGORIES)


@dataclass(frozen=True)
class NumericCleaner:
    """Cleans numeric fields, KNN-imputes heights and then all features, and applies each feature's best transform.

    `bins` is fitted on the output but not applied, so the caller can choose numeric or categorical bins.
    """

    repair: FieldCleaner
    heights: KnnImputer
    similar_rows: KnnImputer
    forms: BestForms
    bins: TreeBins

    @classmethod
    def fit(cls, raw: Datasets, settings: Settings) -> tuple[NumericCleaner, Datasets]:
        """Fit each step on the previous step's training output and return the cleaner and cleaned datasets."""
        fit_dfs = raw if settings.own_statistics else [raw.train]
        field_cleaners = map_concurrently(
            raw.train.sparkSession, FieldCleaner.fit, fit_dfs
        )
        # Impute both datasets together so the neighbour search runs only once.
        combined_df = materialise(
            Datasets(
                field_cleaners[0].apply(raw.train),
                field_cleaners[-1].apply(raw.scoring),
            ).stacked()
        )
        height_imputer = KnnImputer.fit(
            Datasets.unstack(combined_df).train, POSITION, required=COORDINATES
        )
        combined_df = materialise(height_imputer.apply(combined_df, ROW_KEY))
        feature_imputer = KnnImputer.fit(
            Datasets.unstack(combined_df).train,
            NUMERIC_FEATURES,
            allowed_error=SIMILARITY_ERROR,
        )
        imputed = Datasets.unstack(
            materialise(feature_imputer.apply(combined_df, ROW_KEY))
        )

        transforms = BestForms.fit(imputed.train, ColumnRoles(NUMERIC_FEATURES))
        bins, scoring_transforms = run_concurrently(
            combined_df.sparkSession,
            lambda: TreeBins.fit(
                transforms.apply(imputed.train),
                ColumnRoles(transforms.names),
                settings.seed,
            ),
            lambda: (
                transforms.refitted(imputed.scoring)
                if settings.own_statistics
                else transforms
            ),
        )
        transformed = Datasets(
            transforms.apply(imputed.train), scoring_transforms.apply(imputed.scoring)
        )
        return (
            cls(field_cleaners[0], height_imputer, feature_imputer, transforms, bins),
            transformed,
        )

    def apply(self, df: DataFrame, own_statistics: bool = False) -> DataFrame:
        """Clean new records with training statistics; `own_statistics` refits the field cleaner and transforms."""
        field_cleaner = FieldCleaner.fit(df) if own_statistics else self.repair
        imputed_df = materialise(
            self.similar_rows.apply(
                materialise(self.heights.apply(materialise(field_cleaner.apply(df))))
            )
        )
        return (
            self.forms.refitted(imputed_df) if own_statistics else self.forms
        ).apply(imputed_df)


@dataclass(frozen=True)
class CategoryCleaner:
    """Recodes and normalizes categorical columns, groups rare values and imputes nulls."""

    rare: RareCategoryGrouper
    usual_name: str | None
    modes: HierarchicalModeImputer

    @staticmethod
    def _tidied(df: DataFrame) -> DataFrame:
        return normalize_free_text(merge_synonyms(select(df, ["id", *CATEGORIES], {})))

    @classmethod
    def fit(cls, raw: Datasets, settings: Settings) -> tuple[CategoryCleaner, Datasets]:
        """Return the fitted cleaner and datasets containing the id and cleaned categorical columns."""
        normalized = raw.each(cls._tidied)
        rare_grouper = RareCategoryGrouper.fit(
            normalized.train, CATEGORIES, settings.min_occurrences
        )
        grouped = Datasets.unstack(
            materialise_to_parquet(
                add_missing_category_columns(rare_grouper.apply(normalized.stacked()))
            )
        )
        fit_dfs = grouped if settings.own_statistics else [grouped.train]
        default_names = map_concurrently(
            raw.train.sparkSession, lambda df: most_frequent(df, "wpt_name"), fit_dfs
        )
        names_filled = Datasets(
            fill_missing_names(grouped.train, default_names[0]),
            fill_missing_names(grouped.scoring, default_names[-1]),
        )
        cleaner = cls(
            rare_grouper,
            default_names[0],
            HierarchicalModeImputer.fit(
                names_filled.train, rare_grouper.columns, SIMILARITY_LEVELS
            ),
        )
        return cleaner, names_filled.each(cleaner._filled)

    def _filled(self, df: DataFrame) -> DataFrame:
        return self.modes.apply(df).drop(*self.rare.dropped)

    def apply(self, df: DataFrame, own_statistics: bool = False) -> DataFrame:
        """Clean new records, filling `wpt_name` with the training mode, or the batch mode if `own_statistics`."""
        grouped_df = add_missing_category_columns(self.rare.apply(self._tidied(df)))
        default_name = (
            most_frequent(grouped_df, "wpt_name") if own_statistics else self.usual_name
        )
        return self._filled(fill_missing_names(grouped_df, default_name))


@dataclass(frozen=True)
class Cleaner:
    """Runs numeric and categorical cleaning concurrently, joins the results and adds supervised bins as categories."""

    numeric: NumericCleaner
    categories: CategoryCleaner
    min_occurrences: int
    own_statistics: bool

    @classmethod
    def fit(cls, raw: Datasets, settings: Settings) -> tuple[Cleaner, Datasets]:
        """Return the fitted cleaner and the cleaned datasets."""
        (numeric_cleaner, numeric_dfs), (category_cleaner, categorical_dfs) = (
            run_concurrently(
                raw.train.sparkSession,
                lambda: NumericCleaner.fit(raw, settings),
                lambda: CategoryCleaner.fit(raw, settings),
            )
        )
        cleaner = cls(
            numeric_cleaner,
            category_cleaner,
            settings.min_occurrences,
            settings.own_statistics,
        )
        return cleaner, Datasets(*map(cleaner._joined, numeric_dfs, categorical_dfs))

    @property
    def _bins(self) -> dict[str, str]:
        return self.numeric.bins.as_categories(self.min_occurrences)

    def _joined(self, numeric_df: DataFrame, categorical_df: DataFrame) -> DataFrame:
        return with_columns(numeric_df.join(categorical_df, "id"), self._bins)

    def apply(self, df: DataFrame) -> DataFrame:
        """Clean a new batch of records the same way as the scoring dataset."""
        cleaners = (self.numeric, self.categories)
        return self._joined(
            *map_concurrently(
                df.sparkSession,
                lambda cleaner: cleaner.apply(df, self.own_statistics),
                cleaners,
            )
        )

    @property
    def roles(self) -> ColumnRoles:
        """The column roles of the cleaned output."""
        return ColumnRoles(
            self.numeric.forms.names, (*self.categories.rare.columns, *self._bins)
        )


def roles_from_dict(roles_dict: dict) -> ColumnRoles:
    """Rebuild `ColumnRoles` serialized with `dataclasses.asdict`."""
    roles = ColumnRoles(**roles_dict)
    return replace(
        roles, numeric=tuple(roles.numeric), categorical=tuple(roles.categorical)
    )


def clean(tables: Tables, output_dir: str, settings: Settings) -> StageVersion:
    """Publish the cleaned `train` and `scoring` tables, their feature lists and the fitted `Cleaner`.

    The constant `recorded_by` column and the redundant columns are never read.
    """
    raw = Datasets(tables.stored_labelled(*RAW_FEATURES), tables.scoring(*RAW_FEATURES))
    cleaner, cleaned = Cleaner.fit(raw, settings)
    details = {"roles": asdict(cleaner.roles)}
    return Stage(tables.spark, output_dir, CLEANED_STAGE).publish(
        cleaned._asdict(), cleaner, details
    )


def count_remaining_nulls(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count nulls per feature in the cleaned stage's `train` and `scoring` tables."""
    version = Stage(spark, output_dir, CLEANED_STAGE).current()
    roles = roles_from_dict(version.details["roles"])

    def count_nulls(dataset: str) -> DataFrame:
        count_exprs = {
            name: f"struct({literal(role)} AS role, count(*) AS n_rows, count(*) - count({quote_identifier(name)}) AS n_null)"
            for role, names in (
                ("numeric", roles.numeric),
                ("categorical", roles.categorical),
            )
            for name in names
        }
        return melt(
            aggregate(version.table(dataset), [], count_exprs), roles.features
        ).selectExpr("feature", "value.*")

    return Datasets(count_nulls("train"), count_nulls("scoring")).stacked()


def build_plot_tables(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Build summary tables for box plots, class histograms and bar charts of the cleaned training data."""
    version = Stage(spark, output_dir, CLEANED_STAGE).current()
    train_df = version.table("train")
    roles = roles_from_dict(version.details["roles"])
    return {
        "box_plots": box_plots(train_df, roles.numeric),
        "class_histograms": class_histograms(train_df, roles.numeric),
        "value_counts": frequency_table(train_df, roles.categorical),
    }
