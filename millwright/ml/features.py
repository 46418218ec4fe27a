"""Feature scaling and encoding. ``fit`` learns from training data, and ``transform`` applies the result to any data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import mul

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    OneHotEncoder,
    RegexTokenizer,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    lit,
    stddev_pop,
)

from millwright.columns import ColumnLike, as_column, quoted
from millwright.functions.conditional import present
from millwright.functions.nested import bind
from millwright.functions.numbers import ratio_or_zero
from millwright.functions.text import TOKEN_PATTERNS
from millwright.functions.vectors import array_sum
from millwright.operators.aggregates import group_aggregate
from millwright.operators.lookup import join_group_stats
from millwright.operators.quantiles import quantile_columns
from millwright.operators.windows import row_number
from millwright.runtime import checkpoint_to_parquet

MAX_ONE_HOT_LEVELS = 100_000


@dataclass(frozen=True)
class Scaler:
    """Scales numeric columns using training ``statistics``, stored as one row per ``column_name``."""

    statistics: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], fill_median: bool = False
    ) -> "Scaler":
        """Compute exact statistics. With ``fill_median``, impute nulls with the median first, here and in ``transform``."""
        unpivoted_df = df.select(
            *[col(name).cast("double") for name in columns]
        ).unpivot([], list(columns), "column_name", "value")
        if fill_median:
            unpivoted_df = join_group_stats(
                unpivoted_df,
                checkpoint_to_parquet(
                    quantile_columns(unpivoted_df, "value", "column_name", fill=0.5)
                ),
                "column_name",
            )
        else:
            unpivoted_df = unpivoted_df.withColumn("fill", lit(None).cast("double"))
        imputed_df = unpivoted_df.withColumn("value", coalesce("value", "fill"))
        agg_exprs = {
            "mean": avg("value"),
            "std": stddev_pop("value"),
            "low": F.min("value"),
            "high": F.max("value"),
        }
        quartiles_df = quantile_columns(
            imputed_df, "value", "column_name", q1=0.25, median=0.5, q3=0.75
        )
        return cls(
            checkpoint_to_parquet(
                group_aggregate(
                    imputed_df, "column_name", fill=F.max("fill"), **agg_exprs
                ).join(quartiles_df, "column_name")
            )
        )

    def transform(self, df: DataFrame, **outputs: tuple[str, str]) -> DataFrame:
        """Add a column per ``name=(column, method)``. Methods are ``filled``, ``standard``, ``minmax`` and ``robust``.

        A divisor of 0 is treated as 1. Scaling a column that had no training values returns null.
        """
        stats_by_column = {row.column_name: row for row in self.statistics.collect()}

        def scale_column(column: str, method: str) -> Column:
            if (stats := stats_by_column.get(column)) is None:
                return (col(column) if method == "filled" else lit(None)).cast("double")
            shift, divisor = {
                "filled": (0.0, 1.0),
                "standard": (stats.mean, stats.std),
                "minmax": (stats.low, stats.high - stats.low),
                "robust": (stats.median, stats.q3 - stats.q1),
            }[method]
            return (coalesce(col(column).cast("double"), lit(stats.fill)) - shift) / (
                divisor or 1.0
            )

        return df.withColumns(
            {name: scale_column(*spec) for name, spec in outputs.items()}
        )


@dataclass(frozen=True)
class CategoryEncoder:
    """Encodes a categorical column using ``levels``, a lookup table of each training ``level`` and its zero-based ``code``."""

    levels: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        first_seen_by: str | None = None,
        min_count: int = 1,
    ) -> "CategoryEncoder":
        """Index the levels in sorted order, or by first occurrence when ordered by ``first_seen_by``.

        Levels with fewer than ``min_count`` rows are treated as unseen.
        """
        level_counts_df = group_aggregate(
            df.filter(present(column)),
            column,
            _first=F.min(first_seen_by or column),
            _qty=count("*"),
        )
        indexed_df = row_number(
            checkpoint_to_parquet(level_counts_df.filter(col("_qty") >= min_count)),
            (),
            ["_first", column],
        )
        return cls(
            checkpoint_to_parquet(
                indexed_df.select(
                    col(column).alias("level"),
                    (col("row_number") - 1).cast("int").alias("code"),
                )
            )
        )

    def encode(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the code for each value in ``column``. Null and unseen values map to null."""
        return join_group_stats(df, self.levels.toDF(column, output_col), column)

    def decode(self, df: DataFrame, code_col: str, output_col: str) -> DataFrame:
        """Add the original level for each code in ``code_col``."""
        return join_group_stats(df, self.levels.toDF(output_col, code_col), code_col)

    def one_hot(self, code_col: str, drop_first: bool = False) -> Column:
        """Return a one-hot array with one element per level. A null code produces all zeros."""
        num_levels = self.levels.count()
        if num_levels > MAX_ONE_HOT_LEVELS:
            raise ValueError(f"{num_levels} levels are too many for one array per row.")
        zeros = array_repeat(lit(0), max(num_levels - drop_first, 0))
        return F.transform(
            zeros,
            lambda _, i: col(code_col).eqNullSafe(i + int(drop_first)).cast("int"),
        )


def polynomial_features(columns: Sequence[ColumnLike], degree: int = 2) -> Column:
    """Return an array of all powers and interactions up to ``degree``, e.g. ``[a, b, a*a, a*b, b*b]`` for two columns."""
    values = [as_column(column).cast("double") for column in columns]
    return array(
        *[
            reduce(mul, terms)
            for d in range(1, degree + 1)
            for terms in combinations_with_replacement(values, d)
        ]
    )


def normalize_rows(vector: ColumnLike, p: float = 2.0) -> Column:
    """Scale an array to unit p-norm. Zero vectors are left unchanged."""
    p_norm = F.pow(array_sum(F.transform(vector, lambda x: F.pow(F.abs(x), p))), 1 / p)
    return bind(
        p_norm, lambda norm: F.transform(vector, lambda x: ratio_or_zero(x, norm))
    )


class _MeanImputer(Estimator):
    """Adds mean-imputed copies of columns, using 0 for all-null columns. The model is a persistable ``SQLTransformer``."""

    def __init__(self, column_mapping: dict[str, str]):
        super().__init__()
        self.values = {
            f"nanvl(double({quoted(input_col)}), NULL)": quoted(output_col)
            for input_col, output_col in column_mapping.items()
        }

    def _fit(self, dataset: DataFrame) -> Transformer:
        means = dataset.selectExpr(
            *[f"zeroifnull(avg({expr}))" for expr in self.values]
        ).first()
        imputed_exprs = [
            f"nvl({expr}, double('{mean}')) AS {self.values[expr]}"
            for expr, mean in zip(self.values, means)
        ]
        return SQLTransformer(
            statement=f"SELECT *, {', '.join(imputed_exprs)} FROM __THIS__"
        )


def build_feature_pipeline(
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
    text: Sequence[str] = (),
    then: Sequence[Estimator | Transformer] = (),
    one_hot: bool = True,
    vectors: Sequence[str] = (),
) -> Pipeline:
    """Build a pipeline that preprocesses columns by type, assembles them into ``features`` and runs the ``then`` stages.

    Numeric columns are mean-imputed and standardized. Categorical columns are indexed, with an extra level for null and
    unseen values, and one-hot encoded unless ``one_hot`` is False (useful for tree models). Text is converted to TF-IDF
    weights over all terms, using feature hashing to avoid collecting a vocabulary. ``vectors`` pass through unchanged.
    """
    stages, feature_cols = [], list(vectors)
    if numeric:
        imputed_cols = [f"_{name}_filled" for name in numeric]
        stages += [
            _MeanImputer(dict(zip(numeric, imputed_cols))),
            VectorAssembler(inputCols=imputed_cols, outputCol="_numbers"),
            StandardScaler(withMean=True, inputCol="_numbers", outputCol="_scaled"),
        ]
        feature_cols.append("_scaled")
    if categorical:
        index_cols, one_hot_cols = (
            [f"_{name}_{suffix}" for name in categorical]
            for suffix in ("code", "flags")
        )
        stages.append(
            StringIndexer(
                inputCols=list(categorical),
                outputCols=index_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            )
        )
        stages += [
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
        ] * one_hot
        feature_cols += one_hot_cols if one_hot else index_cols
    for name in text:
        stages += [
            SQLTransformer(
                statement=f"SELECT *, coalesce({quoted(name)}, '') AS {quoted(f'_{name}_text')} FROM __THIS__"
            ),
            RegexTokenizer(
                inputCol=f"_{name}_text",
                outputCol=f"_{name}_terms",
                pattern=TOKEN_PATTERNS["term"],
                gaps=False,
            ),
            HashingTF(inputCol=f"_{name}_terms", outputCol=f"_{name}_counts"),
            IDF(inputCol=f"_{name}_counts", outputCol=f"_{name}_weights"),
        ]
        feature_cols.append(f"_{name}_weights")
    return Pipeline(
        stages=[
            *stages,
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            *then,
        ]
    )
