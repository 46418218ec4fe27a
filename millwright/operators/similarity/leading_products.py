"""Find the top-k entries in each row of a sparse matrix product without computing the full product.

Applies the threshold algorithm of Fagin, Lotem and Naor (2003) to all rows at once. The right matrix is sorted by
magnitude into one list per inner index, and only the head of each list is multiplied. The minimum and maximum of each
tail then bound every entry, seen or unseen. A row is resolved once no unseen entry can reach its k-th largest value,
and exact values for its few candidates are computed by lookup. Unresolved rows are rescanned at four times the depth.

Matrices are DataFrames in coordinate (COO) format: row, column and value, with no nulls or duplicate coordinates.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    zeroifnull,
)

from millwright.columns import desc
from millwright.operators.aggregates import group_aggregate
from millwright.operators.pairs import join_in_tiles
from millwright.operators.sorting import top_k_per_group
from millwright.operators.windows import row_number
from millwright.runtime import checkpoint_to_parquet, get_tuning_setting, task_count


def _tile_size(df: DataFrame) -> int:
    return get_tuning_setting(df.sparkSession, "pairTileSize", 256)


def _rows_to_multiply_fully(
    factors: DataFrame, right_entries_df: DataFrame, places: DataFrame
) -> DataFrame:
    """Return rows with so many requested coordinates that full multiplication needs fewer terms than lookups."""
    heavy_rows_df = group_aggregate(places, "i", wanted=count("*")).filter(
        col("wanted") > 4 * _tile_size(places)
    )
    if heavy_rows_df.isEmpty():
        return heavy_rows_df.select("i").limit(0)
    costs_df = factors.join(heavy_rows_df, "i").join(
        group_aggregate(right_entries_df, "inner", listed=count("*")), "inner", "left"
    )
    terms_saved = F.sum(col("wanted") - zeroifnull("listed"))
    return checkpoint_to_parquet(
        group_aggregate(costs_df, "i", saved=terms_saved)
        .filter("saved > 0")
        .select("i")
    )


def product_entries(left: DataFrame, right: DataFrame, wanted: DataFrame) -> DataFrame:
    """Compute the matrix product entries (``i``, ``j``, ``value``) at the coordinates in ``wanted``.

    The coordinates must be distinct, and those with no contributing terms are omitted. A dense row with many requested
    coordinates needs no more terms than the right matrix has entries.
    """

    def sum_products(terms_df: DataFrame) -> DataFrame:
        return group_aggregate(
            terms_df, ["i", "j"], value=F.sum(col("factor") * col("value"))
        )

    factors = left.toDF("i", "inner", "factor")
    right_entries_df = right.toDF("inner", "j", "value")
    coordinates_df = wanted.toDF("i", "j")
    full_rows_df = _rows_to_multiply_fully(factors, right_entries_df, coordinates_df)
    lookup_products_df = sum_products(
        join_in_tiles(
            coordinates_df.join(full_rows_df, "i", "left_anti"), factors, "i"
        ).join(right_entries_df, ["inner", "j"])
    )
    if full_rows_df.isEmpty():
        return lookup_products_df
    full_products_df = sum_products(
        join_in_tiles(factors.join(full_rows_df, "i"), right_entries_df, "inner")
    )
    return lookup_products_df.union(
        full_products_df.join(coordinates_df, ["i", "j"], "left_semi")
    )


def _with_tail_bounds(factors: DataFrame, tails: DataFrame) -> DataFrame:
    """Add upper (``gain``) and lower (``loss``) bounds on each factor's product with a tail entry or implicit zero."""
    min_max_df = group_aggregate(
        tails, "inner", most=F.max("value"), least=F.min("value")
    )
    extreme_terms = lit(0.0), col("factor") * col("most"), col("factor") * col("least")
    bounds = {
        "gain": greatest(*extreme_terms),
        "loss": least(*extreme_terms),
        "has_tail": isnotnull("most"),
    }
    return checkpoint_to_parquet(
        factors.join(min_max_df, "inner", "left")
        .withColumns(bounds)
        .drop("most", "least")
    )


def _seen_entries(
    factors: DataFrame, heads: DataFrame, barred: DataFrame, depth: int
) -> DataFrame:
    """Compute bounds for the product entries that ``heads`` contributes to, excluding coordinates in ``barred``.

    An entry lies between ``low`` plus its row's total ``loss`` and ``high`` plus its row's total ``gain``.
    """
    term = col("factor") * col("value")
    if depth > _tile_size(factors):
        terms_df = join_in_tiles(factors, heads, "inner")
    else:
        terms_df = factors.repartition(
            task_count(factors.sparkSession), "i", "inner"
        ).join(heads, "inner")
    bounds_df = group_aggregate(
        terms_df,
        ["i", "j"],
        low=F.sum(term - col("loss")),
        high=F.sum(term - col("gain")),
    )
    return checkpoint_to_parquet(bounds_df.join(barred, ["i", "j"], "left_anti"))


def _find_resolved_rows(
    factors: DataFrame, seen_df: DataFrame, margins: DataFrame, k: int
) -> DataFrame:
    """Return rows where no unseen entry can reach the top k, with the pruning threshold ``bar`` for seen entries.

    Unseen entries have an implicit ``high`` of 0, so a positive threshold rules them out.
    """
    kth_bound_df = (
        top_k_per_group(seen_df, "i", desc("low"), k)
        .filter(col("position") == k)
        .select("i", "low")
    )
    uncertainty_df = group_aggregate(
        factors,
        "i",
        doubt=F.sum(col("gain") - col("loss")),
        has_tail=bool_or("has_tail"),
    )
    thresholds_df = (
        uncertainty_df.join(kth_bound_df, "i", "left")
        .join(margins, "i")
        .withColumn("bar", expr("low - doubt - margin"))
    )
    return checkpoint_to_parquet(
        thresholds_df.filter("NOT has_tail OR bar > 0").select("i", "has_tail", "bar")
    )


def top_k_product_entries(
    left: DataFrame, right: DataFrame, k: int, barred: DataFrame, margins: DataFrame
) -> DataFrame:
    """Return a superset of each row's top ``k`` matrix product entries, as ``i``, ``j`` and the exact ``value``.

    Coordinates in ``barred`` are excluded. ``margins`` gives each row a small positive tolerance. Entries within that
    tolerance of the k-th largest are also returned, so the caller can break ties. The inputs are read multiple times.
    """
    entries_df = right.toDF("inner", "j", "value").withColumn("size", F.abs("value"))
    ranked_df = checkpoint_to_parquet(
        row_number(entries_df, "inner", [desc("size"), "j"], "place").drop("size")
    )
    pending_df = left.toDF("i", "inner", "factor")
    depth = 3 * k + 1
    candidate_dfs = []
    while not candidate_dfs or not pending_df.isEmpty():
        in_head = col("place") <= depth
        factors = _with_tail_bounds(pending_df, ranked_df.filter(~in_head))
        seen_df = _seen_entries(
            factors, ranked_df.filter(in_head), barred.toDF("i", "j"), depth
        )
        resolved_df = _find_resolved_rows(
            factors, seen_df, margins.toDF("i", "margin"), k
        )
        candidate_dfs.append(
            seen_df.join(resolved_df, "i").filter("bar IS NULL OR high >= bar")
        )
        pending_df = factors.join(resolved_df, "i", "left_anti").select(
            *pending_df.columns
        )
        depth = 4 * depth
    all_candidates_df = reduce(DataFrame.union, candidate_dfs)
    exact_df = product_entries(
        left, right, all_candidates_df.filter("has_tail").select("i", "j")
    )
    return exact_df.union(
        all_candidates_df.filter("NOT has_tail").select("i", "j", "high")
    )
