"""Exact top-k member similarity by group membership, without enumerating all pairs within large groups.

The phi coefficient increases with the number of shared groups and decreases with the neighbour's own group count. A
neighbour that shares exactly a given set of groups with a member can therefore only be in that member's top k if it is
among the set's k + 1 members with the fewest groups. Members of a frequent set are paired with those k + 1 only.
Neighbours that share more groups are found by extending the set one group at a time, which quickly reduces its support.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    avg,
    col,
    count,
    lit,
    sqrt,
    stack,
    struct,
    when,
)

from millwright.columns import desc
from millwright.operators.pairs import co_occurring_pairs
from millwright.operators.sets import union_all
from millwright.operators.similarity.ratings import DECIMALS
from millwright.operators.sorting import top_k_per_group
from millwright.operators.windows import group_transform
from millwright.runtime import checkpoint_to_parquet, get_tuning_setting

_MAX_SUBSET_SIZE = 4


def _candidates(memberships: DataFrame, k: int) -> DataFrame:
    """Generate candidate pairs ``a``, ``b`` of (member, size) structs covering every member's top ``k`` neighbours."""
    support_threshold = get_tuning_setting(
        memberships.sparkSession, "crowdedSetMembers", 64
    )
    member_struct = struct("member", "size")
    set_members = memberships.select(array("group").alias("groups"), "member", "size")
    pairs, infrequent_sets = [], []
    for _ in range(_MAX_SUBSET_SIZE):
        # Extend a set only while that produces fewer rows than comparing its members pairwise.
        is_frequent = (count("*") > support_threshold) & (count("*") > 4 * avg("size"))
        set_members = checkpoint_to_parquet(
            group_transform(set_members, "groups", crowded=is_frequent)
        )
        infrequent_sets.append(set_members.filter("NOT crowded").drop("crowded"))
        set_members = set_members.filter("crowded").drop("crowded")
        if set_members.isEmpty():
            break
        top_members = top_k_per_group(
            set_members, "groups", ["size", "member"], k + 1
        ).select("groups", member_struct.alias("b"))
        pairs.append(
            set_members.join(checkpoint_to_parquet(top_members), "groups").select(
                member_struct.alias("a"), "b"
            )
        )
        set_members = (
            set_members.join(memberships.select("member", "group"), "member")
            .filter(col("group") > array_max("groups"))
            .select(
                array_append("groups", col("group")).alias("groups"), "member", "size"
            )
        )
    direct_pairs = co_occurring_pairs(
        union_all([*infrequent_sets, set_members]), "groups", "member"
    )
    pairs.append(direct_pairs.select(stack(lit(2), "a", "b", "b", "a").alias("a", "b")))
    return union_all(pairs).filter("a.member <> b.member")


def similar_members(
    df: DataFrame, member: str, group: str, k: int, group_count: int | None = None
) -> DataFrame:
    """Return each member's top ``k`` neighbours: ``position``, ``other_id``, ``shared`` group count and ``phi``.

    The input has one row per membership. ``group_count`` is the length of the binary membership vectors and defaults
    to the number of distinct groups. Neighbours must share a group, and ties are broken by the smallest id.
    """
    num_groups = (
        df.select(group).distinct().count() if group_count is None else group_count
    )
    with_sizes = group_transform(
        df.select(member, group).toDF("member", "group"), "member", size=count("*")
    )
    memberships = checkpoint_to_parquet(with_sizes.filter(col("size") < num_groups))
    pair_columns = ["member", "size", "other_id", "other_size"]
    member_is_smaller = col("size") <= col("other_size")
    ids_by_size = {
        "smaller": when(member_is_smaller, col("member")).otherwise(col("other_id")),
        "larger": when(member_is_smaller, col("other_id")).otherwise(col("member")),
    }
    pairs = (
        _candidates(memberships, k)
        .select("a.*", "b.*")
        .toDF(*pair_columns)
        .distinct()
        .withColumns(ids_by_size)
    )
    member_groups = memberships.select("member", "group")
    shared_counts = (
        pairs.join(member_groups.toDF("smaller", "group"), "smaller")
        .join(member_groups.toDF("larger", "group"), ["larger", "group"], "left_semi")
        .groupBy(*pair_columns)
        .agg(count("*").alias("shared"))
    )
    a = col("size").cast("double")
    b = col("other_size").cast("double")
    phi = F.round(
        (num_groups * col("shared") - a * b)
        / sqrt(a * (num_groups - a) * b * (num_groups - b)),
        DECIMALS,
    )
    top_pairs = top_k_per_group(
        shared_counts.withColumn("phi", phi), "member", [desc("phi"), "other_id"], k
    )
    return top_pairs.select(
        col("member").alias(member), "position", "other_id", "shared", "phi"
    )
