"""Community tags: tags of communities and the communities users belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import split_tags


def community_tags(communities: DataFrame, name_col: str = "name", name_tags: str = "name_tags",
                   info_tags: str = "info_tags") -> DataFrame:
    """Distinct (community, tag, level): level 1 from name tags, 2 from description tags."""
    lvl1 = communities.select(F.col(name_col).alias("community"), F.explode(split_tags(name_tags, "|")).alias("tag"),
                              F.lit(1).alias("level"))
    lvl2 = communities.select(F.col(name_col).alias("community"), F.explode(split_tags(info_tags, "|")).alias("tag"),
                              F.lit(2).alias("level"))
    return lvl1.unionByName(lvl2).distinct()


def user_community_tags(memberships: DataFrame, tags: DataFrame, user_col: str = "user_id",
                        list_col: str = "communities") -> DataFrame:
    """Each user's tags from every community in their space-separated list; repeats stay.

    Unknown communities add nothing.
    """
    member = memberships.select(user_col, F.explode(F.filter(F.split(F.col(list_col), " "),
                                                             lambda t: F.length(t) > 0)).alias("community"))
    return member.join(tags, "community", "inner").select(user_col, "community", "tag", "level")
