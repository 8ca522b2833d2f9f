"""Sites with nearly the same members, found without comparing every pair of sites.

Each site gets a signature: the smallest hash of its members under each of ``BANDS * BAND_HASHES`` hash functions.  Two
sites agree in one of these with a chance equal to the share of members that they have in common, so sites alike share
at least one whole band of hashes almost surely: at 80 percent in common, all but one pair in 4,500 do.  Smallest hashes
are merged from partial ones, so that a site of any size spreads over tasks.  Sites that share a band are compared
exactly.

Sites with exactly the same members are linked with the first of them only, as a thousand equal sites would otherwise
make half a million pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BANDS = 16
BAND_HASHES = 4
MIN_PERCENT = 80
MIN_MEMBERS = 5


def _band(number: int) -> Column:
    hashes = range(number * BAND_HASHES, (number + 1) * BAND_HASHES)
    return F.xxhash64(F.lit(number), *(F.min(F.xxhash64(F.lit(i), "user_id")) for i in hashes))


def _sites_with_members(members: DataFrame, min_members: int) -> DataFrame:
    """``(site_id, n, bands, first_site)``, where ``first_site`` is the smallest id with exactly the same members."""
    total = [F.sum(F.xxhash64(F.lit(-i), "user_id").cast("decimal(38,0)")) for i in (1, 2)]
    sites = members.groupBy("site_id").agg(
        F.count("*").alias("n"), F.struct(*total).alias("same"), F.array(*map(_band, range(BANDS))).alias("bands")
    ).where(F.col("n") >= min_members)
    first = sites.groupBy("n", "same").agg(F.min("site_id").alias("first_site"))
    return sites.join(first, ["n", "same"]).drop("same")


def similar_sites(site_users: DataFrame, work: str, min_percent: int = MIN_PERCENT,
                  min_members: int = MIN_MEMBERS) -> DataFrame:
    """``(site_id, like_site_id, n_members, n_like_members, n_shared)`` for sites of ``min_members`` or more.

    A pair is listed if the members of both are at least ``min_percent`` of the members of either.  ``site_id`` is the
    smaller id.  Repeated members count once; rows with a NULL site or user don't count.  ``work`` is a new folder.
    """
    spark = site_users.sparkSession
    members = site_users.select("site_id", "user_id").dropna().distinct()
    _sites_with_members(members, min_members).write.parquet(f"{work}/signatures")
    sites = spark.read.parquet(f"{work}/signatures")
    equal = sites.where("site_id <> first_site").select(
        F.col("first_site").alias("site_id"), F.col("site_id").alias("like_site_id"),
        F.col("n").alias("n_members"), F.col("n").alias("n_like_members"), F.col("n").alias("n_shared"),
    )

    banded = sites.where("site_id = first_site").select("site_id", "n", F.explode("bands").alias("band"))
    other = banded.select(F.col("site_id").alias("like_site_id"), F.col("n").alias("n_like_members"), "band")
    pairs = banded.withColumnRenamed("n", "n_members").join(other, "band").where(
        (F.col("site_id") < F.col("like_site_id"))
        & (F.least("n_members", "n_like_members") * 100 >= F.greatest("n_members", "n_like_members") * min_percent)
    ).drop("band").distinct()
    shared = pairs.join(members, "site_id").join(
        members.withColumnRenamed("site_id", "like_site_id"), ["like_site_id", "user_id"], "left_semi"
    ).groupBy("site_id", "like_site_id", "n_members", "n_like_members").agg(F.count("*").alias("n_shared"))
    either = F.col("n_members") + F.col("n_like_members") - F.col("n_shared")
    return equal.unionByName(shared.where(F.col("n_shared") * 100 >= either * min_percent))
