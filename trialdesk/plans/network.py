"""The sponsor-collaborator network: organisations are non-empty sponsors
and collaborator tokens; each study row links its sponsor with each of its
different collaborators (undirected, counted once however many rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialdesk.functions.text import split_string
from trialdesk.operators.graph import communities, connected_components, modularity, pagerank, triangles
from trialdesk.plans.analysis import organisation_links, organisation_rows, sponsor_collaboration_degree


def organisations(studies: DataFrame) -> DataFrame:
    """Every organisation of the network, one row each."""
    return organisation_rows(studies).select("organization")


def org_components(studies: DataFrame) -> DataFrame:
    """Each organisation with the smallest name in its connected cluster."""
    comps = connected_components(organisations(studies), organisation_links(studies), vertex="organization")
    return comps.select("organization", "component")


def org_pagerank(studies: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of each organisation (damping 0.85, ranks sum to 1)."""
    ranks = pagerank(organisations(studies), organisation_links(studies), vertex="organization", damping=damping)
    return ranks.select("organization", F.col("rank").cast("double"))


def weighted_links(studies: DataFrame) -> DataFrame:
    """(a, b, weight): each link of the network with the number of study rows behind it."""
    partners = F.array_distinct(F.filter(split_string("collaborators", "|"), lambda t: (t != "") & (t != F.col("sponsor"))))
    pairs = studies.where("sponsor != ''").select("sponsor", F.explode(partners).alias("partner"))
    return (pairs.groupBy(F.least("sponsor", "partner").alias("a"), F.greatest("sponsor", "partner").alias("b"))
            .agg(F.count(F.lit(1)).alias("weight")))


def org_communities(studies: DataFrame) -> DataFrame:
    """Each organisation with the smallest name in its community of organisations
    that work together more than chance would have it."""
    return communities(organisations(studies), weighted_links(studies), vertex="organization")


def division_quality(studies: DataFrame, divisions: dict[str, DataFrame]) -> DataFrame:
    """(division, modularity) of some divisions (organization, group) of the network."""
    links = weighted_links(studies).checkpoint()
    return studies.sparkSession.createDataFrame(
        [(name, modularity(links, groups)) for name, groups in divisions.items()], "division STRING, modularity DOUBLE")


def org_clustering(studies: DataFrame) -> DataFrame:
    """How closely each organisation's partners work with one another.

    ``clustering`` is the share of the pairs of its partners that are linked
    themselves, null with fewer than two partners."""
    found = triangles(organisation_links(studies)).withColumnRenamed("v", "organization")
    degree = F.col("degree")
    return (sponsor_collaboration_degree(studies).join(found, "organization", "left")
            .select("organization", "degree", F.coalesce("n_triangles", F.lit(0).cast("long")).alias("n_triangles"))
            .withColumn("clustering", F.when(degree > 1, F.col("n_triangles") / (degree * (degree - 1) / 2))))
