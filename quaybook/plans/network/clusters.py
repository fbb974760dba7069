"""Clustering of related records: shipments connected by consols, and duplicate organisations."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.money import zero_if_null
from quaybook.functions.text import normalize_company_name, has_digit
from quaybook.operators.components import with_components
from quaybook.operators.joins import skew_join
from quaybook.operators.similarity import find_similar_pairs
from quaybook.plans.shipments.consols import all_links
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Source, open_tables

COMPANY_REGISTRATION = "REG"
NAME_SIMILARITY_THRESHOLD = Fraction(4, 5)


def _with_cluster_aggregates(members: DataFrame, **aggregates: Column) -> DataFrame:
    """Add per-``component`` aggregates to each member, without shuffling a whole component into a single task."""
    members = materialize(members)
    return skew_join(
        members,
        members.groupBy("component").agg(*alias_columns(**aggregates)),
        "component",
    )


def shipment_consol_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster shipments that are transitively connected by shared consols, so their costs can be closed together."""
    tables = open_tables(spark, source)
    shipments = tables.shipments.select("js_pk")
    links = skew_join(all_links(tables), shipments, "js_pk", "left_semi")
    links = skew_join(links, tables.consols.select("jk_pk"), "jk_pk", "left_semi")
    memberships = materialize(
        links.select(*alias_columns(member="js_pk", link="jk_pk"))
    )
    # Attribute each consol to its lowest shipment key so the cluster sum counts it only once.
    consol_counts = (
        memberships.groupBy("link")
        .agg(F.min("member").alias("js_pk"))
        .groupBy("js_pk")
        .count()
    )
    members = with_components(
        shipments.join(consol_counts, "js_pk", "left"), "js_pk", memberships
    )
    return _with_cluster_aggregates(
        members,
        cluster_id=F.min("js_pk"),
        shipment_count=F.count("*"),
        consol_count=zero_if_null(F.sum("count")),
    ).select("js_pk", "cluster_id", "shipment_count", "consol_count")


def organisation_duplicate_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster duplicate organisations by normalized name or registration number and select a survivor per cluster.

    The survivor is the record with the most ledger documents.
    """
    tables = open_tables(spark, source)
    organisations = tables.organisations.withColumnRenamed("oh_pk", "member")
    name = normalize_company_name("oh_fullname")
    registration_number = F.col("ok_customsregno")
    name_links = organisations.filter(name != "").select(
        "member", F.concat(F.lit("name:"), name).alias("link")
    )
    registration_links = (
        organisations.select("member", F.inline("cus_codes"))
        .filter(
            (F.col("ok_codetype") == COMPANY_REGISTRATION)
            & has_digit(registration_number)
        )
        .select(
            "member",
            F.concat(F.lit("registration:"), registration_number).alias("link"),
        )
    )
    document_counts = tables.documents.groupBy(F.col("ah_oh").alias("oh_pk")).count()
    organisations_with_counts = tables.organisations.join(
        document_counts, "oh_pk", "left"
    ).select("oh_pk", zero_if_null("count").alias("document_count"))
    return _with_cluster_aggregates(
        with_components(
            organisations_with_counts, "oh_pk", name_links.union(registration_links)
        ),
        cluster_id=F.min("oh_pk"),
        cluster_size=F.count("*"),
        survivor_pk=F.min_by("oh_pk", F.struct(-F.col("document_count"), "oh_pk")),
    ).select("oh_pk", "cluster_id", "cluster_size", "document_count", "survivor_pk")


def similar_organisation_names(spark: SparkSession, source: Source) -> DataFrame:
    """Fuzzy-match organisation names to find likely duplicate pairs that exact matching misses."""
    names = open_tables(spark, source).organisations.withColumn(
        "name", normalize_company_name("oh_fullname")
    )
    return find_similar_pairs(names, "oh_pk", "name", NAME_SIMILARITY_THRESHOLD).toDF(
        "left_oh_pk", "right_oh_pk", "similarity"
    )
