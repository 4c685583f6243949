"""Reports on organisations and operating systems.

The reports take *activity* rows: ``name`` (the organisation, null when the
ASN has no named registry row), optionally ``os_name``, and the counts
``logins``, ``attack_logins`` and ``takeovers``.  ``enrich.org_activity``
builds them from source rows with the aggregation ahead of the join, and
``enrich.activity_from_enriched`` from row-level enriched rows; both give the
counts of the row-level join, an ASN listed twice counting twice.

Organisation rankings group by name, so the ASNs of one organisation merge;
the null name (no organisation) is ranked like any other and only then shown
as ``Unknown``, next to any organisation really called ``Unknown``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.operators.enrich import bounded_broadcast, registry_lookup
from loginlens.operators.ranking import top_k

# How a login without an organisation is labelled once rankings are made.
NO_ORGANISATION = "Unknown"


def _label_name():
    return F.coalesce("name", F.lit(NO_ORGANISATION)).alias("name")


def top_orgs_by_logins(activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` organisations with most logins."""
    counts = activity.groupBy("name").agg(F.sum("logins").alias("logins"))
    return top_k(counts, "logins", "name", k).select(_label_name(), "logins")


def top_orgs_by_attacks(activity: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` organisations with most attack-address logins, with total and normal logins.

    Organisations without attacks fill the list when fewer than ``k`` have any.
    """
    counts = activity.groupBy("name").agg(
        F.sum("logins").alias("total_logins"), F.sum("attack_logins").alias("attack_logins"))
    return top_k(counts, "attack_logins", "name", k).select(
        _label_name(), "total_logins", "attack_logins",
        (F.col("total_logins") - F.col("attack_logins")).alias("normal_logins"))


def top_orgs_by_takeovers(activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` organisations with most account takeovers; none without takeovers."""
    counts = (activity.groupBy("name").agg(F.sum("takeovers").alias("takeover_count"))
              .where(F.col("takeover_count") > 0))
    return top_k(counts, "takeover_count", "name", k).select(_label_name(), "takeover_count")


def _by_os(activity: DataFrame, measure: str, alias: str) -> DataFrame:
    return (activity.groupBy("os_name").agg(F.sum(measure).alias(alias))
            .where(F.col(alias) > 0)
            .orderBy(F.col(alias).desc(), F.col("os_name").asc_nulls_last()))


def takeovers_by_os(activity: DataFrame) -> DataFrame:
    """Takeover rows per OS name, largest first, no limit; a null OS is its own row."""
    return _by_os(activity, "takeovers", "takeover_count")


def attacks_by_os(activity: DataFrame) -> DataFrame:
    """Attack-address login rows (not distinct addresses) per OS name, largest first."""
    return _by_os(activity, "attack_logins", "attack_ip_count")


def attack_rate_by_org(activity: DataFrame) -> DataFrame:
    """Every organisation's logins, attack logins and attack rate; null name kept null."""
    return (activity.groupBy("name")
            .agg(F.sum("logins").alias("logins"), F.sum("attack_logins").alias("attack_logins"))
            .withColumn("attack_rate", F.col("attack_logins") / F.col("logins")))


def unmatched_asn_logins(logins: DataFrame, named: DataFrame) -> DataFrame:
    """Login ASNs no parsed, named registry row covers, with their login counts.

    Logins are counted per ASN first, with a map-side partial step, so a hot
    ASN never moves as raw rows; the counts are then joined to the registry,
    which is broadcast after its size is checked.
    """
    per_asn = logins.groupBy("asn").agg(F.count("*").alias("logins"))
    covered = bounded_broadcast(registry_lookup(named, ()).distinct())
    return (per_asn.join(covered, "asn", "left_anti")
            .orderBy(F.col("logins").desc(), F.col("asn").asc()))


def distinct_attack_ips_by_os(logins: DataFrame) -> DataFrame:
    """Distinct non-null attack addresses per OS name (version stripped), largest first.

    Expects cleaned logins with ``os_name``.  Spark evaluates the distinct
    count in two aggregation steps keyed first by (OS, address), so an OS
    with most of the addresses is still spread over many tasks.
    """
    return (logins.where(F.col("is_attack_ip"))
            .groupBy("os_name").agg(F.count_distinct("ip_address").alias("attack_ips"))
            .orderBy(F.col("attack_ips").desc(), F.col("os_name").asc_nulls_last()))


def failed_logins_per_ip(logins: DataFrame) -> DataFrame:
    """Per client address: attempts, failed attempts and distinct accounts tried.

    Many failures over many accounts from one address is the usual trace of
    password guessing.  The distinct count is planned keyed by (address,
    account) first, so an address with a large share of the rows is still
    spread over many tasks.  Largest failure counts first.
    """
    return (logins.groupBy("ip_address")
            .agg(F.count("*").alias("attempts"),
                 F.count_if(~F.col("login_successful")).alias("failed_logins"),
                 F.count_distinct("user_id").alias("accounts_tried"))
            .orderBy(F.col("failed_logins").desc(), F.col("ip_address").asc_nulls_last()))


def takeover_rate_by_asn(sources: DataFrame, unique_registry: DataFrame) -> DataFrame:
    """Per login ASN: its organisation (one registry row per ASN), logins,
    takeovers and takeover rate, to rank networks by risk rather than volume.

    Logins are aggregated per ASN before the registry is joined, so the join
    sees one row per ASN.
    """
    per_asn = sources.groupBy("asn").agg(
        F.count("*").alias("logins"),
        F.count_if(F.col("is_account_takeover")).alias("takeovers"))
    lookup = bounded_broadcast(registry_lookup(unique_registry, ("name",)))
    return (per_asn.join(lookup, "asn", "left")
            .select("asn", "name", "logins", "takeovers",
                    (F.col("takeovers") / F.col("logins")).alias("takeover_rate"))
            .orderBy(F.col("takeover_rate").desc(), F.col("asn").asc()))
