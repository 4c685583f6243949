"""Organisation, OS and registry reports over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions import strip_version
from loginlens.operators import enrich, network_reports as reports, normalize
from loginlens.operators import session_reports, sketches
from loginlens.plans import inputs
from loginlens.plans.sql import ENRICHED_SQL, NAMED_ASN_SQL, SOURCES_SQL, CLEAN_LOGINS_SQL


def _activity(spark: SparkSession, folder: str, keys=(), flag: str | None = None) -> DataFrame:
    """Counts per organisation, of the logins with ``flag`` if one is named."""
    sources = inputs.sources(spark, folder)
    if flag:
        sources = sources.where(F.col(flag))
    return enrich.org_activity(sources, inputs.named_registry(spark, folder), keys)


def named_asn_details(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised registry rows whose organisation name is present."""
    return inputs.named_registry(spark, folder)


def asn_registry_unique(spark: SparkSession, folder: str) -> DataFrame:
    """One named registry row per parsed ASN."""
    return normalize.asn_registry_unique(inputs.named_registry(spark, folder))


def enrich_with_asn(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows joined to every named registry row of their ASN, unmatched kept."""
    return enrich.enrich_with_asn(inputs.sources(spark, folder),
                                  inputs.named_registry(spark, folder))


def enrich_with_asn_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows joined to one registry row per ASN; never multiplies logins."""
    unique = normalize.asn_registry_unique(inputs.named_registry(spark, folder))
    return enrich.enrich_with_asn_unique(inputs.sources(spark, folder), unique)


def top_orgs_by_logins(spark: SparkSession, folder: str) -> DataFrame:
    """The ten organisations with most enriched logins."""
    return reports.top_orgs_by_logins(_activity(spark, folder))


def top_orgs_by_attacks(spark: SparkSession, folder: str) -> DataFrame:
    """The five organisations with most attack-address logins, with total and normal logins."""
    return reports.top_orgs_by_attacks(_activity(spark, folder))


def top_orgs_by_takeovers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten organisations with most account takeovers."""
    return reports.top_orgs_by_takeovers(_activity(spark, folder, flag="is_account_takeover"))


def takeovers_by_os(spark: SparkSession, folder: str) -> DataFrame:
    """Takeover rows per OS name over the enriched rows, largest first."""
    return reports.takeovers_by_os(
        _activity(spark, folder, ("os_name",), "is_account_takeover"))


def attacks_by_os(spark: SparkSession, folder: str) -> DataFrame:
    """Attack-address login rows per OS name over the enriched rows, largest first."""
    return reports.attacks_by_os(_activity(spark, folder, ("os_name",), "is_attack_ip"))


def attack_rate_by_org(spark: SparkSession, folder: str) -> DataFrame:
    """Every organisation's logins, attack logins and attack rate."""
    return reports.attack_rate_by_org(_activity(spark, folder))


def unmatched_asn_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Login ASNs that no named registry row covers, with their login counts."""
    return reports.unmatched_asn_logins(inputs.raw_logins(spark, folder),
                                        inputs.named_registry(spark, folder))


def _attack_addresses(spark: SparkSession, folder: str) -> DataFrame:
    logins = inputs.logins(spark, folder)
    return logins.select("is_attack_ip", "ip_address",
                         strip_version(F.col("os")).alias("os_name"))


def distinct_attack_ips_by_os(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct attack addresses per OS name, exact."""
    return reports.distinct_attack_ips_by_os(_attack_addresses(spark, folder))


def approx_distinct_attack_ips_by_os(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct attack addresses per OS name, from mergeable HLL sketches."""
    attacks = _attack_addresses(spark, folder).where(F.col("is_attack_ip"))
    return sketches.approx_distinct(attacks, "os_name", "ip_address", "attack_ips_estimate")


def failed_logins_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, failures and distinct accounts tried per client address."""
    return reports.failed_logins_per_ip(inputs.logins(spark, folder))


def takeover_rate_by_asn(spark: SparkSession, folder: str) -> DataFrame:
    """Logins, takeovers and takeover rate per login ASN with its organisation."""
    unique = normalize.asn_registry_unique(inputs.named_registry(spark, folder))
    return reports.takeover_rate_by_asn(inputs.sources(spark, folder), unique)


def browser_os_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Logins per (browser name, OS name) pair, versions stripped."""
    return session_reports.browser_os_name_counts(inputs.sources(spark, folder))


NAMED_ASN_DETAILS_SQL = NAMED_ASN_SQL

# One registry row per ASN: the smallest (name, domain) pair, a null domain first.
ASN_REGISTRY_UNIQUE_SQL = f"""
SELECT asn, name, domain FROM (
  SELECT asn, name, domain,
         row_number() OVER (PARTITION BY asn ORDER BY name, domain NULLS FIRST) AS pick
  FROM ({NAMED_ASN_SQL}) a WHERE asn IS NOT NULL) r
WHERE pick = 1
"""

ENRICH_WITH_ASN_UNIQUE_SQL = f"""
SELECT s.login_id, s.asn, s.is_attack_ip, s.is_account_takeover, s.device_type,
       s.browser_name, s.os_name, u.name, u.domain
FROM ({SOURCES_SQL}) s LEFT JOIN ({ASN_REGISTRY_UNIQUE_SQL}) u ON s.asn = u.asn
"""

ENRICH_WITH_ASN_SQL = ENRICHED_SQL

TOP_ORGS_BY_LOGINS_SQL = f"""
SELECT coalesce(name, 'Unknown') AS name, count(*) AS logins
FROM ({ENRICHED_SQL}) e GROUP BY e.name ORDER BY 2 DESC, e.name NULLS LAST LIMIT 10
"""

TOP_ORGS_BY_ATTACKS_SQL = f"""
SELECT coalesce(name, 'Unknown') AS name, count(*) AS total_logins,
       count(*) FILTER (WHERE is_attack_ip) AS attack_logins,
       count(*) FILTER (WHERE is_attack_ip IS NOT TRUE) AS normal_logins
FROM ({ENRICHED_SQL}) e GROUP BY e.name ORDER BY 3 DESC, e.name NULLS LAST LIMIT 5
"""

TOP_ORGS_BY_TAKEOVERS_SQL = f"""
SELECT coalesce(name, 'Unknown') AS name, count(*) AS takeover_count
FROM ({ENRICHED_SQL}) e WHERE is_account_takeover GROUP BY e.name
ORDER BY 2 DESC, e.name NULLS LAST LIMIT 10
"""

TAKEOVERS_BY_OS_SQL = f"""
SELECT os_name, count(*) AS takeover_count FROM ({ENRICHED_SQL}) e
WHERE is_account_takeover GROUP BY 1
"""

ATTACKS_BY_OS_SQL = f"""
SELECT os_name, count(*) AS attack_ip_count FROM ({ENRICHED_SQL}) e WHERE is_attack_ip GROUP BY 1
"""

ATTACK_RATE_BY_ORG_SQL = f"""
SELECT name, count(*) AS logins, count(*) FILTER (WHERE is_attack_ip) AS attack_logins,
       (count(*) FILTER (WHERE is_attack_ip)) / count(*) AS attack_rate
FROM ({ENRICHED_SQL}) e GROUP BY 1
"""

UNMATCHED_ASN_LOGINS_SQL = f"""
SELECT asn, count(*) AS logins FROM login_attempts
WHERE asn NOT IN (SELECT asn FROM ({NAMED_ASN_SQL}) a WHERE asn IS NOT NULL) GROUP BY 1
"""

DISTINCT_ATTACK_IPS_BY_OS_SQL = f"""
SELECT regexp_replace(os, '\\s\\d.*', '', 's') AS os_name, count(DISTINCT ip_address) AS attack_ips
FROM ({CLEAN_LOGINS_SQL}) l WHERE is_attack_ip GROUP BY 1
"""

BROWSER_OS_NAME_COUNTS_SQL = f"""
SELECT browser_name, os_name, count(*) AS logins FROM ({SOURCES_SQL}) s GROUP BY 1, 2
"""

FAILED_LOGINS_PER_IP_SQL = f"""
SELECT ip_address, count(*) AS attempts, count(*) FILTER (WHERE NOT login_successful) AS failed_logins,
       count(DISTINCT user_id) AS accounts_tried
FROM ({CLEAN_LOGINS_SQL}) l GROUP BY 1
"""

TAKEOVER_RATE_BY_ASN_SQL = f"""
SELECT l.asn, u.name, count(*) AS logins, count(*) FILTER (WHERE is_account_takeover) AS takeovers,
       (count(*) FILTER (WHERE is_account_takeover)) / count(*) AS takeover_rate
FROM login_attempts l
LEFT JOIN (SELECT asn, min(name) AS name FROM ({NAMED_ASN_SQL}) a WHERE asn IS NOT NULL GROUP BY 1) u
  ON l.asn = u.asn
GROUP BY 1, 2
"""
