"""Joining logins to the organisations that own their networks.

The ASN registry is a lookup table whose size does not follow the number of
logins, while the logins are the large fact table and one ASN (a hosting
network) can carry a third of them.  Two shapes are offered:

* ``enrich_with_asn`` keeps one output row per (login, matching registry row),
  the row-level join the reports are defined over;
* ``org_activity`` first aggregates logins per ASN (map-side partial
  aggregation collapses the hot ASN inside every input split), then joins the
  aggregated rows to the registry.  Counts by organisation or OS computed from
  it equal those of the row-level join, because a registry row repeated for
  an ASN multiplies that ASN's count exactly as it would multiply its logins.

The registry side is broadcast only after its row count has been checked
against ``broadcast_rows``.  Above that bound the row-level join is salted:
every login draws one of ``salts`` buckets from a hash of its row, and each
registry row is repeated once per bucket, so the logins of a hot ASN are
spread over ``salts`` tasks instead of one.  The aggregated form joins one
row per ASN and needs no salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.operators.normalize import SOURCE_COLUMNS

# Largest lookup broadcast to every executor: a million ASN rows of
# (asn, name, domain) stay well under a hundred megabytes.  A session can
# override it with the setting below.
DEFAULT_BROADCAST_ROWS = 1_000_000
BROADCAST_ROWS_SETTING = "loginlens.join.broadcastRows"
# Most characters of text such a lookup may hold.
MAX_BROADCAST_CHARS = 100_000_000

ENRICHED_COLUMNS = SOURCE_COLUMNS + ("name", "domain")

# Buckets a hot ASN's logins are spread over when the registry is not broadcast;
# a session can override it with the setting below.
DEFAULT_SALTS = 32
SALTS_SETTING = "loginlens.join.salts"


def _setting(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))


def fits_broadcast(lookup: DataFrame, broadcast_rows: int | None = None) -> bool:
    """Whether ``lookup`` holds at most ``broadcast_rows`` rows (default: the
    session's ``loginlens.join.broadcastRows``, else a million) and at most
    ``MAX_BROADCAST_CHARS`` characters of text.

    Counting runs one small job over the lookup table only; it is what makes
    a broadcast safe when the registry is larger than expected.
    """
    if broadcast_rows is None:
        broadcast_rows = _setting(lookup, BROADCAST_ROWS_SETTING, DEFAULT_BROADCAST_ROWS)
    if broadcast_rows <= 0:
        return False
    chars = F.lit(0)
    for name, kind in lookup.dtypes:
        if kind == "string":
            chars = chars + F.coalesce(F.length(name), F.lit(0))
    size = lookup.agg(F.count("*").alias("rows"), F.coalesce(F.sum(chars), F.lit(0)).alias("chars")).first()
    return size["rows"] <= broadcast_rows and size["chars"] <= MAX_BROADCAST_CHARS


def bounded_broadcast(lookup: DataFrame, broadcast_rows: int | None = None) -> DataFrame:
    """``lookup`` marked for broadcast when it holds at most ``broadcast_rows`` rows."""
    return F.broadcast(lookup) if fits_broadcast(lookup, broadcast_rows) else lookup


def salted_left_join(facts: DataFrame, lookup: DataFrame, key: str,
                     salts: int | None = None) -> DataFrame:
    """Left outer equi-join on ``key`` with every key spread over ``salts`` buckets
    (default: the session's ``loginlens.join.salts``, else 32).

    A fact row's bucket is a hash of all its columns, so retried tasks put it
    in the same bucket; lookup rows are repeated once per bucket.  Matches and
    multiplicities equal those of the plain join.
    """
    if salts is None:
        salts = _setting(facts, SALTS_SETTING, DEFAULT_SALTS)
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(*facts.columns), F.lit(salts)))
    salted_lookup = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_facts.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def registry_lookup(named: DataFrame, columns=("name", "domain")) -> DataFrame:
    """Named registry rows that can match a login: parsed ASN present."""
    return named.where(F.col("asn").isNotNull()).select("asn", *columns)


def enrich_with_asn(sources: DataFrame, named: DataFrame,
                    broadcast_rows: int | None = None, salts: int | None = None) -> DataFrame:
    """Left outer join of source rows to named registry rows on ASN.

    Each source row pairs with every registry row of equal ASN; a row without
    a partner appears once with null name and domain.  Repeats multiply.
    """
    lookup = registry_lookup(named)
    if fits_broadcast(lookup, broadcast_rows):
        joined = sources.join(F.broadcast(lookup), "asn", "left")
    else:
        joined = salted_left_join(sources, lookup, "asn", salts)
    return joined.select(*ENRICHED_COLUMNS)


def enrich_with_asn_unique(sources: DataFrame, unique_registry: DataFrame,
                           broadcast_rows: int | None = None,
                           salts: int | None = None) -> DataFrame:
    """Like ``enrich_with_asn`` over a registry with one row per ASN: never multiplies rows."""
    return enrich_with_asn(sources, unique_registry, broadcast_rows, salts)


def asn_activity(sources: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Logins, attack logins and takeovers per ASN (and per ``keys``)."""
    return sources.groupBy("asn", *keys).agg(
        F.count("*").alias("logins"),
        F.count_if(F.col("is_attack_ip")).alias("attack_logins"),
        F.count_if(F.col("is_account_takeover")).alias("takeovers"))


def org_activity(sources: DataFrame, named: DataFrame, keys: tuple[str, ...] = (),
                 broadcast_rows: int | None = None) -> DataFrame:
    """Per-ASN activity joined to organisation names: ``asn, *keys, name`` and counts.

    Equivalent, for every count grouped by name or by ``keys``, to counting
    the rows of ``enrich_with_asn``.
    """
    lookup = bounded_broadcast(registry_lookup(named, ("name",)), broadcast_rows)
    return asn_activity(sources, keys).join(lookup, "asn", "left")


def activity_from_enriched(enriched: DataFrame, keys: tuple[str, ...] = ("os_name",)) -> DataFrame:
    """Counts per ``name`` and ``keys`` from row-level enriched rows."""
    return enriched.groupBy("name", *keys).agg(
        F.count("*").alias("logins"),
        F.count_if(F.col("is_attack_ip")).alias("attack_logins"),
        F.count_if(F.col("is_account_takeover")).alias("takeovers"))
