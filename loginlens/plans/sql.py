"""SQL building blocks shared by the expected-result statements of the jobs.

The statements are written for DuckDB over views named like the raw tables;
they restate what each job returns and serve as its test oracle.
"""

# Raw logins with every string trimmed of spaces and empty text as null.
CLEAN_LOGINS_SQL = """
SELECT login_id, login_ts, user_id, round_trip_ms,
       nullif(trim(ip_address), '') AS ip_address, nullif(trim(country), '') AS country,
       nullif(trim(region), '') AS region, nullif(trim(city), '') AS city, asn,
       nullif(trim(user_agent), '') AS user_agent, nullif(trim(browser), '') AS browser,
       nullif(trim(os), '') AS os, nullif(trim(device_type), '') AS device_type,
       login_successful, is_attack_ip, is_account_takeover
FROM login_attempts
"""

# Session rows: the date and the time-of-day text without trailing zeros.
SESSIONS_SQL = f"""
SELECT login_id, CAST(login_ts AS DATE) AS login_date,
       CASE WHEN login_ts IS NULL THEN NULL
            WHEN epoch_us(login_ts) % 1000000 = 0 THEN strftime(login_ts, '%H:%M:%S')
            ELSE rtrim(strftime(login_ts, '%H:%M:%S.%f'), '0') END AS login_time,
       device_type, login_successful, country, region, city
FROM ({CLEAN_LOGINS_SQL}) l
"""

# Source rows: flags, device and version-stripped browser and OS names.
SOURCES_SQL = f"""
SELECT login_id, asn, is_attack_ip, is_account_takeover, device_type,
       regexp_replace(browser, '\\s\\d.*', '', 's') AS browser_name,
       regexp_replace(os, '\\s\\d.*', '', 's') AS os_name
FROM ({CLEAN_LOGINS_SQL}) l
"""

# Registry rows with the ASN parsed and text cleaned.
ASN_DETAILS_SQL = """
SELECT CASE WHEN regexp_full_match(trim(regexp_replace(nullif(trim(asn), ''), '^AS', '')), '[0-9]+')
            THEN TRY_CAST(trim(regexp_replace(nullif(trim(asn), ''), '^AS', '')) AS BIGINT) END AS asn,
       nullif(trim(name), '') AS name, nullif(trim(domain), '') AS domain
FROM asn_registry
"""

NAMED_ASN_SQL = f"SELECT * FROM ({ASN_DETAILS_SQL}) a WHERE name IS NOT NULL"

ENRICHED_SQL = f"""
SELECT s.login_id, s.asn, s.is_attack_ip, s.is_account_takeover, s.device_type,
       s.browser_name, s.os_name, a.name, a.domain
FROM ({SOURCES_SQL}) s LEFT JOIN ({NAMED_ASN_SQL}) a ON s.asn = a.asn
"""
