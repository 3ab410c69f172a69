"""Common table expressions for the DuckDB reference queries used in the tests.

Times are epoch milliseconds internally, and are converted to UTC timestamps in the final
``SELECT``.
"""

IS_OWN = "starts_with(adv_addr, '18:7a:93:') AND starts_with(sniffer_addr, 'b8:27:eb:')"


def floor_to_multiple(millis: str, interval: int | str) -> str:
    return f"({millis} - ({millis} % {interval} + {interval}) % {interval})"


def json_fields(table: str, json_col: str, *keys: str) -> str:
    """Build a subquery on ``table`` that adds ``doc`` and each key's last value as ``j_<key>``."""
    without_strings = rf"""regexp_replace({json_col}, '"(\\.|[^"\\])*"', '""', 'g')"""
    value_exprs = ", ".join(
        "list_reverse(json_extract(doc, '$.*'))"
        f"[list_position(list_reverse(json_keys(doc)), '{key}')] AS j_{key}"
        for key in keys
    )
    return rf"""(
        SELECT *, {value_exprs},
               list_filter({sorted(keys)}, lambda k: NOT list_contains(json_keys(doc), k)) AS absent
        FROM (
            SELECT *, CASE WHEN json_valid({json_col}) AND regexp_matches({json_col}, '^\s*[{{]')
                            AND NOT regexp_matches({without_strings}, '(?i)nan|inf|,\s*[}}\]]')
                           THEN {json_col} END AS doc
            FROM {table}))"""


def json_number(value: str) -> str:
    return f"""(CASE WHEN json_type({value}) = 'BOOLEAN' THEN ({value} ->> '$' = 'true')::DOUBLE
        WHEN regexp_matches({value} ->> '$', '[0-9]')
        THEN coalesce(try_cast({value} ->> '$' AS DOUBLE), 0) ELSE 0 END)"""


def json_text(value: str) -> str:
    return f"""(CASE WHEN json_type({value}) IN ('OBJECT', 'ARRAY') THEN ''
        ELSE coalesce({value} ->> '$', 'null') END)"""


def json_millis(value: str) -> str:
    millis = f"trunc({json_number(value)} * 1000)"
    return f"(CASE WHEN {millis} BETWEEN -62135596800000 AND 253402300799999 THEN {millis} END)"


def own(table: str) -> str:
    """Build the ``own`` CTE: rows from our own devices, with their window start ``w``."""
    return f"own AS (SELECT *, {floor_to_multiple('t', 10000)} AS w FROM {table} WHERE {IS_OWN})"


def winners(table: str, score_expr: str = "avg(rssi)", name: str = "winners") -> str:
    """Build a CTE of the best sniffer, its score and total readings per beacon and window ``w``."""
    return f"""{name} AS (
        SELECT adv_addr, w, sniffer_addr, {score_expr} AS score,
               sum(count(*)) OVER (PARTITION BY adv_addr, w)::BIGINT AS n_readings
        FROM {table} GROUP BY adv_addr, w, sniffer_addr
        QUALIFY row_number() OVER (PARTITION BY adv_addr, w ORDER BY score DESC, sniffer_addr) = 1
    )"""


_MESSAGE_KEYS = ("rssi", "adv_addr", "adv_constructor", "sniffer_addr", "datetime")

MESSAGES = f"""
parsed AS (
    SELECT *, {json_millis("j_datetime")}::BIGINT AS t, epoch_ms(publish_time) AS p,
           CASE WHEN doc IS NULL THEN 'malformed_json' WHEN len(absent) > 0 THEN 'missing_key'
                WHEN t IS NULL THEN 'bad_timestamp' END AS reason,
           trunc({json_number("j_rssi")})::INTEGER AS rssi,
           {json_text("j_adv_addr")} AS adv_addr,
           {json_text("j_adv_constructor")} AS adv_constructor,
           {json_text("j_sniffer_addr")} AS sniffer_addr
    FROM {json_fields("sniffer_messages", "payload", *_MESSAGE_KEYS)}),
decoded AS (SELECT * FROM parsed WHERE reason IS NULL)"""

ARCHIVE = """
archive AS (SELECT *, epoch_ms(event_time) AS t, epoch_ms(publish_time) AS p FROM readings)"""

OWN_READINGS = f"{ARCHIVE}, {own('archive')}"

IS_DISCARDED = "coalesce(t > p + 10000 OR p >= w + 20000, false)"

KEPT = f"kept AS (SELECT * FROM own WHERE NOT {IS_DISCARDED})"

LEGACY_MEDIAN = "CASE WHEN count(*) % 2 = 1 THEN max(rssi) / 2 ELSE median(rssi) END"

HISTORY = """
history AS (
    SELECT seq, adv_addr, sniffer_addr, epoch_ms(datetime) AS t FROM fix_history
    WHERE adv_addr IS NOT NULL AND sniffer_addr IS NOT NULL AND datetime IS NOT NULL)"""

FIXES = f"""{HISTORY},
fixes AS (SELECT adv_addr, t, arg_min(sniffer_addr, seq) AS sniffer_addr FROM history GROUP BY ALL)
"""

STEPS = f"""{FIXES},
steps AS (
    SELECT *, coalesce(t - lag(t) OVER track < 180000, false) AS joined,
           lag(sniffer_addr) OVER track AS from_sniffer
    FROM fixes WINDOW track AS (PARTITION BY adv_addr ORDER BY t))"""

STAYS = f"""{STEPS},
stays AS (
    SELECT adv_addr, sniffer_addr, min(t) AS first_t, max(t) AS last_t, count(*) AS n_fixes
    FROM (
        SELECT *, count(*) FILTER (NOT joined OR from_sniffer <> sniffer_addr)
                  OVER (PARTITION BY adv_addr ORDER BY t) AS stay
        FROM steps)
    GROUP BY adv_addr, sniffer_addr, stay)"""

LATEST = f"""{HISTORY},
latest AS (
    SELECT * FROM history
    QUALIFY row_number() OVER (PARTITION BY adv_addr ORDER BY t DESC, seq) = 1)"""

ACCEPTED = f"""{HISTORY},
accepted AS (
    SELECT *, lag(t) OVER track AS previous_t, lead(t) OVER track AS next_t,
           lag(sniffer_addr) OVER track AS from_sniffer
    FROM (
        SELECT * FROM history
        QUALIFY coalesce(t > max(t) OVER (PARTITION BY adv_addr ORDER BY seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
    WINDOW track AS (PARTITION BY adv_addr ORDER BY seq))"""

STORED = f"""
stored AS (
    SELECT store_key, store_value,
           CASE WHEN doc IS NOT NULL AND len(absent) = 0
                THEN {json_millis("j_datetime")}::BIGINT END AS t,
           CASE WHEN t IS NOT NULL THEN {json_text("j_sniffer_addr")} END AS sniffer_addr,
           CASE WHEN t IS NOT NULL THEN {json_text("j_adv_addr")} END AS adv_addr
    FROM {json_fields("position_store", "store_value", "sniffer_addr", "adv_addr", "datetime")})"""

STORE_VALUE = """printf('{"sniffer_addr": %s, "adv_addr": %s, "datetime": %.6f}',
    to_json(sniffer_addr), to_json(adv_addr), t / 1000)"""

USABLE_SAMPLES = """
usable AS (
    SELECT scan_id, sample.sniffer_addr, sample.rssi
    FROM (SELECT scan_id, unnest(samples) AS sample FROM survey_scans)
    WHERE sample.sniffer_addr IS NOT NULL AND sample.rssi BETWEEN -120 AND -1)"""

RANKINGS = f"""{OWN_READINGS},
rankings AS (
    SELECT adv_addr, w, sum(n)::BIGINT AS n_readings, list(score ORDER BY score DESC) AS scores,
           list(sniffer_addr ORDER BY score DESC, sniffer_addr) AS addrs
    FROM (SELECT adv_addr, w, sniffer_addr, avg(rssi) AS score, count(*) AS n FROM own GROUP BY ALL)
    GROUP BY adv_addr, w)"""

LOAN_COVERS_FIX = """l.adv_addr = f.adv_addr AND epoch_ms(l.valid_from) <= f.t
    AND (l.valid_to IS NULL OR f.t < epoch_ms(l.valid_to))"""
