"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each statement reads the raw input tables, registered as views under their
own names, and recomputes a job's result without any of this package's
parsing code.  The tests compare every job with its statement.  Shared steps
are kept as named fragments (common table expressions) so that each statement
reads like the rule it checks.
"""

from __future__ import annotations

# --- shared fragments -----------------------------------------------------

# A JSON string literal and objects nested up to six levels; enough to find
# where the request object ends when text follows it.
_JSON_STRING = r'"(?:[^"\\]|\\.)*"'


def _json_object(depth: int = 6) -> str:
    pattern = r'\{(?:[^{}"]|' + _JSON_STRING + r')*\}'
    for _ in range(depth):
        pattern = r'\{(?:[^{}"]|' + _JSON_STRING + "|" + pattern + r')*\}'
    return pattern


JSON_OBJECT = _json_object()


def _file_lines(table: str) -> str:
    return (
        f"SELECT try_strptime(regexp_extract(file_name, '\\.([0-9]{{10}})$', 1), '%Y%m%d%H') AS event_hour, "
        f"file_name, line FROM {table}"
    )


def _dim(expr: str) -> str:
    return f"CASE WHEN ({expr}) IS NULL OR ({expr}) = '' THEN 'unknown' ELSE ({expr}) END"


def _country(expr: str) -> str:
    return f"CASE WHEN upper({expr}) IS NULL OR upper({expr}) IN ('', 'UNKNOWN') THEN 'unknown' ELSE upper({expr}) END"


def _fields(expr: str, sep: str) -> str:
    """Field count with trailing empty fields not counted."""
    return f"len(string_split(regexp_replace({expr}, '{sep}+$', ''), '{sep}'))"


def _dotted(expr: str) -> str:
    parts = [f"TRY_CAST(split_part({expr}, '.', {i}) AS BIGINT)" for i in range(1, 5)]
    valid = " AND ".join(f"{p} <= 255" for p in parts)
    value = f"{parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]}"
    return f"CASE WHEN regexp_matches({expr}, '^[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+$') AND {valid} THEN {value} END"


def _integer_ip(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '^-?[0-9]+$') THEN "
        f"CAST((TRY_CAST({expr} AS HUGEINT) % 4294967296 + 4294967296) % 4294967296 AS BIGINT) END"
    )


def _param(expr: str, name: str) -> str:
    return f"regexp_extract_all({expr}, '(?:^|[?&/\\s]){name}=([^&\\s]*)', 1)[-1]"


def _value_after_eq(tok: str) -> str:
    return f"CASE WHEN strpos({tok}, '=') > 0 THEN substr({tok}, strpos({tok}, '=') + 1) END"


BLOCKS = f"""
blk_raw AS (
  SELECT string_split(line, chr(9)) AS p FROM cidr_list
),
blk_parsed AS (
  SELECT {_dotted("split_part(p[1], '/', 1)")} AS addr,
         TRY_CAST(split_part(p[1], '/', 2) AS INTEGER) AS plen,
         upper(p[2]) AS country
  FROM blk_raw
  WHERE len(p) = 2 AND regexp_matches(p[1], '^[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+/[0-9]+$') AND trim(p[2]) <> ''
),
blocks AS (
  SELECT (addr >> (32 - plen)) << (32 - plen) AS ip_start,
         ((addr >> (32 - plen)) << (32 - plen)) + (CAST(1 AS BIGINT) << (32 - plen)) - 1 AS ip_end,
         plen AS prefix_len, min(country) AS country
  FROM blk_parsed WHERE addr IS NOT NULL AND plen BETWEEN 0 AND 32
  GROUP BY ALL
)"""

PRODUCTS = """
products AS (SELECT app_key, min(app_product) AS app_product FROM app_products GROUP BY app_key)"""


def _geo(source: str, ip: str) -> str:
    """Longest-prefix country of every distinct address of ``source``."""
    return f"""
geo_{source} AS (
  SELECT a.ip, arg_max(b.country, b.prefix_len) AS country, max(b.prefix_len) AS prefix_len
  FROM (SELECT DISTINCT {ip} AS ip FROM {source} WHERE {ip} IS NOT NULL) a
  JOIN blocks b ON a.ip BETWEEN b.ip_start AND b.ip_end
  GROUP BY a.ip
)"""


GATEWAY = f"""
gw_lines AS ({_file_lines("gateway_log")}),
gw_classified AS (
  SELECT event_hour, file_name, line, string_split(line, chr(9)) AS f,
         {_fields("line", chr(9))} AS n
  FROM gw_lines WHERE event_hour IS NOT NULL
),
gw_decoded AS (
  SELECT *,
    CASE WHEN NOT contains(line, '/api/getADResource') THEN 'no_marker'
         WHEN n < 11 THEN 'field_count'
         WHEN regexp_matches(f[5], '%([^0-9A-Fa-f]|[0-9A-Fa-f]([^0-9A-Fa-f]|$)|$)') THEN 'bad_escape'
    END AS pre_reason,
    CASE WHEN contains(line, '/api/getADResource') AND n >= 11
              AND NOT regexp_matches(f[5], '%([^0-9A-Fa-f]|[0-9A-Fa-f]([^0-9A-Fa-f]|$)|$)')
         THEN try(url_decode(replace(f[5], '+', '%20'))) END AS dec
  FROM gw_classified
),
gw_json AS (
  SELECT *,
    CASE WHEN strpos(dec, 'req=') > 0 THEN regexp_extract(substr(dec, strpos(dec, 'req=') + 4), '^{JSON_OBJECT}') END AS obj
  FROM gw_decoded
),
gw_all AS (
  SELECT event_hour, file_name, line, f,
    coalesce(pre_reason, CASE WHEN obj IS NULL OR obj = '' OR NOT json_valid(obj) THEN 'bad_json' END) AS reason,
    obj
  FROM gw_json
),
gw_req AS (
  SELECT event_hour, f[1] AS ip, {_dotted("f[1]")} AS ip_long, f[6] AS status,
         {_dim("json_extract_string(obj, '$.app_key')")} AS app_key,
         {_dim("json_extract_string(obj, '$.obj_id')")} AS oid,
         {_dim("json_extract_string(obj, '$.sdk_version')")} AS sdk_version
  FROM gw_all WHERE reason IS NULL
),{_geo("gw_req", "ip_long")},
gateway_requests AS (
  SELECT r.event_hour, r.ip, r.status, r.app_key, r.oid, r.sdk_version, coalesce(g.country, 'unknown') AS country, r.ip_long,
         g.prefix_len AS geo_prefix_len
  FROM gw_req r LEFT JOIN geo_gw_req g ON r.ip_long = g.ip
)"""

SDK = f"""
sdk_lines AS ({_file_lines("sdk_log")}),
sdk_all AS (
  SELECT event_hour, file_name, line, string_split(line, chr(9)) AS f,
    CASE WHEN NOT contains(line, '"ttp":') THEN 'no_marker'
         WHEN {_fields("line", chr(9))} <> 6 THEN 'field_count' END AS pre_reason
  FROM sdk_lines WHERE event_hour IS NOT NULL
),
sdk_obj AS (
  SELECT *,
    CASE WHEN pre_reason IS NULL AND strpos(f[6], '{{') > 0
         THEN regexp_extract(substr(f[6], strpos(f[6], '{{')), '^{JSON_OBJECT}') END AS obj
  FROM sdk_all
),
sdk_classified AS (
  SELECT event_hour, file_name, line, f, obj,
    coalesce(pre_reason, CASE WHEN obj IS NULL OR obj = '' OR NOT json_valid(obj) THEN 'bad_json' END) AS reason
  FROM sdk_obj
),
sdk_distinct AS (
  SELECT DISTINCT event_hour, line, f, obj FROM sdk_classified WHERE reason IS NULL
),
sdk_raw AS (
  SELECT event_hour, {_dim("f[3]")} AS app_key, {_integer_ip("f[5]")} AS ip,
         json_extract_string(obj, '$.ttp') AS ttp,
         {_dim("json_extract_string(obj, '$.oid')")} AS oid,
         {_dim("json_extract_string(obj, '$.extra.sdk_version')")} AS sdk_version,
         CASE json_extract_string(obj, '$.extra.userhavesee') WHEN 'true' THEN true WHEN 'false' THEN false END AS seen,
         CASE WHEN regexp_matches(json_extract_string(obj, '$.extra.durationTime'), '^[+-]?[0-9]+$')
              THEN TRY_CAST(json_extract_string(obj, '$.extra.durationTime') AS BIGINT) END AS duration
  FROM sdk_distinct
),{_geo("sdk_raw", "ip")},
sdk_events AS (
  SELECT r.event_hour, r.app_key, r.ip, coalesce(g.country, 'unknown') AS country, r.ttp, r.oid, r.sdk_version,
         r.seen, r.duration, g.prefix_len AS geo_prefix_len
  FROM sdk_raw r LEFT JOIN geo_sdk_raw g ON r.ip = g.ip
),
sdk_ind AS (
  SELECT event_hour, app_key, country, oid, sdk_version,
    CASE ttp WHEN 'AD_GETADRESOURCE=true' THEN 'request_success' WHEN 'AD_GETADRESOURCE=false' THEN 'request_fail'
             ELSE ttp END AS event,
    CASE WHEN ttp = 'show_image' AND seen IS NOT NULL AND duration IS NOT NULL AND seen THEN 1 ELSE 0 END AS seen_count,
    CASE WHEN ttp = 'show_image' AND seen IS NOT NULL AND duration IS NOT NULL AND seen THEN duration ELSE 0 END AS seen_duration,
    CASE WHEN ttp = 'show_image' AND seen IS NOT NULL AND duration IS NOT NULL AND NOT seen THEN 1 ELSE 0 END AS unseen_count,
    CASE WHEN ttp = 'show_image' AND seen IS NOT NULL AND duration IS NOT NULL AND NOT seen THEN duration ELSE 0 END AS unseen_duration
  FROM sdk_events
  WHERE ttp IN ('AD_GETADRESOURCE=true', 'AD_GETADRESOURCE=false', 'show', 'click', 'install', 'show_image')
)"""

LATENCY = f"""
lat_lines AS ({_file_lines("latency_log")}),
lat_marked AS (
  SELECT event_hour, file_name, line,
    CASE WHEN NOT (contains(line, '#go$') AND contains(line, ' $go#') AND contains(line, 'sdkversion')
                   AND contains(line, 'country') AND contains(line, 'appkey') AND contains(line, 'getadresource')
                   AND contains(line, 'time')) THEN 'no_marker' END AS pre_reason,
    replace(replace(line, '#go$ ', ''), ' $go#', '') AS text
  FROM lat_lines WHERE event_hour IS NOT NULL
),
lat_tokens AS (
  SELECT *, string_split(replace(text, '= ', '='), ' ') AS t FROM lat_marked
),
lat_classified AS (
  SELECT event_hour, file_name, line, text, t,
    coalesce(pre_reason,
      CASE WHEN len(t) < 7 THEN 'field_count'
           WHEN TRY_CAST({_value_after_eq("t[2]")} AS DOUBLE) IS NULL
                OR NOT isfinite(TRY_CAST({_value_after_eq("t[2]")} AS DOUBLE)) THEN 'bad_number' END) AS reason
  FROM lat_tokens
),
latency_samples AS (
  SELECT event_hour,
         TRY_CAST({_value_after_eq("t[2]")} AS DOUBLE) AS request_time,
         {_country(_value_after_eq("t[3]"))} AS country,
         {_dim(_value_after_eq("t[4]"))} AS oid,
         {_dim(_value_after_eq("t[5]"))} AS app_key,
         {_dim(_value_after_eq("t[7]"))} AS sdk_version
  FROM (SELECT DISTINCT event_hour, text, t FROM lat_classified WHERE reason IS NULL)
)"""


def _unlabel(tok: str, label: str) -> str:
    return f"CASE WHEN starts_with({tok}, '{label}') THEN substr({tok}, {len(label) + 1}) ELSE {tok} END"


SERVER = f"""
srv_lines AS ({_file_lines("server_log")}),
srv_all AS (
  SELECT event_hour, file_name, line, string_split(line, ' ') AS t,
    CASE WHEN starts_with(regexp_extract(file_name, '[^/]*$'), 'show') THEN 'show'
         WHEN starts_with(regexp_extract(file_name, '[^/]*$'), 'click') THEN 'click' END AS kind,
    CASE WHEN {_fields("line", " ")} <> 5 THEN 'field_count' END AS reason
  FROM srv_lines WHERE event_hour IS NOT NULL
),
srv_classified AS (SELECT * FROM srv_all WHERE kind IS NOT NULL),
server_events AS (
  SELECT event_hour, kind,
    {_country(_unlabel("t[1]", "country"))} AS country,
    {_dim(_unlabel("t[2]", "oid"))} AS oid,
    {_dim(_unlabel("t[3]", "app_key"))} AS app_key,
    {_dim(_unlabel("t[4]", "sdk_ver"))} AS sdk_version,
    t[5] AS device_id
  FROM srv_classified WHERE reason IS NULL
)"""

CALLBACKS = f"""
callbacks AS (
  SELECT date_trunc('hour', CAST(create_date AS TIMESTAMP)) AS event_hour, callback_id,
         {_dim("app_key")} AS app_key, {_dim("sdk_ver")} AS sdk_version, {_dim("oid")} AS oid,
         {_country("country")} AS country, payout
  FROM install_callbacks WHERE create_date IS NOT NULL
)"""

KEY = "event_hour, app_product, sdk_version, oid, country"

MEASURES = f"""
gw_counts AS (
  SELECT r.event_hour, coalesce(p.app_product, 'unknown') AS app_product, r.sdk_version, r.oid, r.country,
         CAST(count(*) FILTER (WHERE r.status = '200') AS BIGINT) AS nginx_request_success,
         CAST(count(*) FILTER (WHERE r.status IS DISTINCT FROM '200') AS BIGINT) AS nginx_request_fail
  FROM gateway_requests r LEFT JOIN products p USING (app_key)
  GROUP BY ALL
),
active AS (SELECT DISTINCT event_hour, oid FROM gateway_requests),
sdk_agg AS (
  SELECT i.event_hour, coalesce(p.app_product, 'unknown') AS app_product, i.sdk_version, i.oid, i.country,
    CAST(count(*) FILTER (WHERE event = 'request_success') AS BIGINT) AS sdk_request_success,
    CAST(count(*) FILTER (WHERE event = 'request_fail') AS BIGINT) AS sdk_request_fail,
    CAST(count(*) FILTER (WHERE event = 'show') AS BIGINT) AS sdk_show,
    CAST(count(*) FILTER (WHERE event = 'click') AS BIGINT) AS sdk_click,
    CAST(count(*) FILTER (WHERE event = 'install') AS BIGINT) AS sdk_install,
    CAST(sum(seen_count) AS BIGINT) AS sdk_show_count_success,
    CAST(sum(unseen_count) AS BIGINT) AS sdk_show_count_fail,
    coalesce(CAST(sum(seen_duration) AS DOUBLE) / NULLIF(sum(seen_count), 0), 0.0) AS sdk_show_time_success_avg,
    coalesce(CAST(sum(unseen_duration) AS DOUBLE) / NULLIF(sum(unseen_count), 0), 0.0) AS sdk_show_time_fail_avg
  FROM sdk_ind i LEFT JOIN products p USING (app_key)
  WHERE EXISTS (SELECT 1 FROM active a WHERE a.event_hour = i.event_hour AND a.oid = i.oid)
  GROUP BY ALL
),
lat_agg AS (
  SELECT s.event_hour, coalesce(p.app_product, 'unknown') AS app_product, s.sdk_version, s.oid, s.country,
         max(request_time) AS go_request_maxtime, min(request_time) AS go_request_mintime,
         avg(request_time) AS go_request_avgtime
  FROM latency_samples s LEFT JOIN products p USING (app_key)
  WHERE EXISTS (SELECT 1 FROM active a WHERE a.event_hour = s.event_hour AND a.oid = s.oid)
  GROUP BY ALL
),
cb_remapped AS (
  SELECT c.event_hour, coalesce(p.app_product, 'unknown') AS app_product, c.sdk_version,
         CASE WHEN EXISTS (SELECT 1 FROM active a WHERE a.event_hour = c.event_hour AND a.oid = c.oid) THEN c.oid ELSE 'unknown' END AS oid,
         c.country, c.payout
  FROM callbacks c LEFT JOIN products p USING (app_key)
),
cb_agg AS (
  SELECT {KEY}, CAST(count(*) AS BIGINT) AS callback_install,
         CAST(coalesce(sum(payout), 0) AS DECIMAL(28,6)) AS callback_revenue
  FROM cb_remapped GROUP BY ALL
),
srv_agg AS (
  SELECT e.event_hour, coalesce(p.app_product, 'unknown') AS app_product, e.sdk_version, e.oid, e.country,
    CAST(count(*) FILTER (WHERE kind = 'show') AS BIGINT) AS server_show,
    CAST(count(DISTINCT device_id) FILTER (WHERE kind = 'show') AS BIGINT) AS server_show_user,
    CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS server_click,
    CAST(count(DISTINCT device_id) FILTER (WHERE kind = 'click') AS BIGINT) AS server_click_user
  FROM server_events e LEFT JOIN products p USING (app_key)
  GROUP BY ALL
),
report_keys AS (
  SELECT {KEY} FROM gw_counts UNION SELECT {KEY} FROM sdk_agg UNION SELECT {KEY} FROM lat_agg
  UNION SELECT {KEY} FROM cb_agg UNION SELECT {KEY} FROM srv_agg
),
report AS (
  SELECT k.event_hour, k.app_product, k.sdk_version, k.oid, k.country,
    coalesce(g.nginx_request_success, 0) AS nginx_request_success,
    coalesce(g.nginx_request_fail, 0) AS nginx_request_fail,
    coalesce(s.sdk_request_success, 0) AS sdk_request_success,
    coalesce(s.sdk_request_fail, 0) AS sdk_request_fail,
    coalesce(s.sdk_show, 0) AS sdk_show,
    coalesce(s.sdk_click, 0) AS sdk_click,
    coalesce(s.sdk_install, 0) AS sdk_install,
    coalesce(s.sdk_show_count_success, 0) AS sdk_show_count_success,
    coalesce(s.sdk_show_count_fail, 0) AS sdk_show_count_fail,
    coalesce(s.sdk_show_time_success_avg, 0.0) AS sdk_show_time_success_avg,
    coalesce(s.sdk_show_time_fail_avg, 0.0) AS sdk_show_time_fail_avg,
    coalesce(l.go_request_maxtime, 0.0) AS go_request_maxtime,
    coalesce(l.go_request_mintime, 0.0) AS go_request_mintime,
    coalesce(l.go_request_avgtime, 0.0) AS go_request_avgtime,
    coalesce(c.callback_install, 0) AS callback_install,
    coalesce(c.callback_revenue, CAST(0 AS DECIMAL(28,6))) AS callback_revenue,
    coalesce(v.server_show, 0) AS server_show,
    coalesce(v.server_show_user, 0) AS server_show_user,
    coalesce(v.server_click, 0) AS server_click,
    coalesce(v.server_click_user, 0) AS server_click_user
  FROM report_keys k
  LEFT JOIN gw_counts g USING (event_hour, app_product, sdk_version, oid, country)
  LEFT JOIN sdk_agg s USING (event_hour, app_product, sdk_version, oid, country)
  LEFT JOIN lat_agg l USING (event_hour, app_product, sdk_version, oid, country)
  LEFT JOIN cb_agg c USING (event_hour, app_product, sdk_version, oid, country)
  LEFT JOIN srv_agg v USING (event_hour, app_product, sdk_version, oid, country)
)"""

ALL_FEEDS = f"WITH {BLOCKS},{PRODUCTS},{GATEWAY},{SDK},{LATENCY},{SERVER},{CALLBACKS},{MEASURES}"

DEVICES = f"""
dev_lines AS (SELECT string_split(line, chr(9)) AS f FROM device_snapshot WHERE len(string_split(line, chr(9))) >= 16),
dev_raw AS (
  SELECT f[1] AS device_id, {_country("f[7]")} AS declared_country, {_dim("f[11]")} AS language,
         {_param("f[16]", "ip")} AS ip
  FROM dev_lines
),
dev_ip AS (SELECT *, {_dotted("ip")} AS ip_long FROM dev_raw),{_geo("dev_ip", "ip_long")},
audit AS (
  SELECT d.device_id, d.declared_country, d.ip, coalesce(g.country, 'unknown') AS ip_country, d.language
  FROM dev_ip d LEFT JOIN geo_dev_ip g ON d.ip_long = g.ip
)"""

AUDIT = f"WITH {BLOCKS},{DEVICES}"

TRACKING = f"""
trk_lines AS ({_file_lines("tracking_log")}),
tracking AS (
  SELECT event_hour,
         CASE WHEN contains(line, ' /click/') THEN 'click' ELSE 'show' END AS kind,
         {_param("line", "app_key")} AS app_key, {_param("line", "oid")} AS oid,
         {_param("line", "strategy_name")} AS strategy_name, {_param("line", "sdk_ver")} AS sdk_version
  FROM trk_lines WHERE event_hour IS NOT NULL AND (contains(line, ' /click/') OR contains(line, ' /show/'))
)"""


HITS = f"""
hits AS (
  SELECT event_hour, CASE WHEN contains(line, ' /click/') THEN 'click' ELSE 'show' END AS kind,
         {_dim(_param("line", "app_key"))} AS app_key, {_dim(_param("line", "oid"))} AS oid,
         {_dim(_param("line", "strategy_name"))} AS strategy_name,
         lower({_param("line", "gaid")}) AS gaid,
         try_strptime(regexp_extract(line, '\\[([0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}) [+]0000\\]', 1),
                      '%d/%b/%Y:%H:%M:%S') AS hit_time
  FROM ({_file_lines("tracking_log")})
  WHERE event_hour IS NOT NULL AND (contains(line, ' /click/') OR contains(line, ' /show/'))
),
installed AS (
  SELECT c.callback_id, c.payout, CAST(d.install_time AS TIMESTAMP) AS install_time, lower(d.gaid) AS gaid
  FROM install_callbacks c LEFT JOIN install_details d USING (callback_id)
),
credited AS (
  SELECT i.callback_id, h.hit_time, h.app_key, h.oid, h.strategy_name
  FROM installed i JOIN hits h ON h.gaid = i.gaid AND h.gaid <> '' AND h.kind = 'click'
    AND h.hit_time BETWEEN i.install_time - INTERVAL 24 HOUR AND i.install_time
  QUALIFY row_number() OVER (PARTITION BY i.callback_id ORDER BY h.hit_time DESC, h.app_key, h.oid, h.strategy_name) = 1
)"""

REPORT_VALUES = """nginx_request_success, nginx_request_fail, sdk_request_success, sdk_request_fail, sdk_show, sdk_click, sdk_install,
  sdk_show_count_success, sdk_show_count_fail, sdk_show_time_success_avg, sdk_show_time_fail_avg, go_request_maxtime,
  go_request_mintime, go_request_avgtime, callback_install, callback_revenue"""

# The rows of each publish, a repeated key once, with the place of the publish among those of its hour.
PUBLISHES = """
publishes AS (
  SELECT * REPLACE (CAST(event_hour AS TIMESTAMP) AS event_hour, CAST(published_at AS TIMESTAMP) AS published_at),
         dense_rank() OVER (PARTITION BY event_hour ORDER BY published_at DESC) AS age
  FROM (SELECT * FROM report_versions
        QUALIFY row_number() OVER (PARTITION BY event_hour, published_at, app_product, sdk_version, oid, country ORDER BY row_id DESC) = 1)
)"""


def _day_sums(columns: str, group: str, where: str = "") -> str:
    return f"SELECT CAST(event_hour AS DATE) AS day, {group}, {columns} FROM report {where} GROUP BY ALL"


# --- statements -------------------------------------------------------------

SCAN_HOURLY_LOGS_SQL = f"SELECT * FROM ({_file_lines('sdk_log')}) WHERE event_hour IS NOT NULL"

GATEWAY_REQUESTS_SQL = (
    f"WITH {BLOCKS},{GATEWAY} SELECT event_hour, ip, status, app_key, oid, sdk_version, country FROM gateway_requests"
)

SDK_EVENTS_SQL = (
    f"WITH {BLOCKS},{SDK} SELECT event_hour, app_key, ip, country, ttp, oid, sdk_version, seen, duration FROM sdk_events"
)

SDK_EVENT_INDICATORS_SQL = f"WITH {BLOCKS},{SDK} SELECT * FROM sdk_ind"

LATENCY_SAMPLES_SQL = f"WITH {LATENCY} SELECT * FROM latency_samples"

SERVER_EVENTS_SQL = f"WITH {SERVER} SELECT * FROM server_events"

CALLBACKS_IN_HOURS_SQL = f"WITH {CALLBACKS} SELECT * FROM callbacks"

GATEWAY_REQUEST_COUNTS_SQL = f"{ALL_FEEDS} SELECT * FROM gw_counts"

ACTIVE_PLACEMENTS_SQL = f"{ALL_FEEDS} SELECT * FROM active"

SDK_FUNNEL_COUNTS_SQL = (
    f"{ALL_FEEDS} SELECT {KEY}, sdk_request_success, sdk_request_fail, sdk_show, sdk_click, sdk_install FROM sdk_agg"
)

VIEWABILITY_STATS_SQL = (
    f"{ALL_FEEDS} SELECT {KEY}, sdk_show_count_success, sdk_show_count_fail, sdk_show_time_success_avg, "
    "sdk_show_time_fail_avg FROM sdk_agg"
)

LATENCY_STATS_SQL = f"{ALL_FEEDS} SELECT * FROM lat_agg"

CALLBACK_REVENUE_SQL = f"{ALL_FEEDS} SELECT * FROM cb_agg"

SERVER_REACH_SQL = f"{ALL_FEEDS} SELECT * FROM srv_agg"

HOURLY_AD_REPORT_SQL = f"{ALL_FEEDS} SELECT * FROM report"

UPSERTED_REPORT_SQL = f"""{ALL_FEEDS}
SELECT CAST(event_hour AS DATE) AS report_date, CAST(hour(event_hour) AS INTEGER) AS hour, app_product, sdk_version,
       oid, country, nginx_request_success, nginx_request_fail, sdk_request_success, sdk_request_fail, sdk_show,
       sdk_click, sdk_install, sdk_show_count_success, sdk_show_count_fail, sdk_show_time_success_avg,
       sdk_show_time_fail_avg, go_request_maxtime, go_request_mintime, go_request_avgtime, callback_install,
       callback_revenue
FROM report"""

WAREHOUSE_ROWS_SQL = f"""{ALL_FEEDS}
SELECT r.sdk_version, r.oid, r.country, r.sdk_request_success, r.sdk_request_fail, r.nginx_request_success,
       r.nginx_request_fail, r.sdk_show, r.sdk_show_count_success, r.sdk_show_count_fail, r.server_show,
       r.server_show_user, r.sdk_click, r.server_click, r.server_click_user, r.sdk_install, r.callback_install,
       r.callback_revenue, k.app_key, CAST(strftime(r.event_hour, '%Y%m%d') AS INTEGER) AS cdate,
       CAST(hour(r.event_hour) AS INTEGER) AS hour
FROM report r JOIN (SELECT app_product, min(app_key) AS app_key FROM app_products GROUP BY app_product) k
  USING (app_product)"""

CIDR_RANGES_SQL = f"WITH {BLOCKS} SELECT ip_start, ip_end, prefix_len, country FROM blocks"

DISJOINT_GEO_RANGES_SQL = f"""WITH {BLOCKS},
cuts AS (
  SELECT DISTINCT c FROM (SELECT ip_start AS c FROM blocks UNION ALL SELECT ip_end + 1 FROM blocks)
  WHERE c < 4294967296
),
segs AS (SELECT c AS s, lead(c) OVER (ORDER BY c) - 1 AS e FROM cuts),
seg_country AS (
  SELECT s.s, s.e, arg_max(b.country, b.prefix_len) AS country
  FROM segs s JOIN blocks b ON s.s BETWEEN b.ip_start AND b.ip_end
  WHERE s.e IS NOT NULL
  GROUP BY s.s, s.e
),
flagged AS (
  SELECT *, CASE WHEN lag(e) OVER (ORDER BY s) = s - 1 AND lag(country) OVER (ORDER BY s) = country
                 THEN 0 ELSE 1 END AS opens
  FROM seg_country
),
grouped AS (SELECT *, sum(opens) OVER (ORDER BY s) AS g FROM flagged)
SELECT min(s) AS range_start, max(e) AS range_end, any_value(country) AS country FROM grouped GROUP BY g"""

IP_ADDRESS_FORMS_SQL = f"""WITH texts AS (
  SELECT DISTINCT 'gateway' AS source, split_part(line, chr(9), 1) AS ip_text FROM gateway_log
  UNION
  SELECT DISTINCT 'sdk', string_split(line, chr(9))[5] FROM sdk_log WHERE len(string_split(line, chr(9))) >= 5
),
forms AS (SELECT source, ip_text, coalesce({_dotted("ip_text")}, {_integer_ip("ip_text")}) AS ip_long FROM texts)
SELECT source, ip_text, ip_long,
  CASE WHEN ip_long IS NOT NULL THEN concat_ws('.', ip_long >> 24, (ip_long >> 16) & 255, (ip_long >> 8) & 255, ip_long & 255) END
    AS ip_dotted
FROM forms"""

IP_COUNTRY_LOOKUP_SQL = f"""WITH {BLOCKS},
texts AS (
  SELECT split_part(line, chr(9), 1) AS ip_text FROM gateway_log
  UNION SELECT string_split(line, chr(9))[5] FROM sdk_log WHERE len(string_split(line, chr(9))) >= 5
),
addrs AS (SELECT DISTINCT coalesce({_dotted("ip_text")}, {_integer_ip("ip_text")}) AS ip_long FROM texts),{_geo("addrs", "ip_long")}
SELECT a.ip_long, coalesce(g.country, 'unknown') AS country, g.prefix_len
FROM addrs a LEFT JOIN geo_addrs g ON a.ip_long = g.ip WHERE a.ip_long IS NOT NULL"""

COUNTRY_AUDIT_SQL = f"{AUDIT} SELECT device_id, declared_country, ip, ip_country FROM audit"

MATCHING_COUNTRY_ROWS_SQL = (
    f"{AUDIT} SELECT device_id, declared_country, ip, ip_country FROM audit "
    "WHERE declared_country <> 'unknown' AND declared_country = ip_country"
)

COUNTRY_MATCH_RATE_SQL = f"""{AUDIT}
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE declared_country <> 'unknown' AND declared_country = ip_country) AS BIGINT) AS matches,
       count(*) FILTER (WHERE declared_country <> 'unknown' AND declared_country = ip_country) / NULLIF(count(*), 0)
         AS match_rate
FROM audit"""

DECLARED_VS_IP_COUNTRY_SQL = f"""{AUDIT}
SELECT declared_country, ip_country, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT device_id) AS BIGINT) AS devices
FROM audit GROUP BY ALL"""

LANGUAGE_SHARE_BY_COUNTRY_SQL = f"""{AUDIT},
per_lang AS (SELECT ip_country, language, count(DISTINCT device_id) AS devices FROM audit GROUP BY ALL),
per_country AS (SELECT ip_country, count(DISTINCT device_id) AS n FROM audit GROUP BY ALL)
SELECT l.ip_country, l.language, CAST(l.devices AS BIGINT) AS devices, l.devices / c.n AS share
FROM per_lang l JOIN per_country c USING (ip_country)"""

AUDIENCE_MIX_SQL = f"""{AUDIT},
vals AS (
  SELECT 'country' AS dimension, ip_country AS value, device_id FROM audit
  UNION ALL SELECT 'language', language, device_id FROM audit
),
counts AS (SELECT dimension, value, count(DISTINCT device_id) AS devices FROM vals GROUP BY ALL),
total AS (SELECT count(DISTINCT device_id) AS n FROM audit)
SELECT dimension, value, CAST(devices AS BIGINT) AS devices, devices / (SELECT n FROM total) AS share,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY devices / (SELECT n FROM total), value COLLATE "C") AS INTEGER)
         AS position
FROM counts"""

TRACKING_EVENTS_SQL = f"WITH {TRACKING} SELECT * FROM tracking"

TRACKING_MIX_SQL = f"""WITH {TRACKING},
pairs AS (
  SELECT kind, 'app_key' AS dimension, {_dim("app_key")} AS value FROM tracking
  UNION ALL SELECT kind, 'sdk_version', {_dim("sdk_version")} FROM tracking
),
counts AS (SELECT kind, dimension, value, count(*) AS events FROM pairs GROUP BY ALL),
shared AS (SELECT *, events / sum(events) OVER (PARTITION BY kind, dimension) AS share FROM counts)
SELECT kind, dimension, value, CAST(events AS BIGINT) AS events, share,
       CAST(row_number() OVER (PARTITION BY kind, dimension ORDER BY share, value COLLATE "C") AS INTEGER) AS position
FROM shared"""

STRATEGY_CTR_SQL = f"""WITH {TRACKING}
SELECT {_dim("app_key")} AS app_key, {_dim("strategy_name")} AS strategy_name,
       CAST(count(*) FILTER (WHERE kind = 'show') AS BIGINT) AS shows,
       CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS clicks,
       count(*) FILTER (WHERE kind = 'click') / NULLIF(count(*) FILTER (WHERE kind = 'show'), 0) AS ctr
FROM tracking GROUP BY ALL"""

REQUEST_IDENTIFIERS_SQL = (
    f"SELECT file_name, {_param('line', 'gaid')} AS gaid, {_param('line', 'aid')} AS aid FROM index_log"
)

IDENTIFIER_COVERAGE_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS lines,
  count(*) FILTER (WHERE {_param('line', 'gaid')} <> '') / NULLIF(count(*), 0) AS gaid_fill,
  count(*) FILTER (WHERE {_param('line', 'aid')} <> '') / NULLIF(count(*), 0) AS aid_fill
FROM index_log"""

SCAN_AD_FACTS_SQL = "SELECT id, day, hour, ad_id, oid, app_key, impressions, clicks, installs FROM ad_data_hourly"

AD_DAILY_TOTALS_SQL = """SELECT ad_id, day, CAST(sum(impressions) AS BIGINT) AS impressions,
  CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(installs) AS BIGINT) AS installs, CAST(count(*) AS BIGINT) AS fact_rows
FROM ad_data_hourly GROUP BY ALL"""

SINGLE_AD_REPORT_SQL = """SELECT day, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions,
  CAST(sum(installs) AS BIGINT) AS installs
FROM ad_data_hourly WHERE ad_id = 2710000417 GROUP BY ALL"""

PLACEMENT_REPORT_SQL = f"""WITH {PRODUCTS},
sums AS (
  SELECT day, oid, app_key, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
         CAST(sum(installs) AS BIGINT) AS installs
  FROM ad_data_hourly GROUP BY ALL
)
SELECT s.day, s.oid, s.app_key, coalesce(p.app_product, 'unknown') AS app_product, s.impressions, s.clicks, s.installs,
       s.installs / NULLIF(s.clicks, 0) AS conversion
FROM sums s LEFT JOIN products p USING (app_key)"""

LABELED_PLACEMENT_REPORT_SQL = f"""WITH {PRODUCTS},
sums AS (
  SELECT day, oid, app_key, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
         CAST(sum(installs) AS BIGINT) AS installs
  FROM ad_data_hourly GROUP BY ALL
),
labels AS (SELECT oid, min(placement_label) AS placement_label FROM placement_labels GROUP BY oid)
SELECT s.day, s.oid, coalesce(l.placement_label, s.oid) AS placement_label, s.app_key,
       coalesce(p.app_product, 'unknown') AS app_product, s.impressions, s.clicks, s.installs,
       s.installs / NULLIF(s.clicks, 0) AS conversion
FROM sums s LEFT JOIN products p USING (app_key) LEFT JOIN labels l USING (oid)"""

AD_FACTS_RELOAD_CHECK_SQL = """SELECT day, hour, ad_id, oid, app_key, impressions, clicks, installs,
  CAST(count(*) AS BIGINT) AS copies, min(id) AS first_id
FROM ad_data_hourly GROUP BY ALL HAVING count(*) >= 2"""

CALLBACK_REDELIVERY_CHECK_SQL = """SELECT app_key, sdk_ver, oid, country, payout, CAST(create_date AS TIMESTAMP) AS create_date,
  CAST(count(*) AS BIGINT) AS copies, min(callback_id) AS first_callback_id
FROM install_callbacks GROUP BY ALL HAVING count(*) >= 2"""

REJECTED_LINES_SQL = f"""WITH {GATEWAY},{SDK},{LATENCY},{SERVER}
SELECT 'gateway' AS feed, event_hour, file_name, line, reason FROM gw_all WHERE reason IS NOT NULL
UNION ALL SELECT 'sdk', event_hour, file_name, line, reason FROM sdk_classified WHERE reason IS NOT NULL
UNION ALL SELECT 'latency', event_hour, file_name, line, reason FROM lat_classified WHERE reason IS NOT NULL
UNION ALL SELECT 'server', event_hour, file_name, line, reason FROM srv_classified WHERE reason IS NOT NULL"""

DEDUPE_HOURLY_LINES_SQL = f"""WITH
sdk_lines AS ({_file_lines("sdk_log")}),
lat_lines AS ({_file_lines("latency_log")})
SELECT 'sdk' AS feed, event_hour, line AS text, CAST(count(*) AS BIGINT) AS copies
FROM sdk_lines WHERE event_hour IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'latency', event_hour, replace(replace(line, '#go$ ', ''), ' $go#', ''), CAST(count(*) AS BIGINT)
FROM lat_lines WHERE event_hour IS NOT NULL GROUP BY ALL"""

FEED_HEALTH_BY_HOUR_SQL = f"""WITH {BLOCKS},{GATEWAY},{SDK},{LATENCY},{SERVER},
health AS (
  SELECT 'gateway' AS feed, event_hour, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS parsed,
         0 AS repeats_removed, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
  FROM gw_all GROUP BY ALL
  UNION ALL
  SELECT 'sdk', event_hour, count(*), count(DISTINCT line) FILTER (WHERE reason IS NULL),
         count(*) FILTER (WHERE reason IS NULL) - count(DISTINCT line) FILTER (WHERE reason IS NULL),
         count(*) FILTER (WHERE reason IS NOT NULL)
  FROM sdk_classified GROUP BY ALL
  UNION ALL
  SELECT 'latency', event_hour, count(*), count(DISTINCT text) FILTER (WHERE reason IS NULL),
         count(*) FILTER (WHERE reason IS NULL) - count(DISTINCT text) FILTER (WHERE reason IS NULL),
         count(*) FILTER (WHERE reason IS NOT NULL)
  FROM lat_classified GROUP BY ALL
  UNION ALL
  SELECT 'server', event_hour, count(*), count(*) FILTER (WHERE reason IS NULL), 0,
         count(*) FILTER (WHERE reason IS NOT NULL)
  FROM srv_classified GROUP BY ALL
)
SELECT feed, event_hour, CAST(lines AS BIGINT) AS lines, CAST(parsed AS BIGINT) AS parsed,
       CAST(repeats_removed AS BIGINT) AS repeats_removed, CAST(rejected AS BIGINT) AS rejected
FROM health"""

LATE_LINE_AUDIT_SQL = f"""WITH
gw AS ({_file_lines("gateway_log")}),
sd AS ({_file_lines("sdk_log")}),
tr AS ({_file_lines("tracking_log")}),
timed AS (
  SELECT 'gateway' AS feed, event_hour,
         CASE WHEN regexp_matches(split_part(line, chr(9), 4), '^\\[[^\\]]*\\]$')
              THEN try_strptime(regexp_extract(split_part(line, chr(9), 4), '\\[([^\\]]*)\\]', 1), '%d/%b/%Y:%H:%M:%S %z') END AS t
  FROM gw WHERE event_hour IS NOT NULL
  UNION ALL
  SELECT 'sdk', event_hour, CAST(try_strptime(string_split(line, chr(9))[2], '%Y-%m-%d %H:%M:%S.%f') AS TIMESTAMPTZ)
  FROM sd WHERE event_hour IS NOT NULL
  UNION ALL
  SELECT 'tracking', event_hour,
         try_strptime(regexp_extract(line, '\\[([0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}})\\]', 1),
                      '%d/%b/%Y:%H:%M:%S %z')
  FROM tr WHERE event_hour IS NOT NULL
),
lags AS (
  SELECT feed, event_hour,
         CAST(date_diff('hour', date_trunc('hour', CAST(t AS TIMESTAMP)), event_hour) AS INTEGER) AS lag
  FROM timed WHERE t IS NOT NULL
)
SELECT feed, event_hour, CAST(count(*) AS BIGINT) AS timed_lines, CAST(count(*) FILTER (WHERE lag > 0) AS BIGINT) AS late_lines,
       CAST(coalesce(max(lag) FILTER (WHERE lag > 0), 0) AS INTEGER) AS max_lag_hours
FROM lags GROUP BY ALL"""

FEED_ARRIVAL_COMPLETENESS_SQL = f"""WITH {CALLBACKS},
tagged AS (
  SELECT event_hour, 'g' AS f FROM ({_file_lines("gateway_log")}) WHERE event_hour IS NOT NULL
  UNION ALL SELECT event_hour, 's' FROM ({_file_lines("sdk_log")}) WHERE event_hour IS NOT NULL
  UNION ALL SELECT event_hour, 'l' FROM ({_file_lines("latency_log")}) WHERE event_hour IS NOT NULL
  UNION ALL SELECT event_hour, 'v' FROM ({_file_lines("server_log")}) WHERE event_hour IS NOT NULL
  UNION ALL SELECT event_hour, 'c' FROM callbacks
),
counts AS (
  SELECT event_hour,
    CAST(count(*) FILTER (WHERE f = 'g') AS BIGINT) AS gateway_lines,
    CAST(count(*) FILTER (WHERE f = 's') AS BIGINT) AS sdk_lines,
    CAST(count(*) FILTER (WHERE f = 'l') AS BIGINT) AS latency_lines,
    CAST(count(*) FILTER (WHERE f = 'v') AS BIGINT) AS server_lines,
    CAST(count(*) FILTER (WHERE f = 'c') AS BIGINT) AS callbacks
  FROM tagged GROUP BY ALL
)
SELECT *, gateway_lines > 0 AND sdk_lines > 0 AND latency_lines > 0 AND server_lines > 0 AND callbacks > 0 AS complete
FROM counts"""

GATEWAY_SDK_RECONCILIATION_SQL = f"""WITH {BLOCKS},{GATEWAY},{SDK},
g AS (SELECT event_hour, oid, count(*) AS n, count(*) FILTER (WHERE status = '200') AS ok FROM gateway_requests GROUP BY ALL),
s AS (SELECT event_hour, oid, count(*) AS n FROM sdk_ind WHERE event IN ('request_success', 'request_fail') GROUP BY ALL),
k AS (SELECT event_hour, oid FROM g UNION SELECT event_hour, oid FROM s)
SELECT k.event_hour, k.oid, CAST(coalesce(g.n, 0) AS BIGINT) AS gateway_requests,
       CAST(coalesce(g.ok, 0) AS BIGINT) AS gateway_success, CAST(coalesce(s.n, 0) AS BIGINT) AS sdk_requests,
       CAST(coalesce(g.n, 0) - coalesce(s.n, 0) AS BIGINT) AS gap
FROM k LEFT JOIN g USING (event_hour, oid) LEFT JOIN s USING (event_hour, oid)"""

ORPHAN_CALLBACK_REVENUE_SQL = f"""WITH {BLOCKS},{GATEWAY},{CALLBACKS},
active AS (SELECT DISTINCT event_hour, oid FROM gateway_requests),
marked AS (
  SELECT c.*, c.oid = 'unknown' OR NOT EXISTS (SELECT 1 FROM active a WHERE a.event_hour = c.event_hour AND a.oid = c.oid) AS orphan
  FROM callbacks c
)
SELECT event_hour, CAST(count(*) AS BIGINT) AS callbacks, CAST(count(*) FILTER (WHERE orphan) AS BIGINT) AS orphan_callbacks,
       CAST(coalesce(sum(payout), 0) AS DECIMAL(28,6)) AS revenue,
       CAST(coalesce(sum(payout) FILTER (WHERE orphan), 0) AS DECIMAL(28,6)) AS orphan_revenue
FROM marked GROUP BY ALL"""

INACTIVE_PLACEMENT_DROPS_SQL = f"""WITH {BLOCKS},{GATEWAY},{SDK},{LATENCY},
active AS (SELECT DISTINCT event_hour, oid FROM gateway_requests),
rows_ AS (
  SELECT 'sdk' AS feed, event_hour, oid FROM sdk_ind UNION ALL SELECT 'latency', event_hour, oid FROM latency_samples
)
SELECT feed, event_hour, oid, CAST(count(*) AS BIGINT) AS dropped_rows
FROM rows_ r WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.event_hour = r.event_hour AND a.oid = r.oid) GROUP BY ALL"""

GEO_MISS_RATE_SQL = f"""WITH {BLOCKS},{GATEWAY},{SDK},
rows_ AS (
  SELECT 'gateway' AS feed, event_hour, ip_long AS ip, geo_prefix_len AS plen FROM gateway_requests
  UNION ALL SELECT 'sdk', event_hour, ip, geo_prefix_len FROM sdk_events
)
SELECT feed, event_hour, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ip IS NULL) AS BIGINT) AS invalid_ip,
       CAST(count(*) FILTER (WHERE ip IS NOT NULL AND plen IS NULL) AS BIGINT) AS no_block,
       (count(*) FILTER (WHERE ip IS NULL) + count(*) FILTER (WHERE ip IS NOT NULL AND plen IS NULL)) / count(*) AS miss_rate
FROM rows_ GROUP BY ALL"""

DAILY_PRODUCT_REPORT_SQL = f"""{ALL_FEEDS},
gwd AS (
  SELECT CAST(r.event_hour AS DATE) AS day, coalesce(p.app_product, 'unknown') AS app_product, r.country, count(*) AS requests
  FROM gateway_requests r LEFT JOIN products p USING (app_key) GROUP BY ALL
),
sdkd AS (
  SELECT CAST(event_hour AS DATE) AS day, app_product, country, sum(sdk_show) AS sdk_show, sum(sdk_click) AS sdk_click,
         sum(sdk_install) AS sdk_install
  FROM sdk_agg GROUP BY ALL
),
cbd AS (
  SELECT CAST(event_hour AS DATE) AS day, app_product, country, sum(callback_install) AS callback_install,
         sum(callback_revenue) AS callback_revenue
  FROM cb_agg GROUP BY ALL
),
srvd AS (
  SELECT CAST(e.event_hour AS DATE) AS day, coalesce(p.app_product, 'unknown') AS app_product, e.country,
         count(*) FILTER (WHERE kind = 'show') AS server_show,
         count(DISTINCT device_id) FILTER (WHERE kind = 'show') AS server_show_user
  FROM server_events e LEFT JOIN products p USING (app_key) GROUP BY ALL
),
latd AS (
  SELECT CAST(s.event_hour AS DATE) AS day, coalesce(p.app_product, 'unknown') AS app_product, s.country,
         avg(request_time) AS go_request_avgtime
  FROM latency_samples s LEFT JOIN products p USING (app_key)
  WHERE EXISTS (SELECT 1 FROM active a WHERE a.event_hour = s.event_hour AND a.oid = s.oid) GROUP BY ALL
),
k AS (
  SELECT day, app_product, country FROM gwd UNION SELECT day, app_product, country FROM sdkd
  UNION SELECT day, app_product, country FROM cbd UNION SELECT day, app_product, country FROM srvd
  UNION SELECT day, app_product, country FROM latd
)
SELECT k.day, k.app_product, k.country, CAST(coalesce(requests, 0) AS BIGINT) AS requests,
  CAST(coalesce(sdk_show, 0) AS BIGINT) AS sdk_show, CAST(coalesce(sdk_click, 0) AS BIGINT) AS sdk_click,
  CAST(coalesce(sdk_install, 0) AS BIGINT) AS sdk_install, CAST(coalesce(callback_install, 0) AS BIGINT) AS callback_install,
  CAST(coalesce(callback_revenue, 0) AS DECIMAL(38,6)) AS callback_revenue,
  CAST(coalesce(server_show, 0) AS BIGINT) AS server_show, CAST(coalesce(server_show_user, 0) AS BIGINT) AS server_show_user,
  coalesce(go_request_avgtime, 0.0) AS go_request_avgtime
FROM k LEFT JOIN gwd USING (day, app_product, country) LEFT JOIN sdkd USING (day, app_product, country)
  LEFT JOIN cbd USING (day, app_product, country) LEFT JOIN srvd USING (day, app_product, country)
  LEFT JOIN latd USING (day, app_product, country)"""

REPORT_ROLLUP_CUBE_SQL = f"""{ALL_FEEDS}
SELECT CAST(event_hour AS DATE) AS day, app_product, country,
  CAST(sum(nginx_request_success) AS BIGINT) AS nginx_request_success, CAST(sum(sdk_show) AS BIGINT) AS sdk_show,
  CAST(sum(sdk_click) AS BIGINT) AS sdk_click, CAST(sum(sdk_install) AS BIGINT) AS sdk_install,
  CAST(sum(callback_install) AS BIGINT) AS callback_install, CAST(sum(callback_revenue) AS DECIMAL(38,6)) AS callback_revenue,
  CAST(sum(server_show) AS BIGINT) AS server_show
FROM report GROUP BY CUBE (CAST(event_hour AS DATE), app_product, country)"""

TOP_PLACEMENTS_BY_REVENUE_SQL = f"""{ALL_FEEDS},
per_oid AS (
  SELECT CAST(event_hour AS DATE) AS day, oid, CAST(sum(callback_revenue) AS DECIMAL(38,6)) AS callback_revenue,
         CAST(sum(callback_install) AS BIGINT) AS callback_install
  FROM cb_agg WHERE oid <> 'unknown' GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY callback_revenue DESC, oid COLLATE "C") AS INTEGER) AS rank
  FROM per_oid
)
SELECT day, rank, oid, callback_revenue, callback_install FROM ranked WHERE rank <= 5"""

PLACEMENT_CTR_DAILY_SQL = f"""{ALL_FEEDS},
sums AS (
  {_day_sums("CAST(sum(sdk_show) AS BIGINT) AS sdk_show, CAST(sum(sdk_click) AS BIGINT) AS sdk_click, "
             "CAST(sum(server_show) AS BIGINT) AS server_show, CAST(sum(server_click) AS BIGINT) AS server_click",
             "app_product, oid")}
)
SELECT *, sdk_click / NULLIF(sdk_show, 0) AS sdk_ctr, server_click / NULLIF(server_show, 0) AS server_ctr FROM sums"""

REVENUE_PER_MILLE_SQL = f"""{ALL_FEEDS},
sums AS (
  {_day_sums("CAST(sum(server_show) AS BIGINT) AS server_show, CAST(sum(callback_revenue) AS DECIMAL(38,6)) AS callback_revenue",
             "app_product, oid, country")}
)
SELECT *, CASE WHEN server_show <> 0 THEN CAST(callback_revenue AS DOUBLE) * 1000 / server_show END AS rpm FROM sums"""

REQUEST_FILL_RATE_SQL = f"""{ALL_FEEDS},
sums AS (
  {_day_sums("CAST(sum(sdk_request_success) AS BIGINT) AS sdk_request_success, "
             "CAST(sum(sdk_request_fail) AS BIGINT) AS sdk_request_fail", "app_product, oid")}
)
SELECT *, sdk_request_success / NULLIF(sdk_request_success + sdk_request_fail, 0) AS fill_rate FROM sums"""

SDK_VERSION_ADOPTION_SQL = f"""WITH {BLOCKS},{PRODUCTS},{GATEWAY},
counts AS (
  SELECT CAST(r.event_hour AS DATE) AS day, coalesce(p.app_product, 'unknown') AS app_product, r.sdk_version,
         count(*) AS requests
  FROM gateway_requests r LEFT JOIN products p USING (app_key) GROUP BY ALL
)
SELECT day, app_product, sdk_version, CAST(requests AS BIGINT) AS requests,
       requests / sum(requests) OVER (PARTITION BY day, app_product) AS share
FROM counts"""

TOP_DEVICES_BY_SHOWS_SQL = f"""WITH {SERVER},
per_device AS (
  SELECT CAST(event_hour AS DATE) AS day, device_id, count(*) AS shows, count(DISTINCT oid) AS placements
  FROM server_events WHERE kind = 'show' GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY shows DESC, device_id COLLATE "C") AS INTEGER) AS rank
  FROM per_device
)
SELECT day, rank, device_id, CAST(shows AS BIGINT) AS shows, CAST(placements AS BIGINT) AS placements
FROM ranked WHERE rank <= 20"""

LATENCY_ANOMALY_HOURS_SQL = f"""WITH {BLOCKS},{GATEWAY},{LATENCY},
active AS (SELECT DISTINCT event_hour, oid FROM gateway_requests),
hourly AS (
  SELECT oid, event_hour, avg(request_time) AS hourly_mean FROM latency_samples
  WHERE EXISTS (SELECT 1 FROM active a WHERE a.event_hour = latency_samples.event_hour AND a.oid = latency_samples.oid) GROUP BY ALL
),
stats AS (
  SELECT oid, avg(hourly_mean) AS mu, stddev_pop(hourly_mean) AS sigma FROM hourly GROUP BY oid
  HAVING count(*) >= 6
)
SELECT h.oid, h.event_hour, h.hourly_mean, s.mu, s.sigma
FROM hourly h JOIN stats s USING (oid) WHERE s.sigma > 0 AND h.hourly_mean > s.mu + 3 * s.sigma"""


INSTALL_CLICK_ATTRIBUTION_SQL = f"""WITH {HITS}
SELECT i.callback_id, i.install_time, c.hit_time AS click_time, c.app_key AS click_app_key, c.oid AS click_oid, c.strategy_name
FROM installed i LEFT JOIN credited c USING (callback_id)"""

STRATEGY_RETURN_SQL = f"""WITH {HITS},
tracked AS (SELECT app_key, strategy_name, count(*) FILTER (kind = 'show') AS shows, count(*) FILTER (kind = 'click') AS clicks FROM hits GROUP BY ALL),
earned AS (
  SELECT c.app_key, c.strategy_name, count(*) AS installs, sum(i.payout) AS revenue
  FROM credited c JOIN installed i USING (callback_id) GROUP BY ALL
)
SELECT app_key, strategy_name, shows, clicks, coalesce(installs, 0) AS installs,
       CAST(coalesce(revenue, 0) AS DECIMAL(28, 6)) AS revenue, CAST(coalesce(revenue, 0) AS DOUBLE) / nullif(clicks, 0) AS revenue_per_click
FROM tracked LEFT JOIN earned USING (app_key, strategy_name)"""

SHOW_FREQUENCY_RESPONSE_SQL = f"""WITH {PRODUCTS},{SERVER},
devices AS (
  SELECT CAST(event_hour AS DATE) AS day, coalesce(app_product, 'unknown') AS app_product, device_id,
         count(*) FILTER (kind = 'show') AS shows, count(*) FILTER (kind = 'click') AS clicks
  FROM server_events LEFT JOIN products USING (app_key) GROUP BY ALL
)
SELECT day, app_product, shows, count(*) AS devices, count(*) FILTER (clicks > 0) AS clicking_devices,
       CAST(sum(clicks) AS BIGINT) AS clicks, sum(clicks) / nullif(shows * count(*), 0) AS ctr
FROM devices GROUP BY day, app_product, shows"""

DEVICE_RETENTION_SQL = f"""WITH {PRODUCTS},{SERVER},
active AS (
  SELECT DISTINCT coalesce(app_product, 'unknown') AS app_product, device_id, CAST(event_hour AS DATE) AS active_day
  FROM server_events LEFT JOIN products USING (app_key)
),
firsts AS (SELECT app_product, device_id, min(active_day) AS first_day FROM active GROUP BY ALL),
sizes AS (SELECT app_product, first_day, count(*) AS devices FROM firsts GROUP BY ALL),
days AS (SELECT DISTINCT app_product, active_day FROM active),
back AS (SELECT app_product, first_day, active_day, count(*) AS n FROM active JOIN firsts USING (app_product, device_id) GROUP BY ALL)
SELECT app_product, first_day, active_day, devices, coalesce(n, 0) AS active_devices, coalesce(n, 0) / devices AS retention
FROM sizes JOIN days USING (app_product) LEFT JOIN back USING (app_product, first_day, active_day)
WHERE active_day >= first_day"""

AUDIENCE_PERFORMANCE_SQL = f"""{AUDIT},{SERVER},
countries AS (
  SELECT device_id, ip_country AS country FROM audit GROUP BY device_id, ip_country
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ip_country = 'unknown', count(*) DESC, ip_country) = 1
),
languages AS (
  SELECT device_id, language FROM audit GROUP BY device_id, language
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY language = 'unknown', count(*) DESC, language) = 1
)
SELECT coalesce(c.country, 'unknown') AS country, coalesce(l.language, 'unknown') AS language, count(DISTINCT e.device_id) AS devices,
       count(*) FILTER (kind = 'show') AS shows, count(*) FILTER (kind = 'click') AS clicks,
       count(*) FILTER (kind = 'click') / nullif(count(*) FILTER (kind = 'show'), 0) AS ctr
FROM server_events e LEFT JOIN countries c USING (device_id) LEFT JOIN languages l USING (device_id)
GROUP BY 1, 2"""

AD_VISITS_SQL = f"""WITH events AS (
  SELECT kind, hit_time, {_param("line", "gaid")} AS gaid
  FROM (
    SELECT line, CASE WHEN contains(line, ' /click/') THEN 'click' ELSE 'show' END AS kind,
           try_strptime(regexp_extract(line, '\\[([0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}) [+]0000\\]', 1),
                        '%d/%b/%Y:%H:%M:%S') AS hit_time
    FROM ({_file_lines("tracking_log")})
    WHERE event_hour IS NOT NULL AND (contains(line, ' /click/') OR contains(line, ' /show/'))
  )
),
opened AS (
  SELECT *, coalesce(hit_time - lag(hit_time) OVER w >= INTERVAL 30 MINUTE, true) AS opens
  FROM events WHERE gaid <> '' AND hit_time IS NOT NULL WINDOW w AS (PARTITION BY gaid ORDER BY hit_time)
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY gaid ORDER BY hit_time ROWS UNBOUNDED PRECEDING) AS visit FROM opened),
clicked AS (SELECT *, min(hit_time) FILTER (kind = 'click') OVER (PARTITION BY gaid, visit) AS first_click FROM numbered)
SELECT gaid, min(hit_time) AS visit_start, max(hit_time) AS visit_end, count(*) FILTER (kind = 'show') AS shows,
       count(*) FILTER (kind = 'click') AS clicks,
       CASE WHEN min(first_click) IS NOT NULL THEN count(*) FILTER (kind = 'show' AND hit_time <= first_click) END AS shows_before_click
FROM clicked GROUP BY gaid, visit"""

PLACEMENT_AUDIENCE_OVERLAP_SQL = f"""WITH {SERVER},
seen AS (SELECT DISTINCT oid, device_id FROM server_events WHERE kind = 'show' AND oid <> 'unknown'),
sizes AS (SELECT oid, count(*) AS devices FROM seen GROUP BY oid),
pairs AS (
  SELECT a.oid AS oid_a, b.oid AS oid_b, count(*) AS shared_devices
  FROM seen a JOIN seen b ON a.device_id = b.device_id AND a.oid < b.oid GROUP BY ALL
)
SELECT oid_a, oid_b, a.devices AS devices_a, b.devices AS devices_b, shared_devices,
       shared_devices / least(a.devices, b.devices) AS overlap
FROM pairs JOIN sizes a ON a.oid = oid_a JOIN sizes b ON b.oid = oid_b"""

INSTALL_HOUR_REVENUE_SQL = f"""WITH {PRODUCTS},{CALLBACKS},
placed AS (
  SELECT c.*, coalesce(app_product, 'unknown') AS app_product,
         coalesce(date_trunc('hour', CAST(d.install_time AS TIMESTAMP)), event_hour) AS install_hour
  FROM callbacks c LEFT JOIN products USING (app_key) LEFT JOIN install_details d USING (callback_id)
)
SELECT install_hour, app_product, sdk_version, oid, country, count(*) AS installs,
       CAST(coalesce(sum(payout), 0) AS DECIMAL(28,6)) AS revenue,
       count(*) FILTER (event_hour >= install_hour + INTERVAL 3 HOUR) AS late_installs,
       CAST(coalesce(sum(payout) FILTER (event_hour >= install_hour + INTERVAL 3 HOUR), 0) AS DECIMAL(28,6)) AS late_revenue
FROM placed GROUP BY ALL"""

DELIVERY_RECONCILIATION_SQL = f"""WITH {SERVER},
facts AS (SELECT DISTINCT * EXCLUDE (id) FROM ad_data_hourly),
postbacks AS (SELECT DISTINCT * EXCLUDE (callback_id) FROM install_callbacks),
counted AS (
  SELECT day, {_dim("app_key")} AS app_key, {_dim("oid")} AS oid, impressions AS fi, clicks AS fc, installs AS fn, 0 AS ls, 0 AS lc, 0 AS ln FROM facts
  UNION ALL
  SELECT CAST(event_hour AS DATE), app_key, oid, 0, 0, 0, CAST(kind = 'show' AS INT), CAST(kind = 'click' AS INT), 0 FROM server_events
  UNION ALL
  SELECT CAST(CAST(create_date AS TIMESTAMP) AS DATE), {_dim("app_key")}, {_dim("oid")}, 0, 0, 0, 0, 0, 1 FROM postbacks
)
SELECT day, app_key, oid, {", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {name}" for c, name in (("fi", "fact_impressions"), ("fc", "fact_clicks"), ("fn", "fact_installs"), ("ls", "logged_shows"), ("lc", "logged_clicks"), ("ln", "logged_installs")))},
  fact_impressions - logged_shows AS impression_gap, fact_clicks - logged_clicks AS click_gap, fact_installs - logged_installs AS install_gap
FROM counted GROUP BY day, app_key, oid"""

HOURLY_REPORT_DELTA_SQL = f"""WITH {PUBLISHES},
later AS (SELECT * FROM publishes WHERE age = 1), earlier AS (SELECT * FROM publishes WHERE age = 2),
measured AS (
  SELECT {KEY}, l.row_id IS NOT NULL AS is_later, e.row_id IS NOT NULL AS is_earlier,
    {", ".join(f"l.{c.strip()} AS new_{k}, e.{c.strip()} AS old_{k}" for k, c in enumerate((REPORT_VALUES + ", server_show, server_show_user, server_click, server_click_user").split(",")))}
  FROM later l FULL JOIN earlier e USING ({KEY})
)
SELECT event_hour, (SELECT max(published_at) FROM publishes p WHERE p.event_hour = m.event_hour) AS published_at,
  CASE WHEN NOT is_earlier THEN 'added' WHEN NOT is_later THEN 'removed' ELSE 'changed' END AS change, app_product, sdk_version, oid, country,
  {", ".join(f"CASE WHEN is_later THEN new_{k} ELSE old_{k} END AS {c.strip()}" for k, c in enumerate((REPORT_VALUES + ", server_show, server_show_user, server_click, server_click_user").split(",")))}
FROM measured m
WHERE NOT is_later OR NOT is_earlier OR {" OR ".join(f"new_{k} IS DISTINCT FROM old_{k}" for k in range(20))}"""

UPSERTED_INTO_EARLIER_SQL = f"""{ALL_FEEDS},{PUBLISHES},
merged AS (
  SELECT {KEY}, {REPORT_VALUES} FROM report
  UNION ALL
  SELECT {KEY}, {REPORT_VALUES} FROM publishes p WHERE age = 1 AND NOT EXISTS (FROM report r WHERE
    (r.event_hour, r.app_product, r.sdk_version, r.oid, r.country) = (p.event_hour, p.app_product, p.sdk_version, p.oid, p.country))
)
SELECT CAST(event_hour AS DATE) AS report_date, CAST(hour(event_hour) AS INT) AS hour, app_product, sdk_version, oid, country, {REPORT_VALUES}
FROM merged"""


GATEWAY_FAILURE_RATES_SQL = f"""WITH {BLOCKS},{PRODUCTS},{GATEWAY},
timed AS (
  SELECT try_strptime(string_split(line, chr(9))[4], '[%d/%b/%Y:%H:%M:%S +0000]') AS asked, f[6] AS status,
         {_dim("json_extract_string(obj, '$.app_key')")} AS app_key
  FROM gw_all WHERE reason IS NULL
)
SELECT time_bucket(INTERVAL 5 MINUTE, asked) - i * INTERVAL 5 MINUTE AS window_start, coalesce(app_product, 'unknown') AS app_product,
       count(*) AS requests, count(*) FILTER (status IS DISTINCT FROM '200') AS failures, failures / requests AS failure_rate
FROM timed LEFT JOIN products USING (app_key), range(3) r(i)
WHERE asked IS NOT NULL GROUP BY 1, 2"""


def reference_sql() -> dict[str, str]:
    """Statement per job name."""
    return {
        "scan_hourly_logs": SCAN_HOURLY_LOGS_SQL,
        "gateway_requests": GATEWAY_REQUESTS_SQL,
        "sdk_events": SDK_EVENTS_SQL,
        "latency_samples": LATENCY_SAMPLES_SQL,
        "server_events": SERVER_EVENTS_SQL,
        "callbacks_in_hours": CALLBACKS_IN_HOURS_SQL,
        "gateway_request_counts": GATEWAY_REQUEST_COUNTS_SQL,
        "active_placements": ACTIVE_PLACEMENTS_SQL,
        "sdk_event_indicators": SDK_EVENT_INDICATORS_SQL,
        "sdk_funnel_counts": SDK_FUNNEL_COUNTS_SQL,
        "viewability_stats": VIEWABILITY_STATS_SQL,
        "latency_stats": LATENCY_STATS_SQL,
        "callback_revenue": CALLBACK_REVENUE_SQL,
        "server_reach": SERVER_REACH_SQL,
        "merge_feeds": HOURLY_AD_REPORT_SQL,
        "hourly_ad_report": HOURLY_AD_REPORT_SQL,
        "hourly_report_backfill": HOURLY_AD_REPORT_SQL,
        "hourly_report_upsert": UPSERTED_REPORT_SQL,
        "hourly_report_warehouse_load": WAREHOUSE_ROWS_SQL,
        "cidr_ranges": CIDR_RANGES_SQL,
        "disjoint_geo_ranges": DISJOINT_GEO_RANGES_SQL,
        "ip_address_forms": IP_ADDRESS_FORMS_SQL,
        "ip_country_lookup": IP_COUNTRY_LOOKUP_SQL,
        "country_audit": COUNTRY_AUDIT_SQL,
        "matching_country_rows": MATCHING_COUNTRY_ROWS_SQL,
        "country_match_rate": COUNTRY_MATCH_RATE_SQL,
        "declared_vs_ip_country": DECLARED_VS_IP_COUNTRY_SQL,
        "language_share_by_country": LANGUAGE_SHARE_BY_COUNTRY_SQL,
        "audience_mix": AUDIENCE_MIX_SQL,
        "tracking_events": TRACKING_EVENTS_SQL,
        "tracking_mix": TRACKING_MIX_SQL,
        "strategy_ctr": STRATEGY_CTR_SQL,
        "request_identifiers": REQUEST_IDENTIFIERS_SQL,
        "identifier_coverage": IDENTIFIER_COVERAGE_SQL,
        "scan_ad_facts": SCAN_AD_FACTS_SQL,
        "filter_ad_facts": SCAN_AD_FACTS_SQL,
        "ad_daily_totals": AD_DAILY_TOTALS_SQL,
        "single_ad_report": SINGLE_AD_REPORT_SQL,
        "placement_report": PLACEMENT_REPORT_SQL,
        "labeled_placement_report": LABELED_PLACEMENT_REPORT_SQL,
        "ad_facts_reload_check": AD_FACTS_RELOAD_CHECK_SQL,
        "callback_redelivery_check": CALLBACK_REDELIVERY_CHECK_SQL,
        "rejected_lines": REJECTED_LINES_SQL,
        "dedupe_hourly_lines": DEDUPE_HOURLY_LINES_SQL,
        "feed_health_by_hour": FEED_HEALTH_BY_HOUR_SQL,
        "late_line_audit": LATE_LINE_AUDIT_SQL,
        "feed_arrival_completeness": FEED_ARRIVAL_COMPLETENESS_SQL,
        "gateway_sdk_reconciliation": GATEWAY_SDK_RECONCILIATION_SQL,
        "orphan_callback_revenue": ORPHAN_CALLBACK_REVENUE_SQL,
        "inactive_placement_drops": INACTIVE_PLACEMENT_DROPS_SQL,
        "geo_miss_rate": GEO_MISS_RATE_SQL,
        "daily_product_report": DAILY_PRODUCT_REPORT_SQL,
        "report_rollup_cube": REPORT_ROLLUP_CUBE_SQL,
        "top_placements_by_revenue": TOP_PLACEMENTS_BY_REVENUE_SQL,
        "placement_ctr_daily": PLACEMENT_CTR_DAILY_SQL,
        "revenue_per_mille": REVENUE_PER_MILLE_SQL,
        "request_fill_rate": REQUEST_FILL_RATE_SQL,
        "sdk_version_adoption": SDK_VERSION_ADOPTION_SQL,
        "top_devices_by_shows": TOP_DEVICES_BY_SHOWS_SQL,
        "latency_anomaly_hours": LATENCY_ANOMALY_HOURS_SQL,
        "gateway_counts_stream": GATEWAY_REQUEST_COUNTS_SQL,
        "sdk_events_stream": SDK_EVENTS_SQL,
        "hourly_report_stream": HOURLY_AD_REPORT_SQL,
        "callback_revenue_stream": CALLBACK_REVENUE_SQL,
        "server_reach_stream": SERVER_REACH_SQL,
        "rejected_lines_stream": REJECTED_LINES_SQL,
        "show_frequency_response": SHOW_FREQUENCY_RESPONSE_SQL,
        "device_retention": DEVICE_RETENTION_SQL,
        "audience_performance": AUDIENCE_PERFORMANCE_SQL,
        "placement_audience_overlap": PLACEMENT_AUDIENCE_OVERLAP_SQL,
        "delivery_reconciliation": DELIVERY_RECONCILIATION_SQL,
        "hourly_report_delta": HOURLY_REPORT_DELTA_SQL,
        "hourly_report_upsert_existing": UPSERTED_INTO_EARLIER_SQL,
        "gateway_failure_monitor_stream": GATEWAY_FAILURE_RATES_SQL,
    }
