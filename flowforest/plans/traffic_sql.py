"""What the traffic plans return, stated for DuckDB."""

from flowforest.plans.shared_sql import utc_day

ATTACK_SHARE_BY_SERVICE = """
WITH named AS (
    SELECT coalesce(nullif(lower(trim(service, ' ')), ''), 'unknown') AS service_name,
           coalesce(nullif(coalesce(
               (SELECT min(category) FROM category_codes
                WHERE field_name = 'proto' AND code::VARCHAR = trim(proto, ' ')),
               lower(trim(proto, ' '))), ''), 'unknown') AS protocol_name,
           label, coalesce(sbytes, 0) + coalesce(dbytes, 0) AS bytes
    FROM network_sessions
)
SELECT (2 - grouping(service_name) - grouping(protocol_name))::INT AS detail,
       coalesce(service_name, '*') AS service, coalesce(protocol_name, '*') AS protocol, count(*) AS session_count,
       count(*) FILTER (label IN (0, 1)) AS labelled_count, count(*) FILTER (label = 1) AS attack_count,
       attack_count / nullif(labelled_count, 0) AS attack_share, sum(bytes)::BIGINT AS total_bytes
FROM named
GROUP BY ROLLUP (service_name, protocol_name)
HAVING count(*) > 0
"""

RECENT_CONNECTION_COUNTERS = """
WITH ordered AS (
    SELECT session_id, srcip, dstip, service, dsport, row_number() OVER (ORDER BY ltime, session_id) AS place
    FROM network_sessions WHERE ltime IS NOT NULL AND srcip IS NOT NULL AND dstip IS NOT NULL
)
SELECT s.session_id,
       (count(*) FILTER (r.srcip = s.srcip))::INT AS same_source,
       (count(*) FILTER (r.dstip = s.dstip))::INT AS same_destination,
       (count(*) FILTER (r.srcip = s.srcip AND r.dstip = s.dstip))::INT AS same_pair,
       (count(*) FILTER (r.srcip = s.srcip AND r.service IS NOT DISTINCT FROM s.service))::INT AS same_source_service,
       (count(*) FILTER (r.srcip = s.srcip AND r.dsport IS NOT DISTINCT FROM s.dsport))::INT AS same_source_port
FROM ordered s JOIN ordered r ON r.place BETWEEN s.place - 99 AND s.place
GROUP BY s.session_id
"""

# The plan's sketches give exactly these counts as long as they stay below 8,192.
SOURCE_FANOUT = f"""
SELECT srcip, {utc_day("stime")} AS session_date, count(*) AS session_count,
       count(DISTINCT dstip) AS distinct_hosts, count(DISTINCT dsport) AS distinct_ports
FROM network_sessions WHERE srcip IS NOT NULL AND stime IS NOT NULL
GROUP BY ALL
"""

TOP_TALKERS = """
SELECT srcip, dstip, pair_bytes, (sum(pair_bytes) OVER ())::BIGINT AS total_bytes
FROM (
    SELECT srcip, dstip, sum(greatest(sbytes, 0) + greatest(dbytes, 0))::BIGINT AS pair_bytes
    FROM network_sessions WHERE srcip IS NOT NULL AND dstip IS NOT NULL
    GROUP BY ALL)
QUALIFY total_bytes > 0 AND 1000 * pair_bytes::HUGEINT >= total_bytes
"""

ATTACK_HOST_GROUPS = """
WITH RECURSIVE attacks AS (
    SELECT srcip, dstip FROM network_sessions WHERE label = 1 AND srcip IS NOT NULL AND dstip IS NOT NULL
),
links AS (SELECT srcip AS here, dstip AS there FROM attacks UNION SELECT dstip, srcip FROM attacks),
reachable AS (
    SELECT here AS host, here AS other FROM links
    UNION
    SELECT host, there FROM reachable JOIN links ON here = other
)
SELECT host, min(other) AS group_host, count(*) AS group_size,
       (SELECT count(*) FROM attacks WHERE srcip = host) AS attacks_sent,
       (SELECT count(*) FROM attacks WHERE dstip = host) AS attacks_received
FROM reachable GROUP BY host
"""
