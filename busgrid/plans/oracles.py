"""DuckDB SQL that states what some of the simpler jobs return.

Each query reads the stored tables registered as views under their own names
(bus_gps, bus_stops, bus_vehicles); tests compare the Spark jobs with them.
"""

READ_VEHICLES_SQL = """
SELECT device_id, max(line_id) AS line_id
FROM bus_vehicles WHERE line_id IS NOT NULL
GROUP BY device_id
"""

READ_STOPS_SQL = """
SELECT stop_row_id, line_id, CAST(direction AS INTEGER) AS direction, CAST(seq AS INTEGER) AS seq,
       stop_name, lon, lat
FROM (SELECT *, row_number() OVER (PARTITION BY line_id, direction, seq ORDER BY stop_row_id) AS rn
      FROM bus_stops WHERE lat IS NOT NULL AND lon IS NOT NULL)
WHERE rn = 1
"""

ROUTE_TERMINALS_SQL = """
WITH s AS (""" + READ_STOPS_SQL + """)
SELECT line_id, direction,
       arg_min(lon, seq) AS first_lon, arg_min(lat, seq) AS first_lat,
       arg_max(lon, seq) AS last_lon, arg_max(lat, seq) AS last_lat
FROM s GROUP BY line_id, direction
"""

LINE_TERMINUS_SQL = """
WITH t AS (""" + ROUTE_TERMINALS_SQL + """)
SELECT line_id, direction, first_lon, first_lat, last_lon, last_lat
FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY direction) AS rn
      FROM t WHERE direction <> 1)
WHERE rn = 1
"""

VEHICLE_LINE_CONFLICTS_SQL = """
SELECT device_id, list_sort(list(DISTINCT line_id)) AS lines, max(line_id) AS chosen_line
FROM bus_vehicles WHERE line_id IS NOT NULL
GROUP BY device_id HAVING count(DISTINCT line_id) >= 2
"""

MESSAGE_COPIES_SQL = """
WITH r AS (SELECT *, count(*) AS n FROM bus_gps GROUP BY ALL)
SELECT id, sum(n)::BIGINT AS copies, (sum(n) - count(*))::BIGINT AS exact_repeats,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM r GROUP BY id
"""

_PLAIN = "'^[+-]?[0-9]+([.][0-9]*)?$'"
_FIX_TIME = "try_strptime(gpsSendDate, '%b %-d, %Y %-I:%M:%S %p')"

NORMALIZE_PINGS_SQL = f"""
SELECT TRY_CAST(id AS BIGINT) AS ping_id, gpsMonitorId AS device_id,
       CAST(lon AS DOUBLE) AS lon, CAST(lat AS DOUBLE) AS lat,
       epoch_ms({_FIX_TIME}) AS ts_ms
FROM bus_gps
WHERE gpsMonitorId IS NOT NULL AND gpsMonitorId <> ''
  AND regexp_matches(lon, {_PLAIN}) AND regexp_matches(lat, {_PLAIN})
  AND {_FIX_TIME} IS NOT NULL
"""

REJECTED_PINGS_SQL = f"""
SELECT id, received_at, gpsMonitorId,
       CASE WHEN gpsMonitorId IS NULL OR gpsMonitorId = '' THEN 'missing_device'
            WHEN lon IS NULL OR NOT regexp_matches(lon, {_PLAIN}) THEN 'bad_lon'
            WHEN lat IS NULL OR NOT regexp_matches(lat, {_PLAIN}) THEN 'bad_lat'
            ELSE 'bad_time' END AS reason
FROM bus_gps
WHERE gpsMonitorId IS NULL OR gpsMonitorId = ''
   OR lon IS NULL OR NOT regexp_matches(lon, {_PLAIN})
   OR lat IS NULL OR NOT regexp_matches(lat, {_PLAIN})
   OR {_FIX_TIME} IS NULL
"""

ASSIGN_TILES_SQL = """
WITH p AS (""" + NORMALIZE_PINGS_SQL + """)
SELECT ping_id, device_id, lon, lat, ts_ms,
       CASE WHEN lon >= 60 AND lon < 160 AND lat >= 0 AND lat <= 90 THEN
         CAST(trunc(lat * 60 / 40) * 10000 + trunc(lon - 60) * 100
              + trunc((lat * 60 / 40 - trunc(lat * 60 / 40)) / 0.125::DOUBLE) * 10
              + trunc((lon - trunc(lon)) / 0.125::DOUBLE) AS INTEGER) END AS tile_id
FROM p
"""
