"""Reference SQL (DuckDB dialect) stating what the relational queries return.

Each constant is a complete query over the raw tables, registered as views
under their table names.  They are plain, unoptimised statements of the
rules (the nearest POI, for example, is a brute-force minimum over every POI
of the city), used by the test suite to check the Spark plans.
"""

# Clean incidents: force key from the file name, inclusive box, trimmed slug.
_CLEAN_INCIDENTS_CTE = r"""
tagged AS (
  SELECT s.*, c.city, c.min_lat, c.max_lat, c.min_lon, c.max_lon
  FROM street_crimes s
  LEFT JOIN city_profile c
    ON c.source_key = regexp_extract(s.source_file, '\d{4}-\d{2}-([^/]+)-street\.csv$', 1)
),
ruled AS (
  SELECT *,
    CASE WHEN city IS NULL THEN 1
         WHEN latitude IS NULL OR longitude IS NULL THEN 2
         WHEN NOT (latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon)
           THEN 3
         WHEN lsoa_code IS NULL THEN 4
         ELSE 5 END AS fail_step
  FROM tagged
),
clean AS (
  SELECT city,
    CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) AS month,
    CAST(substr(month, 1, 4) AS INTEGER) AS year,
    CAST(substr(month, 6, 2) AS INTEGER) AS month_number,
    CASE WHEN CAST(substr(month, 6, 2) AS INTEGER) IN (12, 1, 2) THEN 'winter'
         WHEN CAST(substr(month, 6, 2) AS INTEGER) BETWEEN 3 AND 5 THEN 'spring'
         WHEN CAST(substr(month, 6, 2) AS INTEGER) BETWEEN 6 AND 8 THEN 'summer'
         ELSE 'autumn' END AS season,
    replace(lower(regexp_replace(crime_type, '^\s+|\s+$', '', 'g')), ' ', '-') AS category,
    latitude, longitude, lsoa_code AS zone_code, lsoa_name AS zone_name, crime_id, ingested_at,
    reported_by, falls_within, location, crime_type, last_outcome_category, context, source_file
  FROM ruled WHERE fail_step = 5
)"""

CLEAN_INCIDENTS_SQL = f"""
WITH {_CLEAN_INCIDENTS_CTE}
SELECT city, month, year, month_number, season, category, latitude, longitude, zone_code,
       zone_name, crime_id, ingested_at
FROM clean
"""

CLEANING_FUNNEL_SQL = f"""
WITH {_CLEAN_INCIDENTS_CTE},
steps AS (
  SELECT * FROM (VALUES (1, 'read'), (2, 'has_coordinates'), (3, 'in_box'), (4, 'has_zone'))
    AS t(step_number, step)
),
after AS (
  SELECT r.city, s.step_number, s.step, count(*) FILTER (WHERE r.fail_step > s.step_number)
    AS rows_after
  FROM ruled r CROSS JOIN steps s WHERE r.city IS NOT NULL
  GROUP BY r.city, s.step_number, s.step
)
SELECT city, CAST(step_number AS INTEGER) AS step_number, step,
  CAST(coalesce(lag(rows_after) OVER (PARTITION BY city ORDER BY step_number), rows_after)
       AS BIGINT) AS rows_before,
  CAST(rows_after AS BIGINT) AS rows_after,
  CAST(coalesce(lag(rows_after) OVER (PARTITION BY city ORDER BY step_number), rows_after)
       - rows_after AS BIGINT) AS dropped
FROM after
"""

CLEAN_AREA_TOTALS_SQL = r"""
SELECT c.city,
  CAST(split_part(t.date_code, '/', 1) AS INTEGER) AS year,
  replace(lower(regexp_replace(t.crime_or_offence, '^\s+|\s+$', '', 'g')), ' ', '-') AS category,
  CAST(t.value AS DOUBLE) AS crime_count
FROM area_crime_totals t
JOIN city_profile c ON c.nation = 'scotland' AND c.source_key = t.feature_name
WHERE NOT starts_with(replace(lower(regexp_replace(t.crime_or_offence, '^\s+|\s+$', '', 'g')),
                              ' ', '-'), 'all-')
"""

VALIDATE_LOOKUPS_SQL = """
WITH ff AS (
  SELECT c.city, count(f.city) AS n FROM city_profile c LEFT JOIN footfall f ON f.city = c.city
  GROUP BY c.city
)
SELECT 'footfall_missing' AS rule, city AS detail FROM ff WHERE n = 0
UNION ALL SELECT 'footfall_repeated', city FROM ff WHERE n > 1
UNION ALL SELECT DISTINCT 'footfall_not_positive', city FROM footfall
  WHERE NOT (annual_overnight_trips_millions > 0)
UNION ALL SELECT DISTINCT 'weight_out_of_range', nation || '/' || category FROM severity_weights
  WHERE weight < 1 OR weight > 10 OR weight <> floor(weight)
UNION ALL SELECT 'weight_repeated', nation || '/' || category FROM severity_weights
  GROUP BY nation, category HAVING count(*) > 1
UNION ALL SELECT 'bad_box', city FROM city_profile
  WHERE NOT (min_lat < max_lat AND min_lon < max_lon)
"""

ZONE_MONTH_COUNTS_SQL = f"""
WITH {_CLEAN_INCIDENTS_CTE}
SELECT city, zone_code, year, month_number, count(*) AS crime_count
FROM clean GROUP BY city, zone_code, year, month_number
"""

ZONE_CENTRES_SQL = f"""
WITH {_CLEAN_INCIDENTS_CTE}
SELECT city, zone_code, avg(latitude) AS centre_lat, avg(longitude) AS centre_lon,
       count(*) AS incidents
FROM clean GROUP BY city, zone_code
"""

CATEGORY_CATALOGUE_SQL = f"""
WITH {_CLEAN_INCIDENTS_CTE}
SELECT city, category, count(*) AS incidents, min(month) AS first_month, max(month) AS last_month
FROM clean GROUP BY city, category
"""

LATE_ROWS_REPORT_SQL = f"""
WITH {_CLEAN_INCIDENTS_CTE}
SELECT city, month, count(*) AS row_count,
  count(*) FILTER (WHERE ingested_at > CAST(month + INTERVAL 1 MONTH + INTERVAL 60 DAY
                                            AS TIMESTAMPTZ)) AS late_rows,
  max(ingested_at) AS latest_ingested_at
FROM clean GROUP BY city, month
"""

DUPLICATE_INCIDENT_REPORT_SQL = f"""
WITH {_CLEAN_INCIDENTS_CTE},
full_rows AS (
  SELECT city, month, crime_id, reported_by, falls_within, longitude, latitude, location,
         zone_code, zone_name, crime_type, last_outcome_category, context, source_file,
         ingested_at, count(*) AS copies
  FROM clean
  GROUP BY ALL
)
SELECT city, month, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows
FROM full_rows GROUP BY city, month
"""

AREA_YEARLY_TOTALS_SQL = f"""
WITH totals AS ({CLEAN_AREA_TOTALS_SQL})
SELECT city, year, sum(crime_count) AS crime_count, count(DISTINCT category) AS categories
FROM totals GROUP BY city, year
"""

# Clean POIs: the mean of every listed position, box-clipped, visitor types only.
_CLEAN_POIS_CTE = r"""
poi_points AS (
  SELECT regexp_extract(source_file, '^(.*)_poi\.geojson$', 1) AS city, poi_ref, name,
    tourism AS poi_type,
    regexp_extract_all(geometry.coordinates, '\[([^\[\]]+)\]', 1) AS pos
  FROM poi_features
  WHERE geometry IS NOT NULL AND geometry.coordinates IS NOT NULL
    AND geometry.type <> 'GeometryCollection'
    AND tourism IN ('hotel', 'guest_house', 'hostel', 'apartment', 'attraction', 'museum',
                    'gallery', 'viewpoint', 'theme_park', 'aquarium', 'picnic_site')
),
poi_located AS (
  SELECT city, poi_ref, name, poi_type,
    list_sum(list_transform(pos, lambda p: CAST(trim(split_part(p, ',', 2)) AS DOUBLE))) / len(pos)
      AS lat,
    list_sum(list_transform(pos, lambda p: CAST(trim(split_part(p, ',', 1)) AS DOUBLE))) / len(pos)
      AS lon
  FROM poi_points WHERE len(pos) > 0
),
pois AS (
  SELECT p.city, p.poi_ref, p.name, p.poi_type, p.lat, p.lon
  FROM poi_located p JOIN city_profile c ON c.city = p.city
  WHERE p.lat BETWEEN c.min_lat AND c.max_lat AND p.lon BETWEEN c.min_lon AND c.max_lon
)"""

CLEAN_POIS_SQL = f"""
WITH {_CLEAN_POIS_CTE}
SELECT city, poi_ref, name, poi_type, lat, lon FROM pois
"""

# Brute-force nearest POI of every distinct incident position.
_NEAREST_CTE = f"""{_CLEAN_INCIDENTS_CTE},
{_CLEAN_POIS_CTE},
spots AS (SELECT DISTINCT city, latitude, longitude FROM clean),
nearest AS (
  SELECT s.city, s.latitude, s.longitude,
    min(2 * 6371.0 * asin(sqrt(least(1.0,
      pow(sin(radians(p.lat - s.latitude) / 2), 2)
      + cos(radians(s.latitude)) * cos(radians(p.lat))
        * pow(sin(radians(p.lon - s.longitude) / 2), 2))))) AS distance_to_nearest_poi_km
  FROM spots s JOIN pois p ON p.city = s.city
  GROUP BY s.city, s.latitude, s.longitude
),
with_distance AS (
  SELECT c.*, n.distance_to_nearest_poi_km
  FROM clean c JOIN nearest n
    ON n.city = c.city AND n.latitude = c.latitude AND n.longitude = c.longitude
)"""

INCIDENT_NEAREST_POI_SQL = f"""
WITH {_NEAREST_CTE}
SELECT city, zone_code, year, month_number, category, latitude, longitude,
       distance_to_nearest_poi_km
FROM with_distance
"""

_ZONE_MONTHS_CTE = f"""{_NEAREST_CTE},
category_counts AS (
  SELECT city, zone_code, zone_name, year, month_number, season, category, count(*) AS n
  FROM with_distance WHERE category IS NOT NULL GROUP BY ALL
),
modes AS (
  SELECT * EXCLUDE (n, r) FROM (
    SELECT *, row_number() OVER (PARTITION BY city, zone_code, zone_name, year, month_number,
                                 season ORDER BY n DESC, category) AS r
    FROM category_counts) WHERE r = 1
),
zm AS (
  SELECT city, zone_code, zone_name, year, month_number, season,
         count(category) AS crime_count,
         avg(distance_to_nearest_poi_km) AS avg_distance_to_poi_km,
         min(distance_to_nearest_poi_km) AS min_distance_to_poi_km
  FROM with_distance GROUP BY city, zone_code, zone_name, year, month_number, season
),
cuts AS (
  SELECT city, quantile_cont(crime_count, 0.33) AS q1, quantile_cont(crime_count, 0.66) AS q2
  FROM zm GROUP BY city
),
zone_months AS (
  SELECT z.*, m.category AS most_common_category,
    CASE WHEN z.crime_count <= c.q1 THEN 'low' WHEN z.crime_count <= c.q2 THEN 'medium'
         ELSE 'high' END AS risk_label
  FROM zm z JOIN cuts c ON c.city = z.city
  LEFT JOIN modes m ON m.city = z.city AND m.zone_code IS NOT DISTINCT FROM z.zone_code
    AND m.zone_name IS NOT DISTINCT FROM z.zone_name AND m.year = z.year
    AND m.month_number = z.month_number AND m.season IS NOT DISTINCT FROM z.season
)"""

ZONE_MONTH_FEATURES_SQL = f"""
WITH {_ZONE_MONTHS_CTE}
SELECT city, zone_code, zone_name, year, month_number, season, crime_count,
       avg_distance_to_poi_km, min_distance_to_poi_km, most_common_category, risk_label
FROM zone_months
"""

_SCORE_CTE = f"""{_ZONE_MONTHS_CTE},
area AS ({CLEAN_AREA_TOTALS_SQL}),
stacked AS (
  SELECT city, zone_code, year, month_number, season, most_common_category AS category,
         CAST(crime_count AS DOUBLE) AS crime_count FROM zone_months
  UNION ALL
  SELECT city, NULL, year, NULL, NULL, category, crime_count FROM area WHERE year >= 2023
),
weighted AS (
  SELECT s.*, c.nation, w.weight AS severity_score,
         1.0 / f.annual_overnight_trips_millions AS inverse_footfall
  FROM stacked s JOIN city_profile c ON c.city = s.city
  LEFT JOIN (SELECT DISTINCT nation, category, weight FROM severity_weights) w
    ON w.nation = c.nation AND w.category = s.category
  LEFT JOIN footfall f ON f.city = s.city
),
bounds AS (
  SELECT *,
    min(crime_count) OVER (PARTITION BY city) AS f_lo, max(crime_count) OVER (PARTITION BY city)
      AS f_hi,
    min(severity_score) OVER (PARTITION BY city) AS s_lo,
    max(severity_score) OVER (PARTITION BY city) AS s_hi,
    min(inverse_footfall) OVER () AS i_lo, max(inverse_footfall) OVER () AS i_hi
  FROM weighted
),
scored AS (
  SELECT city, nation, zone_code, year, month_number, season, category, crime_count,
    severity_score, inverse_footfall,
    CASE WHEN crime_count IS NULL THEN NULL WHEN f_hi = f_lo THEN 0.0
         ELSE (crime_count - f_lo) / (f_hi - f_lo) END AS norm_crime_frequency,
    CASE WHEN severity_score IS NULL THEN NULL WHEN s_hi = s_lo THEN 0.0
         ELSE (severity_score - s_lo) / (s_hi - s_lo) END AS norm_severity_score,
    CASE WHEN inverse_footfall IS NULL THEN NULL WHEN i_hi = i_lo THEN 0.0
         ELSE (inverse_footfall - i_lo) / (i_hi - i_lo) END AS norm_inverse_footfall
  FROM bounds
)"""

SCORE_DETAIL_SQL = f"""
WITH {_SCORE_CTE}
SELECT *, 0.4 * norm_crime_frequency + 0.4 * norm_severity_score
          + 0.2 * norm_inverse_footfall AS tvs
FROM scored
"""

CITY_RISK_RANKING_SQL = f"""
WITH {_SCORE_CTE},
per_city AS (
  SELECT city, sum(crime_count) AS total_crime_count,
    coalesce(sum(crime_count * severity_score), 0.0) / sum(crime_count) AS weighted_avg_severity,
    max(inverse_footfall) AS inverse_footfall
  FROM scored GROUP BY city
),
normed AS (
  SELECT *,
    CASE WHEN max(total_crime_count) OVER () = min(total_crime_count) OVER () THEN 0.0
      ELSE (total_crime_count - min(total_crime_count) OVER ())
           / (max(total_crime_count) OVER () - min(total_crime_count) OVER ()) END
      AS norm_crime_frequency,
    CASE WHEN max(weighted_avg_severity) OVER () = min(weighted_avg_severity) OVER () THEN 0.0
      ELSE (weighted_avg_severity - min(weighted_avg_severity) OVER ())
           / (max(weighted_avg_severity) OVER () - min(weighted_avg_severity) OVER ()) END
      AS norm_severity,
    CASE WHEN max(inverse_footfall) OVER () = min(inverse_footfall) OVER () THEN 0.0
      ELSE (inverse_footfall - min(inverse_footfall) OVER ())
           / (max(inverse_footfall) OVER () - min(inverse_footfall) OVER ()) END
      AS norm_inverse_footfall
  FROM per_city
),
final AS (
  SELECT *, 0.4 * norm_crime_frequency + 0.4 * norm_severity + 0.2 * norm_inverse_footfall
    AS city_level_tvs FROM normed
)
SELECT CAST(row_number() OVER (ORDER BY city_level_tvs DESC NULLS LAST, city) AS INTEGER) AS rank,
  city, total_crime_count, weighted_avg_severity, inverse_footfall, norm_crime_frequency,
  norm_severity, norm_inverse_footfall, city_level_tvs,
  CASE WHEN city_level_tvs >= 0.45 THEN 'high' WHEN city_level_tvs >= 0.25 THEN 'medium'
       ELSE 'low' END AS score_band
FROM final
"""

_DETAIL_CTE = f"""{_SCORE_CTE},
detail AS (
  SELECT *, 0.4 * norm_crime_frequency + 0.4 * norm_severity_score
            + 0.2 * norm_inverse_footfall AS tvs
  FROM scored
),
yearly AS (
  SELECT city, year, avg(tvs) AS mean_tvs, count(*) AS row_count, count(tvs) AS scored
  FROM detail GROUP BY city, year
),
fit AS (
  SELECT city, count(*) AS points, regr_slope(mean_tvs, CAST(year AS DOUBLE)) AS slope,
    regr_intercept(mean_tvs, CAST(year AS DOUBLE)) AS intercept,
    CASE WHEN max(mean_tvs) > min(mean_tvs)
         THEN pow(covar_pop(CAST(year AS DOUBLE), mean_tvs), 2)
              / (var_pop(CAST(year AS DOUBLE)) * var_pop(mean_tvs)) END AS r2
  FROM yearly WHERE mean_tvs IS NOT NULL GROUP BY city HAVING count(*) >= 2
)"""

SCORE_SUMMARY_SQL = f"""
WITH {_DETAIL_CTE}
SELECT city, avg(tvs) AS average_tvs, max(tvs) AS max_tvs, min(tvs) AS min_tvs
FROM detail GROUP BY city
"""

YEARLY_TREND_SQL = f"""
WITH {_DETAIL_CTE}
SELECT city, year, mean_tvs, row_count, scored FROM yearly
"""

SEASONAL_PROFILE_SQL = f"""
WITH {_DETAIL_CTE}
SELECT city, season,
  CAST(CASE season WHEN 'winter' THEN 1 WHEN 'spring' THEN 2 WHEN 'summer' THEN 3 ELSE 4 END
       AS INTEGER) AS season_order,
  avg(tvs) AS mean_tvs
FROM detail WHERE season IS NOT NULL GROUP BY city, season
"""

TREND_FIT_SQL = f"""
WITH {_DETAIL_CTE}
SELECT city, points, slope, intercept, r2,
  CASE WHEN slope > 0 THEN 'rising' WHEN slope < 0 THEN 'falling' ELSE 'flat' END AS direction,
  coalesce(r2 < 0.5, false) AS weak
FROM fit
"""

SCORE_FORECAST_SQL = f"""
WITH {_DETAIL_CTE},
last AS (
  SELECT city, arg_max(year, year) AS last_year, arg_max(mean_tvs, year) AS last_tvs
  FROM yearly WHERE mean_tvs IS NOT NULL GROUP BY city
)
SELECT l.city, CAST(k.step AS INTEGER) AS step, CAST(l.last_year + k.step AS INTEGER) AS year,
  least(1.0, greatest(0.0, l.last_tvs + f.slope * k.step)) AS forecast_tvs
FROM last l JOIN fit f ON f.city = l.city
CROSS JOIN (SELECT unnest(generate_series(1, 3)) AS step) k
"""

ZONE_LABEL_CUTS_SQL = f"""
WITH {_ZONE_MONTHS_CTE}
SELECT z.city, c.q1 AS cut_low, c.q2 AS cut_high, count(*) AS zone_months,
  count(*) FILTER (WHERE risk_label = 'low') AS low,
  count(*) FILTER (WHERE risk_label = 'medium') AS medium,
  count(*) FILTER (WHERE risk_label = 'high') AS high
FROM zone_months z JOIN cuts c ON c.city = z.city
GROUP BY z.city, c.q1, c.q2
"""

_DENSITY_CTE = f"""{_ZONE_MONTHS_CTE},
centres AS (
  SELECT city, zone_code, avg(latitude) AS centre_lat, avg(longitude) AS centre_lon
  FROM clean WHERE zone_code IS NOT NULL GROUP BY city, zone_code
),
density AS (
  SELECT c.city, c.zone_code,
    count(p.poi_ref) FILTER (WHERE d <= 0.5) AS poi_count_within_500m,
    count(p.poi_ref) FILTER (WHERE d <= 1.0) AS poi_count_within_1km
  FROM centres c LEFT JOIN (
    SELECT c2.city, c2.zone_code, p.poi_ref,
      2 * 6371.0 * asin(sqrt(least(1.0,
        pow(sin(radians(p.lat - c2.centre_lat) / 2), 2)
        + cos(radians(c2.centre_lat)) * cos(radians(p.lat))
          * pow(sin(radians(p.lon - c2.centre_lon) / 2), 2)))) AS d
    FROM centres c2 JOIN pois p ON p.city = c2.city
  ) p ON p.city = c.city AND p.zone_code = c.zone_code
  GROUP BY c.city, c.zone_code
)"""

ZONE_POI_DENSITY_SQL = f"""
WITH {_DENSITY_CTE}
SELECT city, zone_code, poi_count_within_500m, poi_count_within_1km FROM density
"""

MODEL_TABLE_SQL = f"""
WITH {_DENSITY_CTE}
SELECT z.city, z.zone_code, z.year, z.month_number, z.season, z.crime_count,
  z.avg_distance_to_poi_km, z.min_distance_to_poi_km, z.most_common_category, z.risk_label,
  d.poi_count_within_500m, d.poi_count_within_1km
FROM zone_months z LEFT JOIN density d ON d.city = z.city AND d.zone_code = z.zone_code
"""

FOOTFALL_NORMALISED_SQL = """
WITH f AS (
  SELECT c.city, f.annual_overnight_trips_millions AS trips,
         1.0 / f.annual_overnight_trips_millions AS inverse_footfall
  FROM city_profile c JOIN footfall f ON f.city = c.city
)
SELECT city, trips, inverse_footfall,
  CASE WHEN max(inverse_footfall) OVER () = min(inverse_footfall) OVER () THEN 0.0
       ELSE (inverse_footfall - min(inverse_footfall) OVER ())
            / (max(inverse_footfall) OVER () - min(inverse_footfall) OVER ()) END
    AS norm_inverse_footfall
FROM f
"""

SCORE_EXTREMES_SQL = f"""
WITH ranking AS ({CITY_RISK_RANKING_SQL})
SELECT count(*) AS cities,
  arg_min(city, (-city_level_tvs, city)) AS highest_city, max(city_level_tvs) AS highest_tvs,
  arg_min(city, (city_level_tvs, city)) AS lowest_city, min(city_level_tvs) AS lowest_tvs
FROM ranking
"""

INCIDENT_DENSITY_GRID_SQL = f"""
WITH {_CLEAN_INCIDENTS_CTE}
SELECT c.city,
  CAST(floor((c.longitude - p.min_lon) * 111320 * cos(radians((p.min_lat + p.max_lat) / 2))
             / 250.0) AS INTEGER) AS cell_x,
  CAST(floor((c.latitude - p.min_lat) * 110540 / 250.0) AS INTEGER) AS cell_y,
  count(*) AS incidents, avg(c.latitude) AS centre_lat, avg(c.longitude) AS centre_lon
FROM clean c JOIN city_profile p ON p.city = c.city
GROUP BY ALL
"""

_EDGES_CTE = """
edges AS (
  SELECT e.city, e.u AS src, e.v AS dst, e.key AS edge_key, e.length, e.name, e.highway,
         e.oneway, a.y AS src_lat, a.x AS src_lon, b.y AS dst_lat, b.x AS dst_lon
  FROM street_edges e
  JOIN street_nodes a ON a.city = e.city AND a.node_id = e.u
  JOIN street_nodes b ON b.city = e.city AND b.node_id = e.v
)"""

INGEST_STREET_NETWORK_SQL = f"""
WITH {_EDGES_CTE}
SELECT city, src, dst, edge_key, length, name, highway, oneway, src_lat, src_lon, dst_lat,
       dst_lon
FROM edges
"""

EDGE_STREET_LABELS_SQL = f"""
WITH {_EDGES_CTE}
SELECT city, src, dst, edge_key,
  CASE WHEN len(name) > 0 THEN name[1]
       WHEN highway[1] IN ('footway', 'path', 'pedestrian', 'steps', 'track') THEN 'a footpath'
       ELSE 'an unnamed road' END AS label
FROM edges
"""

EDGE_BEARINGS_SQL = f"""
WITH {_EDGES_CTE},
b AS (
  SELECT city, src, dst, edge_key,
    degrees(atan2(sin(radians(dst_lon - src_lon)) * cos(radians(dst_lat)),
                  cos(radians(src_lat)) * sin(radians(dst_lat))
                  - sin(radians(src_lat)) * cos(radians(dst_lat))
                    * cos(radians(dst_lon - src_lon)))) AS raw
  FROM edges
),
m AS (SELECT *, ((raw % 360.0) + 360.0) % 360.0 AS bearing FROM b)
SELECT city, src, dst, edge_key, bearing,
  ['north', 'northeast', 'east', 'southeast', 'south', 'southwest', 'west', 'northwest']
    [CAST(((floor((bearing + 22.5) / 45) % 8) + 8) % 8 AS INTEGER) + 1] AS compass
FROM m
"""

CLIP_NETWORK_SQL = """
WITH kept AS (
  SELECT n.city, n.node_id FROM street_nodes n JOIN city_profile c ON c.city = n.city
  WHERE n.y BETWEEN c.min_lat AND c.max_lat AND n.x BETWEEN c.min_lon AND c.max_lon
)
SELECT e.city, e.u AS src, e.v AS dst, e.key AS edge_key, e.length, e.oneway
FROM street_edges e
WHERE EXISTS (SELECT 1 FROM kept k WHERE k.city = e.city AND k.node_id = e.u)
  AND EXISTS (SELECT 1 FROM kept k WHERE k.city = e.city AND k.node_id = e.v)
"""

_HAVERSINE = """2 * 6371.0 * asin(sqrt(least(1.0,
      pow(sin(radians({lat2} - {lat1}) / 2), 2)
      + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""

_NETWORK_CTE = f"""{_DETAIL_CTE},
{_EDGES_CTE},
zone_risk AS (
  SELECT c.city, c.zone_code, c.centre_lat, c.centre_lon, r.avg_tvs
  FROM (SELECT city, zone_code, avg(latitude) AS centre_lat, avg(longitude) AS centre_lon
        FROM clean WHERE zone_code IS NOT NULL GROUP BY city, zone_code) c
  JOIN (SELECT city, zone_code, avg(tvs) AS avg_tvs FROM detail
        WHERE tvs IS NOT NULL AND zone_code IS NOT NULL GROUP BY city, zone_code) r
    ON r.city = c.city AND r.zone_code = c.zone_code
),
node_pairs AS (
  SELECT n.city, n.node_id, z.zone_code, z.avg_tvs,
    {_HAVERSINE.format(lat1="n.y", lon1="n.x", lat2="z.centre_lat", lon2="z.centre_lon")} AS d
  FROM street_nodes n JOIN zone_risk z ON z.city = n.city
),
node_risk AS (
  SELECT city, node_id, arg_min(zone_code, (d, zone_code)) AS nearest_zone, min(d) AS distance_km,
         arg_min(avg_tvs, (d, zone_code)) AS risk
  FROM node_pairs GROUP BY city, node_id
),
risk_edges AS (
  SELECT e.city, e.src, e.dst, e.edge_key, e.length, (a.risk + b.risk) / 2 AS risk_score
  FROM edges e
  LEFT JOIN node_risk a ON a.city = e.city AND a.node_id = e.src
  LEFT JOIN node_risk b ON b.city = e.city AND b.node_id = e.dst
)"""

ZONE_RISK_LOOKUP_SQL = f"""
WITH {_NETWORK_CTE}
SELECT city, zone_code, centre_lat, centre_lon, avg_tvs FROM zone_risk
"""

NODE_RISK_SQL = f"""
WITH {_NETWORK_CTE}
SELECT city, node_id, nearest_zone, distance_km, risk FROM node_risk
"""

NETWORK_RISK_SQL = f"""
WITH {_NETWORK_CTE}
SELECT city, src, dst, edge_key, length, risk_score,
  coalesce(length, 1.0) * (1 + 100.0 * coalesce(risk_score, 0.0)) AS risk_weighted_cost
FROM risk_edges
"""

NETWORK_SUMMARY_SQL = f"""
WITH {_NETWORK_CTE},
ends AS (SELECT city, src AS node_id FROM risk_edges UNION SELECT city, dst FROM risk_edges)
SELECT n.city, count(*) AS nodes,
  coalesce(max(e.edges), 0) AS edges, max(e.mean_risk) AS mean_risk,
  max(e.min_risk) AS min_risk, max(e.max_risk) AS max_risk,
  count(*) FILTER (WHERE x.node_id IS NULL) AS isolated
FROM street_nodes n
LEFT JOIN ends x ON x.city = n.city AND x.node_id = n.node_id
LEFT JOIN (SELECT city, count(*) AS edges, avg(risk_score) AS mean_risk,
                  min(risk_score) AS min_risk, max(risk_score) AS max_risk
           FROM risk_edges GROUP BY city) e ON e.city = n.city
GROUP BY n.city
"""

SNAP_ROUTE_ENDS_SQL = f"""
WITH ends AS (
  SELECT request_id, city, 'start' AS side, start_lat AS lat, start_lon AS lon
  FROM route_requests WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL
    AND end_lat IS NOT NULL AND end_lon IS NOT NULL
  UNION ALL
  SELECT request_id, city, 'end', end_lat, end_lon
  FROM route_requests WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL
    AND end_lat IS NOT NULL AND end_lon IS NOT NULL
),
pairs AS (
  SELECT e.request_id, e.side, n.node_id,
    {_HAVERSINE.format(lat1="e.lat", lon1="e.lon", lat2="n.y", lon2="n.x")} AS d
  FROM ends e JOIN street_nodes n ON n.city = e.city
),
best AS (
  SELECT request_id, side, arg_min(node_id, (d, node_id)) AS node_id, min(d) * 1000 AS distance_m
  FROM pairs GROUP BY request_id, side
)
SELECT e.request_id, e.side, b.node_id, b.distance_m
FROM ends e LEFT JOIN best b ON b.request_id = e.request_id AND b.side = e.side
"""

ATTRACTION_NEIGHBOUR_PAIRS_SQL = f"""
WITH {_CLEAN_POIS_CTE},
attractions AS (
  SELECT city, poi_ref, lat, lon FROM pois
  WHERE poi_type IN ('attraction', 'museum', 'gallery', 'viewpoint') AND name IS NOT NULL
),
ranked AS (
  SELECT a.city, a.poi_ref AS lister, b.poi_ref AS listed,
    {_HAVERSINE.format(lat1="a.lat", lon1="a.lon", lat2="b.lat", lon2="b.lon")} AS d,
    row_number() OVER (PARTITION BY a.poi_ref ORDER BY
      {_HAVERSINE.format(lat1="a.lat", lon1="a.lon", lat2="b.lat", lon2="b.lon")}, b.poi_ref) AS r
  FROM attractions a JOIN attractions b ON b.city = a.city AND b.poi_ref <> a.poi_ref
),
pairs AS (
  SELECT city, least(lister, listed) AS lo, greatest(lister, listed) AS hi, lister, d
  FROM ranked WHERE r <= 3
)
SELECT city, min(lister) AS from_poi_ref,
  CASE WHEN min(lister) = lo THEN hi ELSE lo END AS to_poi_ref, min(d) AS distance_km
FROM pairs GROUP BY city, lo, hi
"""

NAMED_ATTRACTIONS_SQL = f"""
WITH {_CLEAN_POIS_CTE},
firsts AS (
  SELECT city, name, min(poi_ref) AS poi_ref, arg_min(poi_type, poi_ref) AS poi_type
  FROM pois
  WHERE poi_type IN ('attraction', 'museum', 'gallery', 'viewpoint') AND name IS NOT NULL
  GROUP BY city, name
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY poi_ref) AS position FROM firsts
)
SELECT city, CAST(position AS INTEGER) AS position, name, poi_ref, poi_type
FROM ordered WHERE position <= 20
"""

POI_TYPE_SHARES_SQL = r"""
WITH f AS (
  SELECT regexp_extract(source_file, '^(.*)_poi\.geojson$', 1) AS city, tourism AS poi_type
  FROM poi_features WHERE tourism IS NOT NULL
)
SELECT city, poi_type, count(*) AS features,
  count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM f GROUP BY city, poi_type
UNION ALL
SELECT NULL, poi_type, count(*), count(*) / sum(count(*)) OVER () FROM f GROUP BY poi_type
"""

LABEL_SHARES_SQL = f"""
WITH {_ZONE_MONTHS_CTE}
SELECT city, risk_label, count(*) AS zone_months,
  count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM zone_months GROUP BY city, risk_label
UNION ALL
SELECT NULL, risk_label, count(*), count(*) / sum(count(*)) OVER ()
FROM zone_months GROUP BY risk_label
"""

LANDMARK_RESOLUTION_SQL = f"""
WITH {_CLEAN_POIS_CTE},
sides AS (
  SELECT request_id, city, 'start' AS side, start_name AS text FROM route_requests
  WHERE start_name IS NOT NULL OR end_name IS NOT NULL
  UNION ALL
  SELECT request_id, city, 'end', end_name FROM route_requests
  WHERE start_name IS NOT NULL OR end_name IS NOT NULL
),
hits AS (
  SELECT s.request_id, s.side, count(p.poi_ref) AS matches,
    arg_min(p.poi_ref, p.poi_ref) AS poi_ref
  FROM sides s LEFT JOIN pois p
    ON p.city = s.city AND p.name IS NOT NULL AND contains(lower(p.name), lower(s.text))
  GROUP BY s.request_id, s.side
)
SELECT s.request_id, s.side, s.text, h.matches,
  CASE WHEN h.poi_ref IS NULL THEN 'not_found' ELSE 'found' END AS status,
  h.poi_ref, p.name, p.lat, p.lon
FROM sides s JOIN hits h ON h.request_id = s.request_id AND h.side = s.side
LEFT JOIN pois p ON p.poi_ref = h.poi_ref
"""

WEIGHT_COVERAGE_SQL = f"""
WITH {_CLEAN_INCIDENTS_CTE},
area AS ({CLEAN_AREA_TOTALS_SQL}),
seen AS (
  SELECT DISTINCT s.city, s.category, c.nation
  FROM (SELECT city, category FROM clean UNION ALL SELECT city, category FROM area) s
  JOIN city_profile c ON c.city = s.city
),
weights AS (SELECT DISTINCT nation, category FROM severity_weights)
SELECT city, category, 'no_weight' AS issue FROM seen s
WHERE NOT EXISTS (SELECT 1 FROM weights w WHERE w.nation = s.nation AND w.category = s.category)
UNION ALL
SELECT c.city, w.category, 'no_data'
FROM (SELECT DISTINCT city, nation FROM seen) c JOIN weights w ON w.nation = c.nation
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.city = c.city AND s.category = w.category)
"""

INCIDENTS_LABELLED_SQL = f"""
WITH {_ZONE_MONTHS_CTE}
SELECT w.city, w.zone_code, w.year, w.month_number, w.category, w.distance_to_nearest_poi_km,
  z.crime_count AS zone_month_count, z.risk_label
FROM with_distance w LEFT JOIN zone_months z
  ON z.city = w.city AND z.zone_code = w.zone_code AND z.year = w.year
  AND z.month_number = w.month_number AND z.zone_name IS NOT DISTINCT FROM w.zone_name
"""

LANDMARK_FEATURES_SQL = f"""
WITH {_CLEAN_POIS_CTE},
marks AS (
  SELECT city, name, min(poi_ref) AS poi_ref, arg_min(lat, poi_ref) AS lat,
         arg_min(lon, poi_ref) AS lon
  FROM pois WHERE name IS NOT NULL GROUP BY city, name
),
feats AS (
  SELECT m.city, m.name, avg(o.d) AS avg_distance_km, min(o.d) AS min_distance_km,
    count(o.d) FILTER (WHERE o.d <= 0.5) AS poi_count_500m,
    count(o.d) FILTER (WHERE o.d <= 1.0) AS poi_count_1km
  FROM marks m LEFT JOIN (
    SELECT m2.city, m2.name,
      {_HAVERSINE.format(lat1="m2.lat", lon1="m2.lon", lat2="p.lat", lon2="p.lon")} AS d
    FROM marks m2 JOIN pois p ON p.city = m2.city AND (p.name IS NULL OR p.name <> m2.name)
  ) o ON o.city = m.city AND o.name = m.name
  GROUP BY m.city, m.name
)
SELECT r.scenario_id, f.name IS NOT NULL AS found, f.avg_distance_km, f.min_distance_km,
  f.poi_count_500m, f.poi_count_1km
FROM risk_scenarios r LEFT JOIN feats f ON f.city = r.city AND f.name = r.landmark
WHERE r.landmark IS NOT NULL
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "clean_incidents": CLEAN_INCIDENTS_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "clean_area_totals": CLEAN_AREA_TOTALS_SQL,
    "validate_lookups": VALIDATE_LOOKUPS_SQL,
    "zone_month_counts": ZONE_MONTH_COUNTS_SQL,
    "zone_centres": ZONE_CENTRES_SQL,
    "category_catalogue": CATEGORY_CATALOGUE_SQL,
    "late_rows_report": LATE_ROWS_REPORT_SQL,
    "duplicate_incident_report": DUPLICATE_INCIDENT_REPORT_SQL,
    "area_yearly_totals": AREA_YEARLY_TOTALS_SQL,
    "clean_pois": CLEAN_POIS_SQL,
    "incident_nearest_poi": INCIDENT_NEAREST_POI_SQL,
    "zone_month_features": ZONE_MONTH_FEATURES_SQL,
    "score_detail": SCORE_DETAIL_SQL,
    "city_risk_ranking": CITY_RISK_RANKING_SQL,
    "score_summary": SCORE_SUMMARY_SQL,
    "yearly_trend": YEARLY_TREND_SQL,
    "seasonal_profile": SEASONAL_PROFILE_SQL,
    "trend_fit": TREND_FIT_SQL,
    "score_forecast": SCORE_FORECAST_SQL,
    "zone_label_cuts": ZONE_LABEL_CUTS_SQL,
    "zone_poi_density": ZONE_POI_DENSITY_SQL,
    "model_table": MODEL_TABLE_SQL,
    "footfall_normalised": FOOTFALL_NORMALISED_SQL,
    "score_extremes": SCORE_EXTREMES_SQL,
    "incident_density_grid": INCIDENT_DENSITY_GRID_SQL,
    "ingest_street_network": INGEST_STREET_NETWORK_SQL,
    "edge_street_labels": EDGE_STREET_LABELS_SQL,
    "edge_bearings": EDGE_BEARINGS_SQL,
    "clip_network": CLIP_NETWORK_SQL,
    "zone_risk_lookup": ZONE_RISK_LOOKUP_SQL,
    "node_risk": NODE_RISK_SQL,
    "network_risk": NETWORK_RISK_SQL,
    "network_summary": NETWORK_SUMMARY_SQL,
    "snap_route_ends": SNAP_ROUTE_ENDS_SQL,
    "attraction_neighbour_pairs": ATTRACTION_NEIGHBOUR_PAIRS_SQL,
    "named_attractions": NAMED_ATTRACTIONS_SQL,
    "poi_type_shares": POI_TYPE_SHARES_SQL,
    "label_shares": LABEL_SHARES_SQL,
    "landmark_resolution": LANDMARK_RESOLUTION_SQL,
    "weight_coverage": WEIGHT_COVERAGE_SQL,
    "incidents_labelled": INCIDENTS_LABELLED_SQL,
    "landmark_features": LANDMARK_FEATURES_SQL,
}
