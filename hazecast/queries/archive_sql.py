"""DuckDB SQL versions of the catalog and archive queries. Queries that unpack files have no SQL equivalent."""

EXPECTED_PARTITIONS = """
SELECT city, sensor_id, year::INT AS year,
       'records/csv.gz/locationid=' || sensor_id || '/year=' || year || '/' AS prefix
FROM (SELECT city, sensor_id, unnest(range(2016, 2026)) AS year
      FROM (SELECT DISTINCT city, sensor_id FROM city_sensors))
"""

SELECTED = f"""
WITH expected AS ({EXPECTED_PARTITIONS}),
selected AS (
    SELECT *, split_part(object_key, '/', -1) AS file_name,
           object_key < max(object_key) OVER (PARTITION BY city, sensor_id, year, file_name) AS overwritten
    FROM expected JOIN archive_objects ON regexp_extract(object_key, '^([^/]*/){{4}}') = prefix
    WHERE NOT ends_with(object_key, '/')),
downloaded AS (
    SELECT city || '/Sensor_' || sensor_id || '/' || year || '/' || file_name AS file_path, object_key, content
    FROM selected WHERE NOT overwritten)
"""

CATALOG_ENTRIES = """
SELECT city, sensor_id, count(*) AS times_listed,
       count(*) OVER (PARTITION BY sensor_id) AS n_cities, count(*) OVER (PARTITION BY city) AS n_sensors
FROM city_sensors GROUP BY city, sensor_id
"""

ARCHIVE_SELECTION = f"""{SELECTED}
SELECT city, object_key, sensor_id, year, file_name, size_bytes, overwritten FROM selected
"""

ARCHIVE_FILE_COUNTS = f"""{SELECTED}
SELECT city, sensor_id, year, count(object_key) AS n_files, coalesce(sum(size_bytes), 0)::BIGINT AS n_bytes,
       max(modified_at) AS last_modified_at
FROM expected LEFT JOIN selected USING (city, sensor_id, year) GROUP BY ALL
"""

MISSING_PARTITIONS = f"""{SELECTED}
SELECT city, sensor_id, year, prefix, sensor_id IN (SELECT sensor_id FROM selected) AS sensor_has_files
FROM expected ANTI JOIN selected USING (city, sensor_id, year)
"""

ARCHIVE_DOWNLOAD = f"""{SELECTED}
SELECT file_path, object_key, octet_length(content) AS n_bytes, sha256(content) AS sha256 FROM downloaded
"""

ARCHIVE_DOWNLOAD_RESUME = f"""{SELECTED}
SELECT file_path,
       CASE WHEN old.content IS NULL THEN 'added' WHEN new.content IS NULL THEN 'kept'
            WHEN old.content = new.content THEN 'unchanged' ELSE 'replaced' END AS action,
       object_key,
       octet_length(coalesce(new.content, old.content)) AS n_bytes,
       sha256(coalesce(new.content, old.content)) AS sha256
FROM downloaded AS new FULL JOIN landed_files AS old USING (file_path)
"""

LANDING_TREE_INVENTORY = """
SELECT file_path, parts IS NOT NULL AS is_data, parts[1] AS city, parts[2][8:]::BIGINT AS sensor_id,
       parts[3]::INT AS year, parts[4] AS file_name, octet_length(content) AS n_bytes
FROM (SELECT *, CASE WHEN regexp_full_match(file_path, '[^/]+/Sensor_[0-9]{1,18}/[0-9]{4}/[^/]+')
                     THEN string_split(file_path, '/') END AS parts
      FROM landed_files)
"""
