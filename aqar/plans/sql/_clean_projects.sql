-- Clean projects: strip cells, treat blank/NaN/NaT as missing, coerce, validate, keep the first row per id.
WITH s AS (
  SELECT source_file, source_row,
    list_transform([project_id, area_id, area_name_en, developer_id, developer_name, project_status,
                    project_type_en, percent_completed, no_of_units, no_of_buildings, no_of_villas, no_of_lands,
                    project_start_date, project_end_date, project_name, master_project_en, master_developer_name],
                   lambda x: CASE WHEN trim(x, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))
                                  IN ('', 'NaN', 'NaT') THEN NULL
                             ELSE trim(x, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))
                        END) AS c
  FROM project_rows
), n AS (
  SELECT source_file, source_row, c,
    list_transform(c, lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                                THEN TRY_CAST(x AS DOUBLE) END) AS num,
    list_transform([c[13], c[14]], lambda x: CASE WHEN regexp_full_match(x,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?')
        THEN TRY_CAST(substr(x, 1, 10) AS DATE) END) AS dt
  FROM s
), t AS (
  SELECT source_file, source_row,
    CASE WHEN num[1] = floor(num[1]) THEN CAST(num[1] AS BIGINT) END AS project_id,
    c[15] AS project_name, c[16] AS master_project_en,
    CAST(trunc(num[2]) AS BIGINT) AS area_id, c[3] AS area_name_en,
    CAST(trunc(num[4]) AS BIGINT) AS developer_id, c[5] AS developer_name, c[17] AS master_developer_name,
    CASE upper(c[6]) WHEN 'FINISHED' THEN 'Finished' WHEN 'ACTIVE' THEN 'Active' WHEN 'NOT_STARTED' THEN 'Not Started'
         WHEN 'PENDING' THEN 'Pending' WHEN 'CONDITIONAL_ACTIVATING' THEN 'Conditional Activating'
         WHEN 'FRIEZED' THEN 'Frozen' ELSE c[6] END AS project_status,
    c[7] AS project_type,
    least(greatest(COALESCE(num[8], 0.0), 0.0), 100.0) AS percent_completed,
    COALESCE(CAST(trunc(num[9]) AS BIGINT), 0) AS no_of_units,
    COALESCE(CAST(trunc(num[10]) AS BIGINT), 0) AS no_of_buildings,
    COALESCE(CAST(trunc(num[11]) AS BIGINT), 0) AS no_of_villas,
    COALESCE(CAST(trunc(num[12]) AS BIGINT), 0) AS no_of_lands,
    dt[1] AS project_start_date, dt[2] AS project_end_date,
    (c[2] IS NOT NULL AND num[2] IS NULL) OR (c[4] IS NOT NULL AND num[4] IS NULL)
      OR (c[8] IS NOT NULL AND num[8] IS NULL) OR (c[9] IS NOT NULL AND num[9] IS NULL)
      OR (c[10] IS NOT NULL AND num[10] IS NULL) OR (c[11] IS NOT NULL AND num[11] IS NULL)
      OR (c[12] IS NOT NULL AND num[12] IS NULL) AS bad_number,
    (c[13] IS NOT NULL AND dt[1] IS NULL) OR (c[14] IS NOT NULL AND dt[2] IS NULL) AS bad_date
  FROM n
), v AS (
  SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY source_file, source_row) AS rn
  FROM t
  WHERE project_id IS NOT NULL AND area_name_en IS NOT NULL AND developer_name IS NOT NULL
    AND project_status IS NOT NULL AND no_of_units >= 0 AND no_of_buildings >= 0 AND no_of_villas >= 0
    AND no_of_lands >= 0 AND NOT bad_number AND NOT bad_date
)
SELECT project_id, project_name, master_project_en, area_id, area_name_en, developer_id, developer_name,
       master_developer_name, project_status, project_type, percent_completed,
       CAST(no_of_units AS INTEGER) AS no_of_units, CAST(no_of_buildings AS INTEGER) AS no_of_buildings,
       CAST(no_of_villas AS INTEGER) AS no_of_villas, CAST(no_of_lands AS INTEGER) AS no_of_lands,
       project_start_date, project_end_date,
       CASE WHEN date_diff('day', project_start_date, project_end_date) >= 0
            THEN CAST(date_diff('day', project_start_date, project_end_date) AS INTEGER) END AS planned_duration_days,
       CAST(year(project_start_date) AS INTEGER) AS start_year,
       COALESCE(project_status = 'Finished', false) AS is_ready,
       COALESCE(project_status IN ('Active', 'Not Started', 'Pending', 'Conditional Activating'), false) AS is_offplan,
       percent_completed >= 100 AS is_delivered,
       CAST(no_of_units + no_of_buildings + no_of_villas + no_of_lands AS INTEGER) AS total_assets
FROM v WHERE rn = 1
