-- Shared definitions for the reference SQL (DuckDB dialect) over views named
-- after the landed tables. records: one classified row per distinct topic
-- position; orders: the accepted ones, typed; dictionary: one name per code.
records_text AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp",
         CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
  FROM charge_messages
),
records_obj AS (
  SELECT *, CASE WHEN coalesce(json_valid(txt), false) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_object
  FROM records_text
),
records_fields AS (
  SELECT topic, "partition", "offset", "timestamp", txt, is_object,
         CASE WHEN is_object THEN json_extract_string(txt, '$.serviceName') END AS service_name,
         CASE WHEN is_object THEN json_extract_string(txt, '$.bussinessRst') END AS result_code,
         CASE WHEN is_object THEN json_extract_string(txt, '$.chargefee') END AS fee_text,
         CASE WHEN is_object THEN json_extract_string(txt, '$.receiveNotifyTime') END AS notify_time,
         CASE WHEN is_object THEN json_extract_string(txt, '$.provinceCode') END AS province_text,
         CASE WHEN is_object THEN json_extract_string(txt, '$.RequestId') END AS request_id,
         CASE WHEN is_object THEN json_extract_string(txt, '$.gateway') END AS gateway
  FROM records_obj
),
records AS (
  SELECT *,
    CASE
      WHEN NOT is_object THEN 'malformed_json'
      WHEN service_name IS NULL THEN 'missing_service'
      WHEN lower(service_name) <> 'rechargenotifyreq' OR result_code IS NULL
           OR NOT regexp_matches(result_code, '[^\t\n\x0B\f\r\x{85}\p{Z}]') THEN 'filtered'
      WHEN fee_text IS NULL OR NOT regexp_full_match(fee_text, '[+-]?[0-9]+(\.[0-9]+)?')
           OR TRY_CAST(round(TRY_CAST(fee_text AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) IS NULL THEN 'bad_fee'
      WHEN province_text IS NOT NULL AND NOT (regexp_full_match(province_text, '[+-]?[0-9]+')
           AND TRY_CAST(province_text AS INTEGER) IS NOT NULL) THEN 'bad_province'
      WHEN notify_time IS NULL OR length(notify_time) < 10 THEN 'bad_time'
      ELSE 'accepted'
    END AS disposition
  FROM records_fields
),
orders AS (
  SELECT topic, "partition", "offset", "timestamp", result_code,
         CAST(round(CAST(fee_text AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) AS fee,
         notify_time, substr(notify_time, 1, 10) AS hour,
         coalesce(TRY_CAST(province_text AS INTEGER), 0) AS province_code,
         request_id, result_code = '0000' AS is_success, gateway, txt
  FROM records WHERE disposition = 'accepted'
),
dictionary_lines AS (
  SELECT line_no, string_split(regexp_replace(line, '\r$', ''), ' ') AS parts FROM province_lines
),
dictionary AS (
  SELECT CAST(parts[1] AS INTEGER) AS province_code, arg_max(parts[2], line_no) AS province_name
  FROM dictionary_lines
  WHERE regexp_full_match(parts[1], '[+-]?[0-9]+') AND TRY_CAST(parts[1] AS INTEGER) IS NOT NULL
    AND len(parts) >= 2 AND parts[2] <> ''
  GROUP BY 1
)
