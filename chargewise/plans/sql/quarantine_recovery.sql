WITH rejected AS (
  SELECT *, coalesce(result_code = '0000', false) AS success,
         CASE WHEN regexp_full_match(fee_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN fee_text
              WHEN regexp_full_match(fee_text, '[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?') THEN replace(fee_text, ',', '') END AS plain
  FROM records WHERE disposition NOT IN ('accepted', 'filtered')
), mended AS (
  SELECT *, coalesce(TRY_CAST(round(TRY_CAST(plain AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), CASE WHEN NOT success THEN 0 END) AS new_fee,
         CASE WHEN length(notify_time) >= 10 THEN substr(notify_time, 1, 10)
              WHEN length(request_id) >= 10 THEN substr(request_id, 1, 10) END AS new_hour
  FROM rejected
), judged AS (
  SELECT *, disposition NOT IN ('malformed_json', 'missing_service') AND new_fee IS NOT NULL AND new_hour IS NOT NULL AS recovered
  FROM mended
)
SELECT topic, "partition", "offset", disposition AS reason, recovered, CASE WHEN recovered THEN new_hour END AS hour,
       CASE WHEN recovered THEN coalesce(CASE WHEN regexp_full_match(province_text, '[+-]?[0-9]+') THEN TRY_CAST(province_text AS INTEGER) END, 0) END AS province_code,
       CASE WHEN recovered THEN CAST(new_fee AS DECIMAL(18,2)) END AS fee, CASE WHEN recovered THEN success END AS is_success
FROM judged
