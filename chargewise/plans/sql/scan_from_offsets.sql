WITH keyed AS (
  SELECT group_id, regexp_extract(field, '^(.*)-[^-]*$', 1) AS topic,
         TRY_CAST(regexp_extract(field, '-([^-]*)$', 1) AS INTEGER) AS "partition",
         until_offset, written_at, write_id
  FROM offset_commits
  WHERE regexp_full_match(field, '.*-(0|[1-9][0-9]*)')
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY written_at DESC, write_id DESC) AS rn
  FROM keyed
), starts AS (
  SELECT topic, "partition", TRY_CAST(until_offset AS BIGINT) AS start_offset
  FROM latest WHERE rn = 1 AND group_id = 'charge-rt' AND regexp_full_match(until_offset, '[+-]?[0-9]+')
)
SELECT DISTINCT m.topic, m."partition", m."offset", m."timestamp"
FROM charge_messages m JOIN starts s USING (topic, "partition")
WHERE m."offset" >= s.start_offset
