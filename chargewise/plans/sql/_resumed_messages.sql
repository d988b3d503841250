-- Landed records at or after the saved positions of consumer group charge-rt,
-- for the partitions it has saved (the current value is the latest write).
ledger_keyed AS (
  SELECT group_id, regexp_extract(field, '^(.*)-[^-]*$', 1) AS topic,
         TRY_CAST(regexp_extract(field, '-([^-]*)$', 1) AS INTEGER) AS "partition",
         until_offset, written_at, write_id
  FROM offset_commits
  WHERE regexp_full_match(field, '.*-(0|[1-9][0-9]*)')
),
ledger_latest AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY written_at DESC, write_id DESC) AS rn
  FROM ledger_keyed
),
ledger_starts AS (
  SELECT topic, "partition", TRY_CAST(until_offset AS BIGINT) AS start_offset
  FROM ledger_latest WHERE rn = 1 AND group_id = 'charge-rt' AND regexp_full_match(until_offset, '[+-]?[0-9]+')
),
resumed_messages AS (
  SELECT m.* FROM charge_messages m JOIN ledger_starts s USING (topic, "partition")
  WHERE m."offset" >= s.start_offset
)
