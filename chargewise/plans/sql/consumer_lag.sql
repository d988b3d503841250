WITH keyed AS (
  SELECT group_id, regexp_extract(field, '^(.*)-[^-]*$', 1) AS topic,
         TRY_CAST(regexp_extract(field, '-([^-]*)$', 1) AS INTEGER) AS "partition",
         until_offset, written_at, write_id
  FROM offset_commits
  WHERE regexp_full_match(field, '.*-(0|[1-9][0-9]*)')
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY written_at DESC, write_id DESC) AS rn
  FROM keyed
), ledger AS (
  SELECT group_id, topic, "partition",
         CASE WHEN regexp_full_match(until_offset, '[+-]?[0-9]+') THEN TRY_CAST(until_offset AS BIGINT) END AS saved_offset
  FROM latest WHERE rn = 1
), ranges AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM charge_messages GROUP BY 1, 2
)
SELECT l.group_id, l.topic, l."partition", l.saved_offset, r.end_offset, r.end_offset - l.saved_offset AS lag
FROM ledger l JOIN ranges r USING (topic, "partition")
