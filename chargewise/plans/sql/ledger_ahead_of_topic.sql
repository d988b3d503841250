WITH writes AS (
  SELECT *, 0 AS log FROM offset_commits UNION ALL BY NAME SELECT *, 1 AS log FROM recent_commits
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, field ORDER BY log DESC, written_at DESC, write_id DESC) AS n
  FROM writes WHERE regexp_full_match(field, '.*-(0|[1-9][0-9]*)')
), saved AS (
  SELECT group_id, regexp_extract(field, '^(.*)-[^-]*$', 1) AS topic, CAST(regexp_extract(field, '-([^-]*)$', 1) AS INTEGER) AS "partition",
         TRY_CAST(until_offset AS BIGINT) AS saved_offset, written_at
  FROM latest WHERE n = 1
), ends AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM charge_messages GROUP BY topic, "partition"
)
SELECT group_id, topic, "partition", saved_offset, end_offset, saved_offset - end_offset AS ahead, written_at
FROM saved LEFT JOIN ends USING (topic, "partition") WHERE saved_offset > coalesce(end_offset, 0)
