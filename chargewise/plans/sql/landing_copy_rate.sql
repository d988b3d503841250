WITH copies AS (
  SELECT topic, "partition", "offset", "timestamp", count(*) AS copies FROM charge_messages GROUP BY ALL
)
SELECT topic, "partition", CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_day,
       count(*)::BIGINT AS positions, sum(copies)::BIGINT AS landed_rows,
       count_if(copies > 1)::BIGINT AS copied_positions
FROM copies GROUP BY 1, 2, 3
