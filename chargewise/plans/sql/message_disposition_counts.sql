SELECT r.topic, r."partition", r.disposition, count(*)::BIGINT AS records, sum(c.copies)::BIGINT AS landed_rows
FROM records r
JOIN (SELECT topic, "partition", "offset", count(*) AS copies FROM charge_messages GROUP BY ALL) c
  USING (topic, "partition", "offset")
GROUP BY 1, 2, 3
