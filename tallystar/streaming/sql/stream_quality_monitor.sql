SELECT to_timestamp(first_day * 86400) AS window_start, to_timestamp((first_day + 7) * 86400) AS window_end,
       count(*) AS entry_rows, count(fault) AS invalid_rows,
       count(*) FILTER (fault IS NULL AND is_planned IS NULL) AS unallocated_rows,
       (invalid_rows + unallocated_rows) / entry_rows AS reject_share
FROM (SELECT fault, is_planned,
             CAST(make_timestamp(epoch_us(logged_at)) AS DATE) - DATE '1970-01-01' - unnest(range(7)) AS first_day
      FROM all_entries
      LEFT JOIN (SELECT DISTINCT client, project, person, true AS is_planned FROM valid_allocations)
          USING (client, project, person))
GROUP BY first_day
