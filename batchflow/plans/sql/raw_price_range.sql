-- include: raw_records
SELECT dt, count(*)::BIGINT AS element_count,
       count_if(price IS NULL OR (CAST(price AS VARCHAR) = 'nan'))::BIGINT AS missing_count,
       count_if(NOT (price IS NULL OR (CAST(price AS VARCHAR) = 'nan')) AND NOT price BETWEEN 0 AND 1000000)::BIGINT AS unexpected_count,
       count_if(NOT (price IS NULL OR (CAST(price AS VARCHAR) = 'nan')) AND NOT price BETWEEN 0 AND 1000000) = 0 AS success
FROM typed GROUP BY dt
