SELECT file_name, if(is_loaded, 'loaded', 'failed') AS status, count(place) AS records,
    count(*) FILTER (is_accepted) AS accepted, count(*) FILTER (NOT is_accepted) AS rejected,
    CAST(coalesce(sum(page_view_count) FILTER (is_accepted), 0) AS BIGINT) AS page_views
FROM landed_files LEFT JOIN landed_records USING (file_name)
GROUP BY file_name, is_loaded
