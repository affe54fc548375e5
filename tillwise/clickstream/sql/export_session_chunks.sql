SELECT CAST(instant(start_time) AS DATE) AS start_date, count(*) AS records,
    CAST(coalesce(sum(len(page_views)), 0) AS BIGINT) AS page_views,
    CAST(coalesce(sum(cardinality(cart_contents)), 0) AS BIGINT) AS cart_entries,
    CAST(coalesce(sum(list_sum([item.quantity FOR item IN map_values(cart_contents)])), 0) AS BIGINT) AS cart_units
FROM shop_sessions
GROUP BY start_date
