-- The raw tables without copies, typed and flattened, and the aggregates that several statements share.
WITH
typed_orders AS (
    SELECT DISTINCT ON (transaction_id) *, instant(t.timestamp) AS order_time, coalesce(cents(total), 0) AS amount
    FROM shop_transactions t
    WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL
),
completed AS (SELECT * FROM typed_orders WHERE status = 'completed'),
lines AS (
    SELECT transaction_id, user_id, order_time, status, CAST(place - 1 AS INT) AS line_position,
        line.product_id, line.quantity, line.unit_price, line.subtotal, coalesce(cents(line.subtotal), 0) AS amount
    FROM (SELECT *, unnest(items) AS line, generate_subscripts(items, 1) AS place FROM typed_orders)
),
catalog AS (
    SELECT *, coalesce(sub.name, 'Unknown') AS subcategory_name, coalesce(sub.profit_margin, 0) AS profit_margin
    FROM (
        SELECT p.*, coalesce(c.name, 'Unknown') AS category_name,
            [s FOR s IN c.subcategories IF s.subcategory_id = nullif(p.subcategory_id, '')][1] AS sub
        FROM shop_products p LEFT JOIN shop_categories c USING (category_id)
    )
),
sold AS (
    SELECT l.*, CAST(order_time AS DATE) AS sale_date, category_id, category_name, subcategory_id, profit_margin
    FROM lines l LEFT JOIN catalog USING (product_id)
    WHERE status = 'completed'
),
daily_sales AS (
    SELECT sale_date, category_id, category_name, CAST(sum(amount) AS DOUBLE) AS revenue,
        CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_sold, count(DISTINCT transaction_id) AS transaction_count
    FROM sold GROUP BY ALL
),
named_sales AS (
    SELECT sale_date, category_name, sum(amount) AS revenue
    FROM sold WHERE sale_date IS NOT NULL AND category_name IS NOT NULL GROUP BY ALL
),
leading_categories AS (
    SELECT category_name, sum(revenue) AS total, row_number() OVER (ORDER BY total DESC, category_name) AS place
    FROM named_sales GROUP BY category_name QUALIFY place <= 5
),
prices AS (
    SELECT product_id, instant(entry.date) AS since, arg_max(cents(entry.price), place) AS price
    FROM (SELECT *, unnest(price_history) AS entry, generate_subscripts(price_history, 1) AS place FROM shop_products)
    WHERE since IS NOT NULL AND cents(entry.price) IS NOT NULL
    GROUP BY product_id, since
),
buyers AS (
    SELECT user_id, sum(amount) AS spent, count(*) AS purchases,
        min(order_time) AS first_purchase_date, max(order_time) AS last_purchase_date
    FROM completed GROUP BY user_id
),
thresholds AS (
    SELECT count(*) AS n,
        list(spent ORDER BY spent)[n * 8 // 10 + 1] AS spend_high,
        list(spent ORDER BY spent)[n * 4 // 10 + 1] AS spend_mid,
        list(purchases ORDER BY purchases)[n * 8 // 10 + 1] AS count_high,
        list(purchases ORDER BY purchases)[n * 4 // 10 + 1] AS count_mid
    FROM buyers
),
tagged AS (
    SELECT buyers.*, [tag FOR tag IN [
        CASE WHEN spent >= spend_high THEN 'high_value' WHEN spent >= spend_mid THEN 'medium_value'
            WHEN spent > 0 THEN 'low_value' END,
        CASE WHEN purchases >= count_high THEN 'frequent_buyer' WHEN purchases >= count_mid THEN 'regular_buyer'
            ELSE 'new_buyer' END
    ] IF tag IS NOT NULL] AS tags
    FROM buyers, thresholds
),
leading_states AS (
    SELECT geo_data.state AS state, count(DISTINCT user_id) AS total_users, sum(amount) AS revenue,
        count(cents(total)) AS priced, CAST(row_number() OVER (ORDER BY revenue DESC, state NULLS LAST) AS INT) AS place
    FROM completed JOIN shop_users USING (user_id)
    GROUP BY state HAVING revenue > 10000 QUALIFY place <= 10
),
sessions AS (
    SELECT DISTINCT ON (session_id, user_id) *, instant(start_time) AS started, instant(end_time) AS ended,
        coalesce(referrer, 'direct') AS origin
    FROM shop_sessions
),
views AS (
    SELECT session_id, user_id, started, origin, device_profile, CAST(place - 1 AS INT) AS sequence,
        instant(page.timestamp) AS view_time, page.page_type, page.product_id, page.category_id, page.view_duration
    FROM (SELECT *, unnest(page_views) AS page, generate_subscripts(page_views, 1) AS place FROM sessions)
),
cart_lines AS (
    SELECT session_id, user_id, started, ended, conversion_status,
        entry.key AS product_id, entry.value.quantity AS quantity, entry.value.price AS price
    FROM (SELECT *, unnest(map_entries(cart_contents)) AS entry FROM sessions)
),
product_days AS (
    SELECT product_id, CAST(started AS DATE) AS metric_date, CAST(sum(viewed) AS BIGINT) AS views,
        CAST(sum(carted) AS BIGINT) AS carts, CAST(sum(bought) AS BIGINT) AS purchases,
        coalesce(sign(purchases) * ((20000 * abs(purchases) + views) // nullif(2 * views, 0)), 0)
            / 100 AS conversion_rate
    FROM (
        SELECT product_id, started, 1 AS viewed, 0 AS carted, 0 AS bought FROM views WHERE product_id <> ''
        UNION ALL
        SELECT product_id, started, 0, 1, if(conversion_status = 'converted', coalesce(quantity, 1), 0) FROM cart_lines
    )
    WHERE started IS NOT NULL GROUP BY product_id, metric_date
),
viewed AS (
    SELECT session_id, user_id, len(list_distinct(viewed_products)) AS size,
        unnest(list_distinct(viewed_products)) AS product_id
    FROM sessions
),
viewers AS (SELECT product_id, count(*) AS sessions FROM viewed GROUP BY product_id),
viewing AS (SELECT count(DISTINCT (session_id, user_id)) AS viewing_sessions FROM viewed),
coviews AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS co_occurrence_count
    FROM viewed a JOIN viewed b USING (session_id, user_id)
    WHERE a.product_id < b.product_id GROUP BY ALL
),
coview_baseline AS (
    SELECT count(DISTINCT product_id) AS distinct_products,
        (SELECT CAST(coalesce(sum(co_occurrence_count), 0) AS BIGINT) FROM coviews) AS total_pair_instances,
        distinct_products * (distinct_products - 1) / 2 AS possible_pairs,
        (SELECT coalesce(max(co_occurrence_count), 0) FROM coviews) AS observed_max_count
    FROM viewed WHERE size >= 2
),
cells AS (
    SELECT * FROM session_cells
    QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY write_id DESC) = 1
),
view_cells AS (
    SELECT *, if(len(string_split(qualifier, '_')) >= 4, string_split(qualifier, '_'), NULL) AS pieces,
        coalesce(nullif(array_to_string(pieces[3:-2], '_'), ''), 'unknown') AS page_type,
        coalesce(TRY_CAST(regexp_extract(pieces[2], '^[+-]?\d+$') AS BIGINT), 0) AS reversed_ts,
        coalesce(TRY_CAST(regexp_extract(pieces[-1], '^[+-]?\d+$') AS BIGINT), 0) AS sequence
    FROM cells WHERE family = 'activity' AND starts_with(qualifier, 'pv_')
),
cart_cells AS (SELECT * FROM cells WHERE family = 'activity' AND starts_with(qualifier, 'cart_')),
tracked AS (
    SELECT DISTINCT ON (event_id) * REPLACE (
        make_timestamp(epoch_us(event_time)) AS event_time, make_timestamp(epoch_us(received_at)) AS received_at
    )
    FROM page_events WHERE event_time IS NOT NULL
),
on_time AS (SELECT * FROM tracked WHERE received_at <= event_time + INTERVAL 1 HOUR),
tracked_lines AS (
    SELECT session_id, user_id, product_id, CAST(sum(quantity) AS BIGINT) AS units,
        first(cents(price) ORDER BY event_time, event_id) FILTER (cents(price) IS NOT NULL) AS unit_price
    FROM tracked WHERE event_type = 'cart_update' AND product_id IS NOT NULL
    GROUP BY ALL HAVING units > 0
),
tracked_sessions AS (
    SELECT session_id, user_id, min(event_time) AS start_time, max(event_time) AS end_time,
        count(*) FILTER (event_type = 'page_view' AND page_type IN ('checkout', 'confirmation')) > 0 AS saw_checkout,
        last(coalesce(TRY_CAST(CAST(discount_rate AS VARCHAR) AS DECIMAL(12, 9)), 0) ORDER BY event_time, event_id)
            FILTER (event_type = 'payment') AS rate
    FROM tracked GROUP BY ALL
),
tracked_orders AS (
    SELECT session_id, user_id, end_time AS order_time,
        list({'product_id': product_id, 'quantity': units, 'unit_price': CAST(unit_price AS DOUBLE),
            'subtotal': CAST(units * unit_price AS DOUBLE)} ORDER BY product_id) AS items,
        CAST(coalesce(sum(units * unit_price), 0) AS DECIMAL(24, 2)) AS subtotal, round(subtotal * rate, 2) AS discount
    FROM tracked_sessions JOIN tracked_lines USING (session_id, user_id)
    WHERE saw_checkout AND rate IS NOT NULL GROUP BY session_id, user_id, end_time, rate
),
landed_files AS (
    SELECT file_name, if(json_valid(content), content, NULL) AS document,
        coalesce(json_type(document) = 'ARRAY'
            AND len([kind FOR kind IN json_type(document, '$[*]') IF kind <> 'OBJECT']) = 0, false) AS is_loaded
    FROM session_files WHERE starts_with(file_name, 'sessions_') AND ends_with(file_name, '.json')
),
landed_records AS (
    SELECT file_name, place, record, record ->> 'session_id' AS session_id, record ->> 'user_id' AS user_id,
        record ->> 'start_time' AS start_text, instant(start_text) AS start_time,
        session_id IS NOT NULL AND user_id IS NOT NULL AND start_time IS NOT NULL AS is_accepted,
        coalesce(json_array_length(record, '$.page_views'), 0) AS page_view_count
    FROM (
        SELECT file_name, unnest(json_extract(document, '$[*]')) AS record,
            generate_subscripts(json_extract(document, '$[*]'), 1) AS place
        FROM landed_files WHERE is_loaded
    )
)
