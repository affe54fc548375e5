WITH days AS (
    SELECT CAST(order_time AS DATE) AS order_date, sum(amount) AS everything,
        coalesce(sum(amount) FILTER (status = 'completed'), 0) AS done,
        coalesce(sum(line_amount), 0) AS of_lines,
        coalesce(sum(cents(discount)) FILTER (status = 'completed'), 0) AS taken_off
    FROM typed_orders
    LEFT JOIN (SELECT transaction_id, sum(amount) AS line_amount FROM sold GROUP BY ALL) USING (transaction_id)
    GROUP BY order_date
)
SELECT order_date, CAST(everything AS DOUBLE) AS all_status_revenue, CAST(done AS DOUBLE) AS completed_revenue,
    CAST(everything - done AS DOUBLE) AS other_status_revenue, CAST(of_lines AS DOUBLE) AS line_revenue,
    CAST(taken_off AS DOUBLE) AS discounts, CAST(done - of_lines + taken_off AS DOUBLE) AS unexplained
FROM days
