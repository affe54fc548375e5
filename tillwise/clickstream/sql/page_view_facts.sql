SELECT session_id, user_id, sequence, view_time, page_type, product_id, category_id, view_duration FROM views
