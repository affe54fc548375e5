SELECT segment, array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(segment, '_')], ' ') AS label,
    count(*) AS user_count, avg(spent) AS avg_spend,
    CAST(row_number() OVER (ORDER BY user_count DESC, segment) AS INT) AS size_rank
FROM (SELECT unnest(tags) AS segment, spent FROM tagged JOIN shop_users USING (user_id))
GROUP BY segment
